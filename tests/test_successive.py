"""A first load and comparisons of two runs, against runs made one by one from extracts written to disk."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import numpy as np
import pytest

from rentwise.operators.golden import RECORD_FIELDS
from rentwise.plans import checks_sql, golden, onboarding, successive
from rentwise.plans.views import DEFAULT_AS_OF
from rentwise.sources.snapshots import SnapshotStore
from rentwise.sources.storage import materialize
from tests.compare import TABLES, assert_same, spark_rows
from tests.conftest import data_dir

PREVIOUS = "2026-05-01 00:00:00"


@pytest.fixture(scope="module")
def runs(spark):
    """The golden records of an extract that ends at ``PREVIOUS``, and those of the whole one."""
    root, earlier = data_dir("sf0.01"), tempfile.mkdtemp(prefix="rentwise-run-")
    known = {"rentals": "last_update", "payments": "payment_date"}
    for name in TABLES:
        rows = f"WHERE {known[name]} <= TIMESTAMP '{PREVIOUS}'" if name in known else ""
        duckdb.sql(f"COPY (SELECT * FROM '{root}/{name}.parquet' {rows}) TO '{earlier}/{name}.parquet'")
    return [materialize(golden.golden_record_build(spark, folder, at), "records")
            for folder, at in ((earlier, PREVIOUS), (root, DEFAULT_AS_OF))]


def test_record_changes_between_two_runs(spark, runs):
    before, after = ({row["id"]: row for row in run.collect()} for run in runs)
    expected = {i: ("dropped", None) for i in before.keys() - after.keys()} | {i: ("added", None) for i in after.keys() - before.keys()}
    for i in before.keys() & after.keys():
        fields = sorted(f for f in RECORD_FIELDS if f not in ("last_consolidation_date", "sources") and before[i][f] != after[i][f])
        if fields:
            expected[i] = ("changed", fields)
    got = successive.golden_record_changes(spark, data_dir("sf0.01"), previous=PREVIOUS).collect()
    assert len(got) == len(expected) and {r["id"]: (r["change"], r["fields"]) for r in got} == expected
    assert {"added", "changed"} <= {change for change, _ in expected.values()}


def test_first_load_publishes_records_of_what_it_wrote(spark, scratch_dir):
    source = data_dir("sf0.01")
    records = onboarding.initial_customer_load(spark, source, base=f"{scratch_dir}/load")
    tables, con = f"{scratch_dir}/load/tables", duckdb.connect()
    for name in TABLES:
        path = f"{source}/{name}.parquet" if name == "gazetteer" else f"{tables}/{name}.parquet/*.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cities = SnapshotStore(spark, f"{scratch_dir}/load/cities")
    assert_same(cities.read(), con, checks_sql.COORDINATE_ENRICHMENT_SQL)
    # The same records come from a plain build over the written tables and the resolved cities.
    plain = f"{scratch_dir}/plain"
    for name in set(TABLES) - {"gazetteer"}:
        shutil.copytree(cities.path_of(1) if name == "cities" else os.path.join(tables, f"{name}.parquet"), f"{plain}/{name}.parquet")
    assert records.count() > 0 and spark_rows(records) == spark_rows(golden.golden_record_build(spark, plain))
