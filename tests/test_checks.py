"""Constraint checks, cascade, e-mail rule and enrichment against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from rentwise.plans import checks, checks_sql, enrichment
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (checks.conform_types, checks_sql.CONFORM_TYPES_SQL),
    (checks.check_not_null, checks_sql.CHECK_NOT_NULL_SQL),
    (checks.check_domain, checks_sql.CHECK_DOMAIN_SQL),
    (checks.check_unique, checks_sql.CHECK_UNIQUE_SQL),
    (checks.check_foreign_key, checks_sql.CHECK_FOREIGN_KEY_SQL),
    (checks.cascade_delete, checks_sql.CASCADE_DELETE_SQL),
    (checks.validate_email, checks_sql.VALIDATE_EMAIL_SQL),
    (enrichment.pending_cities, checks_sql.PENDING_CITIES_SQL),
    (enrichment.geocode_lookup, checks_sql.GEOCODE_LOOKUP_SQL),
    (enrichment.geocode_misses, checks_sql.GEOCODE_MISSES_SQL),
    (enrichment.coordinate_enrichment, checks_sql.COORDINATE_ENRICHMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference_sql(spark, folder, fn, sql):
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} data")
    assert_same(fn(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_violation_counts_of_every_table(spark, folder):
    from pyspark.sql import functions as F

    from rentwise.operators import quality
    from rentwise.plans.jobs_sql import _PER_TABLE
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} data")
    tables = checks.source_tables(spark, root)
    want = {r[0]: (r[2], r[3]) for r in duck(root).sql(_PER_TABLE).fetchall()}
    for name in want:
        got = quality.violating_rows(name, tables).agg(
            F.count(F.lit(1)), F.count_if("_violates")).first()
        assert (got[0], got[1]) == want[name], name


def test_violations_are_counted_in_more_tasks_for_larger_tables(spark, monkeypatch):
    from rentwise.operators import quality
    tables = checks.source_tables(spark, data_dir("odd"))
    want = sorted(map(str, quality.row_violations("renters", tables).collect()))
    asked = []

    def small_parts(df, *keys):
        asked.append(keys)
        return in_bounded_parts(df, *keys, part_bytes=2_000)

    in_bounded_parts = quality.in_bounded_parts
    monkeypatch.setattr(quality, "in_bounded_parts", small_parts)
    assert sorted(map(str, quality.row_violations("renters", tables).collect())) == want
    assert asked == [("customer_id",)]
