"""Small rules at their edges: addresses, day counts, place names, stored schemas and work folders."""

from __future__ import annotations

from datetime import datetime

import pytest

from rentwise.functions.email import email_is_valid
from rentwise.functions.numbers import whole_days
from rentwise.operators.enrich import name_key
from rentwise.plans import reports
from rentwise.sources import storage, tables
from tests.conftest import data_dir


def test_email_with_a_line_end_is_malformed(spark):
    rows = spark.createDataFrame([("ann@example.com",), ("ann@example.com\n",), ("ann@example.com ",), (None,)], "email string")
    assert [r[0] for r in rows.select(email_is_valid("email")).collect()] == [True, False, False, True]


def test_days_do_not_depend_on_the_session_time_zone(spark):
    rows = spark.createDataFrame([(datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 45)),
                                  (datetime(2024, 3, 10), datetime(2024, 3, 8, 12))], "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in rows.select(whole_days("a", "b")).collect()] == [1, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_place_names_lose_white_space_of_any_script(spark):
    rows = spark.createDataFrame([(" 　 New York\t \n",)], "name string")
    assert rows.select(name_key("name")).first()[0] == "new york"


def test_a_renamed_column_is_an_error(spark, scratch_dir):
    spark.createDataFrame([(1, "Peru")], "country_id long, name string").write.parquet(f"{scratch_dir}/countries.parquet")
    with pytest.raises(tables.SchemaDriftError, match="country"):
        tables.read_table(spark, scratch_dir, "countries")


def test_a_cluster_without_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_root(Session)


def test_newest_rentals_are_cut_before_payments_are_joined(spark):
    plan = reports.last_rentals(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter, (rental_id") < plan.index("row_number()")
