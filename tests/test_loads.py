"""Laws of the configured migration, the first load and the comparison of successive runs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from rentwise.operators.quality import DependencyError, broken_rules, violating_rows
from rentwise.plans import checks, onboarding, successive
from rentwise.sources.tables import TABLES, Catalog
from tests.conftest import data_dir


@pytest.mark.parametrize("table", ["cities", "film_cast", "rentals", "payments"])
def test_listed_violations_cover_the_counted_rows(spark, table):
    root = data_dir("odd")
    listed = checks.migration_violations(spark, root).where(F.col("table") == table)
    rows = listed.groupBy("id", "id2", "version").agg(F.max("copies").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    assert rows == violating_rows(table, checks.source_tables(spark, root)).where("_violates").count()


@pytest.fixture(scope="module")
def migrated(spark):
    """The folder and the report of one migration of all tables."""
    target = tempfile.mkdtemp(prefix="rentwise-run-")
    report = onboarding.migrate_configured(Catalog(spark, data_dir("odd")), target, reversed(onboarding.ALL_TABLES))
    return target, {r[0]: r[1:] for r in report.collect()}


def test_configured_migration_keeps_every_constraint(spark, migrated):
    target, report = migrated
    assert len(report) == 11 and all(rows == good + bad for rows, good, bad in report.values())
    assert checks.migration_violations(spark, target).count() == 0
    aside = spark.read.parquet(f"{target}/quarantine/rentals.parquet")
    assert aside.count() == report["rentals"][2] and aside.where(F.size("broken") == 0).count() == 0


def test_configured_migration_refuses_bad_lists(spark, scratch_dir):
    for tables in ([("cities", ["countries"])], [("cities", [])], [("cities", ["countries"]), ("countries", ["cities"])]):
        with pytest.raises(DependencyError):
            onboarding.migrate_configured(Catalog(spark, data_dir("sf0.001")), f"{scratch_dir}/none", tables)


def test_foreign_keys_hold_whatever_the_list_says(spark, scratch_dir):
    onboarding.migrate_configured(Catalog(spark, data_dir("odd")), scratch_dir, [("cities", []), ("countries", [])])
    countries = {r[0] for r in spark.read.parquet(f"{scratch_dir}/countries.parquet").select("country_id").collect()}
    assert {r[0] for r in spark.read.parquet(f"{scratch_dir}/cities.parquet").select("country_id").collect()} <= countries
    broken = onboarding.quarantined_rows(spark, scratch_dir, ["cities", "countries"]).collect()
    assert any(("foreign_key", "country_id") in map(tuple, row["broken"]) for row in broken)


def test_quarantine_lists_every_row_set_aside(spark, migrated):
    target, report = migrated
    rows = onboarding.quarantined_rows(spark, target, TABLES)
    counts = {r["table"]: r["count"] for r in rows.groupBy("table").count().collect()}
    assert counts == {table: aside for table, (_, _, aside) in report.items() if aside}
    assert rows.where("size(broken) = 0 or broken <> array_sort(array_distinct(broken))").count() == 0


def test_an_updated_target_equals_a_first_migration(spark, migrated, scratch_dir):
    """Also where a parent was missing before, and where one has gone since."""
    whole = Catalog(spark, data_dir("odd"))
    earlier = successive.extract_at(whole, "2025-01-01 00:00:00")
    films = whole.films.where("film_id % 5 <> 1")
    gone = whole.staff.limit(1).withColumn("staff_id", F.lit(-5).cast("long"))
    onboarding.migrate_configured(earlier.replaced(films=films, staff=whole.staff.unionByName(gone)), scratch_dir)
    before = {name: spark.read.parquet(f"{scratch_dir}/{name}.parquet") for name in TABLES}
    changes = onboarding.update_migrated(whole, scratch_dir)
    found = {}
    for row in changes.collect():
        found.setdefault((row["table"], row["change"]), set()).add((row["id"], row["id2"]))
    for name, spec in TABLES.items():
        expected, now = spark.read.parquet(f"{migrated[0]}/{name}.parquet"), onboarding.migrated_rows(spark, scratch_dir, name)
        assert now.exceptAll(expected).isEmpty() and expected.exceptAll(now).isEmpty(), name
        ids = [{(r[0], r[1] if spec.id2 else None) for r in df.select(*spec.columns[:2]).collect()} for df in (before[name], now)]
        assert found.get((name, "inserted"), set()) == ids[1] - ids[0] and found.get((name, "deleted"), set()) == ids[0] - ids[1], name
        assert found.get((name, "updated"), set()) <= ids[0] & ids[1], name
    assert found[("inventory", "inserted")] and found[("rentals", "updated")]
    aside = onboarding.quarantined_rows(spark, scratch_dir, TABLES)
    assert aside.exceptAll(onboarding.quarantined_rows(spark, migrated[0], TABLES)).isEmpty()
    assert onboarding.update_migrated(whole, scratch_dir).isEmpty()


def test_changed_rows_compare_every_column(spark):
    """Made-up copies: one stays, one moves to another shop, one goes, one is new; one is there twice and loses a row."""
    schema = TABLES["inventory"].schema
    before = spark.createDataFrame([(1, 1, None, None), (2, 1, 1, None), (3, 1, 1, None), (5, 1, 1, None), (5, 1, 1, None)], schema)
    after = spark.createDataFrame([(1, 1, None, None), (2, 1, 2, None), (4, 1, 1, None), (5, 1, 1, None)], schema)
    got = {r["id"]: r["change"] for r in onboarding.changed_rows("inventory", before, after).collect()}
    assert got == {2: "updated", 3: "deleted", 4: "inserted", 5: "updated"}


def test_changed_rows_see_a_value_move_next_to_a_null(spark):
    """Made-up copies whose only value moves from one column to the next."""
    schema = TABLES["inventory"].schema
    before, after = (spark.createDataFrame([row], schema) for row in ((1, 7, None, None), (1, None, 7, None)))
    assert [tuple(r) for r in onboarding.changed_rows("inventory", before, after).collect()] == [("inventory", 1, None, "updated")]


def test_a_row_is_not_shuffled_to_look_for_its_parents(spark, scratch_dir):
    """Made-up copies of many films at many shops, too many to send to every task; one film is missing."""
    ids = spark.range(20_000)
    ids.select(F.col("id").alias("film_id")).write.parquet(f"{scratch_dir}/films")
    ids.select(F.col("id").alias("store_id")).write.parquet(f"{scratch_dir}/stores")
    ids.select(F.col("id").alias("inventory_id"), (F.col("id") + 1).alias("film_id"), F.col("id").alias("store_id"),
               F.lit(None).cast("timestamp_ntz").alias("last_update")).write.parquet(f"{scratch_dir}/inventory")
    films, stores, copies = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("films", "stores", "inventory"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, 20_000)
    try:
        checked = broken_rules("inventory", copies, {"films": films, "stores": stores})
        orphans = checked.where(F.exists("_broken", lambda b: b["constraint"] == "foreign_key"))
        assert [r["inventory_id"] for r in orphans.collect()] == [19_999]
        assert "Exchange hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(limit)


def test_a_run_does_not_differ_from_itself(spark):
    rows = spark.createDataFrame([(1,), (2,)], "id long")
    from rentwise.operators.golden import RECORD_FIELDS
    records = rows.select("id", *(F.lit(None).cast("string").alias(c) for c in RECORD_FIELDS if c != "id"))
    assert successive.record_changes(records, records).count() == 0
    later = records.where("id = 2").withColumn("phone", F.lit("1")).unionByName(records.withColumn("id", F.lit(3))).distinct()
    got = {r["id"]: (r["change"], r["fields"]) for r in successive.record_changes(records, later).collect()}
    assert got == {1: ("dropped", None), 2: ("changed", ["phone"]), 3: ("added", None)}
