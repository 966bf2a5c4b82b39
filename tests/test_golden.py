"""Laws of the golden-record, view-refresh, migration and segmentation jobs over the smallest tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rentwise.operators import golden as G
from rentwise.plans import golden, migration, nightly, refresh, reports, segmentation
from rentwise.sources.snapshots import SnapshotStore
from tests.conftest import data_dir

ROOT_NAME = "sf0.001"


@pytest.fixture(scope="module")
def run(spark):
    return golden.GoldenRun.open(spark, data_dir(ROOT_NAME))


def test_valid_and_rejected_partition_the_profile(spark, run):
    profile = {r[0] for r in run.views.profile.select("customer_id").collect()}
    valid = {r[0] for r in run.valid.select("id").collect()}
    rejected = {r[0] for r in run.rejects.select("id").collect()}
    assert valid and rejected and not (valid & rejected) and valid | rejected == profile
    errors = run.rejects.select("errors").collect()
    assert all(e[0] == sorted(set(e[0])) and e[0] for e in errors)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_match_reference_sql(spark, folder):
    import os
    from rentwise.plans.golden_sql import GOLDEN_RECORD_REJECTS_SQL
    from tests.compare import assert_same, duck
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} data")
    assert_same(golden.golden_record_rejects(spark, root), duck(root), GOLDEN_RECORD_REJECTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_reports_match_reference_sql(spark, folder, scratch_dir):
    import os
    from rentwise.plans.jobs_sql import REFRESH_CUSTOMER_VIEWS_SQL, TABLE_MIGRATION_SQL
    from tests.compare import assert_same, duck
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} data")
    con = duck(root)
    assert_same(refresh.refresh_views(spark, root, f"{scratch_dir}/views"), con, REFRESH_CUSTOMER_VIEWS_SQL)
    assert_same(migration.migrate(spark, root, f"{scratch_dir}/target"), con, TABLE_MIGRATION_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_match_reference_sql(spark, folder):
    import os
    from rentwise.plans.segmentation_sql import SEGMENTATION_FEATURES_SQL
    from tests.compare import assert_same, duck
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} data")
    assert_same(segmentation.segmentation_features(spark, root), duck(root), SEGMENTATION_FEATURES_SQL)


def test_records_follow_their_rules(run):
    recs = run.valid.collect()
    for r in recs:
        assert -90 <= r["latitude"] <= 90 and 0 <= r["overdue_score"] <= 100
        assert len(r["last_ten_rentals"]) <= 10 and [s["path"] for s in r["sources"]] == [
            "customer_profile", "customer_metrics", "last_rentals"]
        dates = [(x["rental_date"], x["_id"]) for x in r["last_ten_rentals"]]
        assert dates == sorted(dates, reverse=True)
        assert r["sources"][2]["sub_id"] == [x["_id"] for x in r["last_ten_rentals"]]
        assert len(r["sources"][1]["fields"]) == 18


def test_export_round_trips(spark, run):
    valid = run.valid.collect()
    texts = [(r["id"], r["json"]) for r in G.export_json(run.valid).collect()]
    parsed = spark.createDataFrame(texts, "id long, json string").select(
        F.from_json("json", run.valid.schema).alias("r")).select("r.*").collect()
    assert sorted(parsed, key=lambda r: r["id"]) == sorted(valid, key=lambda r: r["id"])
    assert list(json.loads(texts[0][1])) == G.RECORD_FIELDS


def test_upsert_job_keeps_category_and_reruns_identically(spark, run, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/collection")
    stored = run.valid.withColumn("category", F.struct(F.lit("Bronze").alias("name"),
                                                       F.lit("x").alias("category_description")))
    store.write(stored.withColumn("phone", F.lit("seed")))
    quarantine = SnapshotStore(spark, f"{scratch_dir}/quarantine")
    first = golden.upsert_golden_records(spark, data_dir(ROOT_NAME), store, quarantine)
    assert first.where(F.col("phone") == "seed").count() == 0
    assert first.where(F.col("category.name") != "Bronze").count() == 0
    second = golden.upsert_golden_records(spark, data_dir(ROOT_NAME), store, quarantine)
    assert sorted(first.collect()) == sorted(second.collect()) and store.versions() == [1, 2, 3]


def test_refresh_reports_each_view_and_detects_stale(spark, scratch_dir):
    report = refresh.refresh_views(spark, data_dir(ROOT_NAME), scratch_dir)
    got = {r["view"]: (r["row_count"], r["status"]) for r in report.collect()}
    assert set(got) == set(refresh.VIEW_NAMES) and all(s == "refreshed" for _, s in got.values())
    stamp = report.first()["last_refresh"]
    again = refresh.refresh_views(spark, data_dir(ROOT_NAME), scratch_dir, previous={"customer_profile": stamp})
    with pytest.raises(refresh.StaleViewError):
        refresh.require_fresh(again)


def test_migration_stops_at_first_failing_table(spark, scratch_dir):
    report = migration.migrate(spark, data_dir(ROOT_NAME), f"{scratch_dir}/target").orderBy("position").collect()
    statuses = [r["status"] for r in report]
    first_bad = statuses.index("failed") if "failed" in statuses else len(statuses)
    assert statuses[:first_bad] == ["copied"] * first_bad
    assert all(s == "not_run" for s in statuses[first_bad + 1:])
    copied = spark.read.parquet(f"{scratch_dir}/target/{report[0]['table']}.parquet")
    assert copied.count() == report[0]["rows_read"]
    with pytest.raises(migration.TargetNotEmptyError):
        migration.migrate(spark, data_dir(ROOT_NAME), f"{scratch_dir}/target")


def test_nightly_resumes_after_finished_steps(spark, run, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/collection")
    store.write(run.valid.withColumn("category", F.lit(None).cast(
        "struct<name:string,category_description:string>")))
    first = nightly.nightly_refresh(spark, data_dir(ROOT_NAME), f"{scratch_dir}/nightly", store, threshold=0.0)
    versions = store.versions()
    second = nightly.nightly_refresh(spark, data_dir(ROOT_NAME), f"{scratch_dir}/nightly", store, threshold=0.0)
    assert store.versions() == versions and sorted(first.collect()) == sorted(second.collect())


def test_metrics_counts_add_up(spark):
    root = data_dir(ROOT_NAME)
    facts = reports.rental_facts(spark, root)
    per_cat = reports.category_frequency(spark, root).groupBy("customer_id").agg(F.sum("rental_count").alias("n"))
    per_cust = facts.groupBy("customer_id").count()
    assert per_cat.join(per_cust, "customer_id").where(F.col("n") != F.col("count")).count() == 0
