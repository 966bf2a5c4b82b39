"""Nightly entry point: refresh the views, upsert golden records, then segment.

Each step runs only after the previous one succeeded:

1. ``refresh``  -- new snapshots of the three customer views; a view whose
   stamp is still that of an earlier run stops the job (``StaleViewError``);
2. ``upsert``   -- today's valid records, built from those snapshots and merged
   by id with the stored collection, in a staged copy;
3. ``segment``  -- tiers for every staged record; a failed silhouette gate
   stops the job;
4. ``publish``  -- the staged records become the collection's next version.

Until the last step the collection stays as it was.  Finished steps are
recorded per ``as_of`` under ``base/progress``; a rerun after a stop skips
them and resumes at the first unfinished one.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.time import AsOf, as_of_text
from rentwise.plans import golden, refresh, segmentation
from rentwise.plans.views import DEFAULT_AS_OF
from rentwise.sources.snapshots import SnapshotStore
from rentwise.sources.storage import intermediate_data


def _done_steps(progress: SnapshotStore, run_id: str) -> set[str]:
    table = progress.read("run string, step string")
    if table is None:
        return set()
    return {r["step"] for r in table.where(F.col("run") == run_id).collect()}


def _mark_done(spark: SparkSession, progress: SnapshotStore, run_id: str, step: str) -> None:
    previous = progress.read("run string, step string")
    row = spark.createDataFrame([(run_id, step)], "run string, step string")
    progress.write(row if previous is None else previous.unionByName(row).coalesce(1))


def _stamps_before(spark: SparkSession, base: str, run_id: str) -> dict[str, datetime | None]:
    """The views' stamps when this run first started, so that a resumed run does not take its own views for old ones."""
    store, schema = SnapshotStore(spark, f"{base}/stamps"), "run string, view string, stamp timestamp_ntz"
    seen = store.read(schema)
    rows = [] if seen is None else seen.where(F.col("run") == run_id).collect()
    if not rows:
        rows = [(run_id, view, stamp) for view, stamp in refresh.view_stamps(spark, f"{base}/views").items()]
        store.write(spark.createDataFrame(rows, schema))
    return {view: stamp for _, view, stamp in rows}


@intermediate_data()
def nightly_refresh(spark: SparkSession, root: str, base: str, collection: SnapshotStore,
                    as_of: AsOf = DEFAULT_AS_OF, threshold: float = 0.5, k: int = 4) -> DataFrame:
    """Run the four steps in order; returns the collection after the run."""
    base = base.rstrip("/")
    run_id = as_of_text(as_of)
    progress = SnapshotStore(spark, f"{base}/progress")
    staged = SnapshotStore(spark, f"{base}/staged/{re.sub('[^0-9]', '', run_id)}")
    done = _done_steps(progress, run_id)
    if "refresh" not in done:
        refresh.refresh_customer_views(spark, root, as_of, _stamps_before(spark, base, run_id), f"{base}/views")
        _mark_done(spark, progress, run_id, "refresh")
    if "upsert" not in done:
        today = golden.GoldenRun.of_snapshots(spark, f"{base}/views", as_of)
        golden.upsert_records(today, collection, SnapshotStore(spark, f"{base}/quarantine"), staged)
        _mark_done(spark, progress, run_id, "upsert")
    if "segment" not in done:
        segmentation.segment_customers(spark, staged, SnapshotStore(spark, f"{base}/models"), threshold, k)
        _mark_done(spark, progress, run_id, "segment")
    if "publish" not in done:
        collection.write(staged.read(), sort_within=[golden.COLLECTION_KEY])
        _mark_done(spark, progress, run_id, "publish")
    return collection.read()
