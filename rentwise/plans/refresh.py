"""Daily refresh of the three customer views as stamped snapshots.

Each view is recomputed in full at ``as_of`` and written as the next version
of its snapshot store; readers keep the previous version until the new one
is complete.  The report compares each view's new stamp with its previous
one; ``require_fresh`` fails the run when a view is stale so that later jobs
(the record upsert) do not start on old data.

The rental facts feed two of the views, so they are materialized once for
the run instead of being recomputed per view.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.time import AsOf
from rentwise.plans.views import DEFAULT_AS_OF, VIEW_NAMES, RentalViews
from rentwise.sources.snapshots import SnapshotStore
from rentwise.sources.storage import intermediate_data, run_folder

REPORT_SCHEMA = ("view string, row_count long, previous_refresh timestamp_ntz, last_refresh timestamp_ntz, "
                 "status string")


class StaleViewError(RuntimeError):
    """A view's refresh stamp did not move."""


@intermediate_data()
def refresh_views(spark: SparkSession, root: str, base: str, as_of: AsOf = DEFAULT_AS_OF,
                  previous: dict[str, datetime | None] | None = None) -> DataFrame:
    """Write new snapshots of the three views under ``base/<view>``; return the report."""
    previous = previous or {}
    views = RentalViews.open(spark, root, as_of).share_facts()
    frames = {"customer_profile": views.profile, "last_rentals": views.last_rentals,
              "customer_metrics": views.metrics}
    rows = []
    for name in VIEW_NAMES:
        store = SnapshotStore(spark, f"{base.rstrip('/')}/{name}")
        version = store.write(frames[name], sort_within=["customer_id"])
        stats = store.read(version=version).agg(
            F.count(F.lit(1)).alias("n"), F.max("last_refresh_date").alias("stamp")).first()
        prev = previous.get(name)
        if stats["n"] == 0:
            status = "empty"
        elif prev is not None and stats["stamp"] == prev:
            status = "stale"
        else:
            status = "refreshed"
        rows.append((name, stats["n"], prev, stats["stamp"], status))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def require_fresh(report: DataFrame) -> None:
    stale = [r["view"] for r in report.where(F.col("status") == "stale").select("view").collect()]
    if stale:
        raise StaleViewError("views not refreshed: " + ", ".join(stale))


def view_stamps(spark: SparkSession, base: str) -> dict[str, datetime | None]:
    """The refresh stamp of each view's latest snapshot under ``base``; None where there is none."""
    stored = {view: SnapshotStore(spark, f"{base}/{view}").read() for view in VIEW_NAMES}
    return {view: None if df is None else df.agg(F.max("last_refresh_date")).first()[0] for view, df in stored.items()}


def refresh_customer_views(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                           previous: dict[str, datetime | None] | None = None,
                           base: str | None = None) -> DataFrame:
    """Refresh the three views into ``base`` (a fresh run folder by default); the report.

    Raises ``StaleViewError`` when a view's stamp is still the previous one.
    """
    report = refresh_views(spark, root, base or run_folder(spark, "views"), as_of, previous or {})
    require_fresh(report)
    return report
