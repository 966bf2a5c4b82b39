"""What changed between two runs over successive extracts: records and value tiers.

The earlier run sees only what had happened by then: rental versions and
payments up to its own time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.time import AsOf, as_of_literal, as_of_text
from rentwise.operators import segment
from rentwise.operators.golden import RECORD_FIELDS
from rentwise.plans.golden import GoldenRun
from rentwise.plans.segmentation import record_features
from rentwise.plans.views import DEFAULT_AS_OF, RentalViews
from rentwise.sources.storage import materialize
from rentwise.sources.tables import Catalog

#: Fields that every run writes anew.
RUN_FIELDS = {"id", "last_consolidation_date", "sources"}


def previous_run(as_of: AsOf) -> str:
    """When the run before ``as_of`` is taken to have been: 30 days earlier."""
    return str(datetime.fromisoformat(as_of_text(as_of)) - timedelta(days=30))


def extract_at(catalog: Catalog, moment: AsOf) -> Catalog:
    """The tables as an extract at ``moment`` had them: without later rental versions and payments."""
    return catalog.replaced(rentals=catalog.rentals.where(F.col("last_update") <= as_of_literal(moment)),
                            payments=catalog.payments.where(F.col("payment_date") <= as_of_literal(moment)))


def _two_runs(spark: SparkSession, root: str, as_of: AsOf, previous: AsOf | None) -> tuple[DataFrame, DataFrame]:
    """The golden records of the earlier run and of the current one."""
    previous, now = previous or previous_run(as_of), Catalog(spark, root)
    return tuple(materialize(GoldenRun(RentalViews(catalog, at).share_facts()).valid, "records")
                 for catalog, at in ((extract_at(now, previous), previous), (now, as_of)))


def record_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``id``, ``change`` (added, dropped or changed) and the changed ``fields`` of records that differ."""
    compared = sorted(set(RECORD_FIELDS) - RUN_FIELDS)
    old, new = (df.select("id", F.struct(*compared).alias(name)) for df, name in ((before, "old"), (after, "new")))
    differ = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    rows = old.join(new, "id", "full_outer").select("id", change.alias("change"), F.when(change == "changed", differ).alias("fields"))
    return rows.where("change <> 'changed' or size(fields) > 0")


def golden_record_changes(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, previous: AsOf | None = None) -> DataFrame:
    """Golden records that appeared, dropped out or changed since the earlier run."""
    return record_changes(*_two_runs(spark, root, as_of, previous))


def tier_movements(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, previous: AsOf | None = None) -> DataFrame:
    """Each customer's value tier in the earlier and in the current run, both scored with one model.

    The model's centroids are the first distinct feature vectors of the earlier run.
    """
    runs = _two_runs(spark, root, as_of, previous)
    centroids = segment.distinct_seed_vectors(record_features(runs[0]), len(segment.TIER_NAMES))
    tiers = []
    for records, name in zip(runs, ("previous_tier", "current_tier")):
        if centroids:
            labels = segment.assign_to_centroids(record_features(records), centroids)
            names = segment.assign_tiers(records, labels).select("cluster", F.col("name").alias(name))
            tiers.append(labels.join(names, "cluster").select("id", name))
        else:
            tiers.append(records.select("id", F.lit(None).cast("string").alias(name)))
    return tiers[0].join(tiers[1], "id", "full_outer")
