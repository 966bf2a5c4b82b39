"""Golden-record jobs and path-level entry points.

``GoldenRun`` builds today's candidates once from the shared customer views;
``upsert_golden_records`` is the daily job: validate, quarantine the rejects,
merge the valid records by id into the stored collection and publish the
merged collection as a new snapshot only when all of it was written.
"""

from __future__ import annotations

from functools import cached_property
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.time import AsOf
from rentwise.operators import golden
from rentwise.operators.mutate import upsert_by_key
from rentwise.plans.views import DEFAULT_AS_OF, VIEW_NAMES, RentalViews
from rentwise.sources.snapshots import SnapshotStore
from rentwise.sources.storage import intermediate_data, materialize

COLLECTION_KEY = "id"
CATEGORY_TYPE = "struct<name:string,category_description:string>"


class GoldenRun:
    """Today's candidates, from views built now or from published snapshots of them."""

    def __init__(self, views: RentalViews | SimpleNamespace):
        self.views = views

    @classmethod
    def open(cls, spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> "GoldenRun":
        return cls(RentalViews.open(spark, root, as_of).share_facts())

    @classmethod
    def of_snapshots(cls, spark: SparkSession, base: str, as_of: AsOf) -> "GoldenRun":
        """From the three views last refreshed under ``base``."""
        profile, recent, metrics = (SnapshotStore(spark, f"{base}/{view}").read() for view in VIEW_NAMES)
        return cls(SimpleNamespace(profile=profile, last_rentals=recent, metrics=metrics, as_of=as_of))

    @cached_property
    def candidates(self) -> DataFrame:
        v = self.views
        return golden.candidates(v.profile, v.metrics, v.last_rentals, v.as_of)

    @cached_property
    def split(self) -> tuple[DataFrame, DataFrame]:
        return golden.split_valid(self.candidates)

    def validate_once(self) -> "GoldenRun":
        """Materialize the candidates, for a job that needs both the valid and the rejected ones."""
        self.candidates = materialize(self.candidates, "candidates")
        return self

    @property
    def valid(self) -> DataFrame:
        return self.split[0]

    @property
    def rejects(self) -> DataFrame:
        return self.split[1]


def merge_records(stored: DataFrame, today: DataFrame) -> DataFrame:
    """Merge today's valid records into the stored collection by id.

    Fields today's records supply take today's values, nulls included;
    fields only the collection has (such as ``category``) keep their stored
    value; ids not in today's records keep their stored row.
    """
    return upsert_by_key(stored, today, COLLECTION_KEY)


def empty_collection(spark: SparkSession, like: DataFrame) -> DataFrame:
    schema = like.withColumn("category", F.lit(None).cast(CATEGORY_TYPE)).schema
    return spark.createDataFrame([], schema)


def upsert_records(run: GoldenRun, collection: SnapshotStore, quarantine: SnapshotStore, target: SnapshotStore) -> DataFrame:
    """Merge a run's valid records into ``collection``, written to ``target``, which may be another store.

    Rejects are written to ``quarantine`` with their reasons and never reach
    the collection.  The merged collection is written as the collection's
    next version, so readers switch only once it is complete, and a rerun
    after a stop reads the same previous version and writes the same rows.
    """
    run.validate_once()
    previous = collection.latest()
    stored = collection.read(version=previous) if previous else empty_collection(collection.spark, run.valid)
    quarantine.write(run.rejects.withColumn("as_of", F.lit(str(run.views.as_of))))
    version = target.write(merge_records(stored, run.valid), sort_within=[COLLECTION_KEY])
    return target.read(version=version)


@intermediate_data()
def upsert_golden_records(spark: SparkSession, root: str, collection: SnapshotStore,
                          quarantine: SnapshotStore, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Daily job: build today's records from the source tables and merge them in; returns the published collection."""
    return upsert_records(GoldenRun.open(spark, root, as_of), collection, quarantine, collection)


def stored_fields(collection: SnapshotStore, fields: list[str]) -> DataFrame:
    """Chosen fields of every stored record; only their columns are read from storage."""
    return collection.read().select(*fields)


def golden_record_build(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Validated golden records, one per active renter that passes every rule."""
    return GoldenRun.open(spark, root, as_of).valid


def golden_record_rejects(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Candidates that fail validation, with the failing field names."""
    return GoldenRun.open(spark, root, as_of).rejects


def record_provenance(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The three source entries of every candidate record."""
    return golden.record_provenance(GoldenRun.open(spark, root, as_of).candidates)


def golden_record_export(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Each valid record serialised as JSON, keeping null fields."""
    return golden.export_json(GoldenRun.open(spark, root, as_of).valid)
