"""Segmentation job and path-level entry points.

The job reads only the id and the five base metrics of the stored golden
records (a pruned Parquet scan), expands the features, gates the clustering
on silhouette, names the tiers and writes each record's tier back by id as a
new version of the collection.  A retrained model that passes is saved as a
new version of the model store; when no model passes, the job fails before
writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.time import AsOf
from rentwise.operators import segment
from rentwise.operators.mutate import nested_upsert
from rentwise.plans.golden import GoldenRun
from rentwise.plans.views import DEFAULT_AS_OF
from rentwise.sources.snapshots import SnapshotStore
from rentwise.sources.storage import intermediate_data

SEGMENT_FIELDS = ["id", *segment.BASE_METRICS]


def record_features(records: DataFrame) -> DataFrame:
    return segment.segmentation_features(records.select(*SEGMENT_FIELDS))


def score_records(features: DataFrame, models: SnapshotStore, threshold: float = 0.5, k: int = 4, seed: int = 42
                  ) -> segment.GatedResult:
    """Label ``features`` with the stored model, or with a retrained one that passes and is then stored."""
    model = models.read()
    stored = segment.centroids_from_table(model) if model is not None else None
    result = segment.gated_scoring(features, stored, threshold, k, seed)
    if result.model == "retrained":
        models.write(segment.centroid_table(features.sparkSession, result.centroids))
    return result


@intermediate_data()
def segment_customers(spark: SparkSession, collection: SnapshotStore, models: SnapshotStore,
                      threshold: float = 0.5, k: int = 4, seed: int = 42,
                      descriptions: dict[str, str] | None = None) -> DataFrame:
    """Score every stored record and write its tier back; returns ``id, name, category_description``."""
    records = collection.read().select(*SEGMENT_FIELDS)
    features = record_features(records).persist()
    result = None
    try:
        result = score_records(features, models, threshold, k, seed)
        tiers = segment.assign_tiers(records, result.labels, descriptions)
        per_record = (result.labels.join(tiers.select("cluster", "name", "category_description"), "cluster")
                      .select("id", "name", "category_description"))
        changes = per_record.select("id", F.struct("name", "category_description").alias("category"))
        version = collection.write(nested_upsert(collection.read(), changes, "id", "category"), sort_within=["id"])
        return collection.read(version=version).select("id", "category.name", "category.category_description")
    finally:
        features.unpersist()
        if result is not None:
            result.release()


def segmentation_features(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The 60 features of every golden record built from the tables."""
    return record_features(GoldenRun.open(spark, root, as_of).valid)


def kmeans_fit(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    """K-means with four clusters over the golden records' features: size and centroid per cluster."""
    return segment.fit_summary(segment.kmeans_fit(segmentation_features(spark, root, as_of), k))


def pca_projection(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every golden record's features projected on the two leading principal components."""
    return segment.pca_projection(segmentation_features(spark, root, as_of))


def model_sweep(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF,
                ks: tuple[int, ...] = (4,)) -> DataFrame:
    """Silhouette of a k-means fit per candidate cluster count, best marked."""
    return segment.model_sweep(segmentation_features(spark, root, as_of), list(ks))
