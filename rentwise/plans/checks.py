"""Path-level entry points for constraint checks, cascades and the e-mail rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rentwise.operators import quality
from rentwise.sources.tables import TABLES, Catalog


def source_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    c = Catalog(spark, root)
    return {name: c.table(name) for name in TABLES}


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than the source schema allows."""
    return quality.conform_types(source_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of every required column, per table."""
    return quality.check_not_null(source_tables(spark, root))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Film ratings outside the allowed set and out-of-range city coordinates."""
    c = Catalog(spark, root)
    return quality.check_domain(c.films, c.cities)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key and rental natural-key values held by several rows."""
    return quality.check_unique(source_tables(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Child rows referencing a missing parent, over every foreign key."""
    return quality.check_foreign_key(source_tables(spark, root))


def migration_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row that a migration would reject, with each constraint it breaks."""
    tables = source_tables(spark, root)
    return reduce(DataFrame.unionByName, (quality.row_violations(name, tables) for name in TABLES))


def validate_email(spark: SparkSession, root: str) -> DataFrame:
    """Each renter's e-mail with its validity flag."""
    return quality.validate_email(Catalog(spark, root).renters)


def cascade_delete(spark: SparkSession, root: str, staff_ids: tuple[int, ...] = (1,)) -> DataFrame:
    """Every row removed when the given staff members are deleted."""
    ids = spark.createDataFrame([(int(i),) for i in staff_ids], "staff_id long")
    removed = quality.cascade_delete(source_tables(spark, root), "staff", ids)
    return quality.removed_rows(removed)


def remaining_after_cascade(spark: SparkSession, root: str, staff_ids: tuple[int, ...] = (1,)
                            ) -> dict[str, DataFrame]:
    tables = source_tables(spark, root)
    ids = spark.createDataFrame([(int(i),) for i in staff_ids], "staff_id long")
    return quality.remaining_tables(tables, quality.cascade_delete(tables, "staff", ids))

