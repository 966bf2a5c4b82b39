"""Parents-first migration of the source tables into a constrained target.

Each table is read with its declared schema, checked against every
constraint (lengths, required columns, domains, keys, foreign keys) and only
then written, keeping its ids.  The first table with a violation is marked
failed and nothing of it is written; later tables do not run; earlier ones
stay written.  One job per table computes both its row count and its
violation count; rows never pass through the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.operators import quality
from rentwise.plans.checks import source_tables
from rentwise.sources.storage import run_folder
from rentwise.sources.tables import TABLES

REPORT_SCHEMA = "table string, position int, rows_read long, violations long, status string"


class TargetNotEmptyError(RuntimeError):
    """The migration target already holds a table."""


def _target_has(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def migrate(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Copy the tables under ``root`` into ``target``; returns the per-table report."""
    tables = source_tables(spark, root)
    order = quality.dependency_order(list(TABLES))
    for name in order:
        if _target_has(spark, os.path.join(target, f"{name}.parquet")):
            raise TargetNotEmptyError(f"{target} already holds {name}")
    report = []
    failed = False
    for position, name in enumerate(order, start=1):
        if failed:
            report.append((name, position, None, None, "not_run"))
            continue
        flagged = quality.violating_rows(name, tables)
        counts = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if("_violates").alias("bad")).first()
        if counts["bad"]:
            failed = True
            report.append((name, position, counts["n"], counts["bad"], "failed"))
            continue
        tables[name].write.mode("errorifexists").parquet(os.path.join(target, f"{name}.parquet"))
        report.append((name, position, counts["n"], 0, "copied"))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def table_migration(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the migration into ``target`` (a fresh run folder by default)."""
    return migrate(spark, root, target or run_folder(spark, "migration"))
