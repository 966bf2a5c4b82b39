"""Relational sources and sinks through Spark's JDBC data source.

Reads are split into ``num_partitions`` range scans on a numeric column so
that no single task pulls a whole table; ``fetchsize`` bounds the rows a task
holds per round trip.  Appends select the target's columns by name, keep the
source's identity values and commit per partition, so callers validate first
(``rentwise.operators.quality``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
               fetchsize: int = 10_000, properties: dict[str, str] | None = None) -> DataFrame:
    """A whole table, optionally split into range scans on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
               fetchsize: int = 10_000, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a SQL query, split like a table when one of its columns is given to split on."""
    return read_table(spark, url, f"({query}) stored_query", partition_column, lower, upper, num_partitions,
                      fetchsize, properties)


def append_table(df: DataFrame, url: str, table: str, columns: list[str], batchsize: int = 10_000,
                 properties: dict[str, str] | None = None) -> None:
    """Insert rows by column name into an existing table, keeping their ids."""
    writer = (df.select(*columns).write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", batchsize))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
