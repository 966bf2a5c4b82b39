"""Size-checked broadcast of lookup tables.

Spark broadcasts a join side on its own only when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold``.  For a lookup built from several
joins that estimate is the product of the inputs' sizes, so the large fact
side would be shuffled to meet a table of a few thousand rows.

``bounded_broadcast`` checks the lookup against a bound that needs no job: the
file sizes of the tables that decide how many rows it has.  The lookups built
here join those tables on unique keys, so they hold no more rows than the
largest of them; other tables only add columns and are not measured.  Beyond
the bound the join is a regular shuffle join (with adaptive skew handling).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of input files a broadcast lookup may read.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Bytes of input files whose rows one task groups.
DEFAULT_PART_BYTES = 8 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Total size of the files ``df`` reads (file-system metadata only)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def is_bounded(*tables: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    return sum(map(input_bytes, tables)) <= max_bytes


def bounded_broadcast(df: DataFrame, *tables: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when the ``tables`` that decide its rows total at most ``max_bytes``, else ``df`` unchanged."""
    return F.broadcast(df) if is_bounded(*tables, max_bytes=max_bytes) else df


def in_bounded_parts(df: DataFrame, *keys: str, part_bytes: int = DEFAULT_PART_BYTES) -> DataFrame:
    """The rows of a table brought together by ``keys``, in more parts the larger the files are that it reads.

    For grouping by keys that are nearly all different: a task's memory then
    does not grow with the table, whatever number of shuffle partitions is set.
    """
    return df.repartition(max(1, math.ceil(input_bytes(df) / part_bytes)), *keys)
