"""Versioned snapshots: publish a dataset only when it is completely written.

A dataset lives under ``base/`` as numbered versions ``base/v=000001`` and so
on.  A version counts once Spark's commit marker (``_SUCCESS``) is present, so
readers keep using the previous complete version while a new one is being
written, and a job that stops half-way leaves no visible trace; rerunning it
writes the next version again.  Nothing is ever overwritten in place, so a job
may read the current version while writing the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v="


class SnapshotStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.base)
        return jvm, path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Numbers of the complete versions, ascending."""
        jvm, base, fs = self._fs()
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def path_of(self, version: int) -> str:
        return f"{self.base}/{_PREFIX}{version:06d}"

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, schema: T.StructType | str | None = None, version: int | None = None) -> DataFrame | None:
        """The given (default: latest complete) version, or None when there is none."""
        version = version or self.latest()
        if version is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path_of(version))

    def write(self, df: DataFrame, sort_within: list[str] | None = None) -> int:
        """Write ``df`` as the next version; it becomes visible once committed."""
        jvm, base, fs = self._fs()
        nxt = (self.latest() or 0) + 1
        # Skip numbers left behind by an interrupted write.
        while fs.exists(jvm.org.apache.hadoop.fs.Path(self.path_of(nxt))):
            nxt += 1
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.mode("errorifexists").parquet(self.path_of(nxt))
        return nxt
