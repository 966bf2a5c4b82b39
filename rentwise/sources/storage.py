"""Where jobs write intermediate and published data.

Work data goes under the shared folder the cluster names in
``spark.checkpoint.dir``, in a fresh sub-folder per run that is deleted when
the session's process ends.  A session on a single machine (``local[...]``)
may leave the setting out: all of its tasks see the SQL warehouse folder.  On
a cluster a missing setting is an error, because executors on other machines
could not read what one of them wrote.

A job that ends by writing its result runs within ``intermediate_data()``,
which deletes what the job materialized on the way, so a long session does not
keep every stage of every job.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Folders materialized by the innermost job that deletes them at its end; None outside of any.
_of_this_job: ContextVar[list[str] | None] = ContextVar("_of_this_job", default=None)


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def file_system(spark: SparkSession, folder: str):
    """The Hadoop path of ``folder`` and the file system that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of one job, deleted when the session's process ends."""
    folder = f"{shared_root(spark)}/rentwise-{purpose}-{uuid.uuid4().hex}"
    path, fs = file_system(spark, folder)
    fs.mkdirs(path)  # only paths that exist can be marked for deletion
    fs.deleteOnExit(path)
    return folder


@contextmanager
def intermediate_data() -> Iterator[None]:
    """Delete at the end of the block, or of the function it decorates, what ``materialize`` wrote within it.

    For jobs whose result is stored or small: a DataFrame that still reads
    materialized data must not leave the block.
    """
    folders: list[str] = []
    outer = _of_this_job.set(folders)
    try:
        yield
    finally:
        _of_this_job.reset(outer)
        for folder in folders:
            path, fs = file_system(SparkSession.active(), folder)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialize(df: DataFrame, purpose: str, compression: str = "snappy", lasting: bool = False) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for plans that read it several times.

    Column pruning gives each consumer of a shared sub-plan a different
    projection, so Spark cannot reuse its shuffles; materializing it once
    avoids recomputing (and re-shuffling) it per consumer.  The result is a
    Parquet table in a fresh folder under the shared root (the session's
    checkpoint folder when set): it survives the loss of executors, and each
    consumer reads only its own columns, with file statistics for planning.

    It stays until the session ends, or until the job around it does
    (``intermediate_data``) unless it is ``lasting``.
    """
    spark = df.sparkSession
    folder = run_folder(spark, purpose)
    if not lasting and _of_this_job.get() is not None:
        _of_this_job.get().append(folder)
    path = f"{folder}/data"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
