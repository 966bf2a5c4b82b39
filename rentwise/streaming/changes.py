"""Structured Streaming jobs over the change extracts.

Both jobs keep their keyed state in Spark's state store (checkpointed with
the query), so they restart after a stop from the last committed batch
without losing or repeating changes:

* ``rental_change_stream`` -- the current version of every rental: per
  ``rental_id`` the values at the greatest ``last_update``.  An older version
  arriving after a newer one never replaces it; there is no watermark, so
  late rows are applied whenever they arrive.
* ``payment_stream_totals`` -- per customer, the count, total and latest date
  of distinct payments; repeats are dropped by ``payment_id`` across batches.

Each micro-batch emits only the keys it changed (update mode).  The sink
writes them to ``table/batch=<id>``, overwriting that folder on a replay, so a
batch re-run after a failure is idempotent; the current table is the row of
the latest batch per key.

A stream that runs for months leaves many batches.  ``fold_changes`` sums them
up as one row per key, in a snapshot beside the log, from which readers then
start.  It may run while the stream does: the newest batch, the only one that
can still be written again, is never folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentwise.sources.snapshots import SnapshotStore
from rentwise.sources.storage import file_system, run_folder
from rentwise.sources.tables import TABLES

RENTAL_VALUE_COLUMNS = ["rental_date", "inventory_id", "customer_id", "return_date", "staff_id"]


def _changelog_sink(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{table}/batch={batch_id}"))
    return write


def _batches(spark: SparkSession, table: str) -> dict[int, str]:
    """The folders of the completely written batches by number, oldest first."""
    path, fs = file_system(spark, table)
    folders = [status.getPath() for status in fs.listStatus(path) if status.getPath().getName().startswith("batch=")]
    complete = [x for x in folders if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(x, "_SUCCESS"))]
    return dict(sorted((int(x.getName().removeprefix("batch=")), x.toString()) for x in complete))


def _folded(spark: SparkSession, table: str) -> tuple[DataFrame | None, int]:
    """The latest summary of the log, and the last batch that it holds (-1 without one)."""
    summary = SnapshotStore(spark, f"{table}-folded").read()
    last = None if summary is None else summary.agg(F.max("batch_id")).first()[0]
    return summary, -1 if last is None else last


def _newest_rows(summary: DataFrame | None, log: DataFrame | None, key: str) -> DataFrame:
    """For each key the row of its latest batch, from a summary and the batches after it."""
    rows = log if summary is None else summary if log is None else summary.unionByName(log)
    values = [c for c in rows.columns if c not in (key, "batch_id")]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("row"), F.max("batch_id").alias("batch_id"))
    return newest.select(key, "row.*", "batch_id")


def fold_changes(spark: SparkSession, table: str, key: str) -> list[str]:
    """Sum up a stream's change log; returns the batch folders that are no longer read.

    Those folders are left for the storage's own clean-up, once no reader that
    started earlier needs them.  One call at a time per table.
    """
    summary, last = _folded(spark, table)
    settled = list(_batches(spark, table).items())[:-1]
    new = [folder for batch, folder in settled if batch > last]
    if new:
        store = SnapshotStore(spark, f"{table}-folded")
        store.write(_newest_rows(summary, spark.read.parquet(*new), key))
        _, last = _folded(spark, table)
    return [folder for batch, folder in settled if batch <= last]


def latest_per_key(spark: SparkSession, table: str, key: str, columns: list[str]) -> DataFrame:
    """The current table: for each key, the row written by the latest batch."""
    summary, last = _folded(spark, table)
    new = [folder for batch, folder in _batches(spark, table).items() if batch > last]
    return _newest_rows(summary, spark.read.parquet(*new) if new else None, key).select(key, *columns)


def _reader(spark: SparkSession, name: str, files: str, files_per_batch: int | None):
    reader = spark.readStream.schema(TABLES[name].schema).option("pathGlobFilter", files)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def _stored_table(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream ``root/<name>.parquet`` from, which is one file or a folder of them."""
    table = f"{root.rstrip('/')}/{name}.parquet"
    path, fs = file_system(spark, table)
    return (table, "*") if fs.getFileStatus(path).isDirectory() else (root, f"{name}.parquet")


def start_rental_changes(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files: str = "*.parquet", files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the rental change stream over the Parquet files in folder ``source``."""
    reader = _reader(spark, "rentals", files, files_per_batch)
    current = (reader.parquet(source).groupBy("rental_id")
               .agg(*[F.max_by(c, "last_update").alias(c) for c in RENTAL_VALUE_COLUMNS],
                    F.max("last_update").alias("last_update")))
    writer = (current.writeStream.outputMode("update").foreachBatch(_changelog_sink(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_rental_table(spark: SparkSession, table: str) -> DataFrame:
    cols = RENTAL_VALUE_COLUMNS + ["last_update"]
    return latest_per_key(spark, table, "rental_id", cols).select("rental_id", *cols)


def start_payment_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files: str = "*.parquet", files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the payment totals stream over the Parquet files in folder ``source``."""
    reader = _reader(spark, "payments", files, files_per_batch)
    totals = (reader.parquet(source).dropDuplicates(["payment_id"]).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("payment_count"),
                   F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
                   F.max("payment_date").alias("last_payment_date")))
    writer = (totals.writeStream.outputMode("update").foreachBatch(_changelog_sink(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def payment_total_table(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(spark, table, "customer_id", ["payment_count", "total_amount", "last_payment_date"])


def rental_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the rental change stream over ``root/rentals.parquet`` to completion; the current table."""
    base = run_folder(spark, "rental-stream")
    source, files = _stored_table(spark, root, "rentals")
    query = start_rental_changes(spark, source, f"{base}/table", f"{base}/checkpoint", files)
    query.awaitTermination()
    return current_rental_table(spark, f"{base}/table")


def payment_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the payment stream over ``root/payments.parquet`` to completion; totals per customer."""
    base = run_folder(spark, "payment-stream")
    source, files = _stored_table(spark, root, "payments")
    query = start_payment_totals(spark, source, f"{base}/table", f"{base}/checkpoint", files)
    query.awaitTermination()
    return payment_total_table(spark, f"{base}/table")
