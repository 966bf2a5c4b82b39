"""Streaming jobs: the final state does not depend on arrival order, batching or restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rentwise.operators.rentals import current_rentals
from rentwise.sources.tables import read_table
from rentwise.streaming import changes
from tests.conftest import data_dir


def _land(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order, one file per landing."""
    chunks = df.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(parts)))
    for i in range(parts):
        (chunks.where(F.col("_chunk") == i).drop("_chunk").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"landing_{i:03d}")))
    return [os.path.join(folder, f"landing_{i:03d}") for i in range(parts)]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_rental_stream_is_order_and_restart_independent(spark, scratch_dir):
    rentals = read_table(spark, data_dir("sf0.001"), "rentals")
    # Repeat every row once more in a later landing so that copies and old versions arrive late.
    landed = _land(rentals.unionByName(rentals), f"{scratch_dir}/landed", 6, seed=3)
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    for step, batch in enumerate([landed[:3], landed[3:]]):
        for folder in batch:
            for name in os.listdir(folder):
                if name.endswith(".parquet"):
                    os.link(os.path.join(folder, name), os.path.join(source, f"{os.path.basename(folder)}_{name}"))
        query = changes.start_rental_changes(spark, source, table, checkpoint, files_per_batch=1)
        query.awaitTermination()
    got = changes.current_rental_table(spark, table)
    assert _sorted(got) == _sorted(current_rentals(rentals))


def test_folded_change_log_gives_the_same_table(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    write, state = changes._changelog_sink(table), {}
    # Batches with new keys, changed keys, a null value and no rows at all.
    batches = [[(1, "a"), (2, "b")], [(2, "c"), (None, "n")], [], [(3, None), (1, "d")], [(2, "e")], []]

    def land(numbers):
        for number in numbers:
            write(spark.createDataFrame(batches[number], "key long, value string"), number)
            state.update(batches[number])

    def current():
        return changes.latest_per_key(spark, table, "key", ["value"])

    land([0])
    assert changes.fold_changes(spark, table, "key") == []  # the newest batch may be written again
    land([1, 2, 3])
    unused = changes.fold_changes(spark, table, "key")
    assert {os.path.basename(x) for x in unused} == {"batch=0", "batch=1"}
    assert dict(map(tuple, current().collect())) == state
    assert not any("/batch=0/" in x or "/batch=1/" in x for x in current().inputFiles())
    write(spark.createDataFrame(batches[3], "key long, value string"), 3)  # a replay
    land([4, 5])
    unused = changes.fold_changes(spark, table, "key")
    assert {os.path.basename(x) for x in unused} == {f"batch={i}" for i in range(5)}
    assert changes.fold_changes(spark, table, "key") == unused
    assert dict(map(tuple, current().collect())) == state and current().count() == len(state)


def test_payment_totals_count_repeats_once(spark, scratch_dir):
    payments = read_table(spark, data_dir("sf0.001"), "payments")
    landed = _land(payments.unionByName(payments), f"{scratch_dir}/landed", 4, seed=9)
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    for folder in landed:
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(source, f"{os.path.basename(folder)}_{name}"))
    query = changes.start_payment_totals(spark, source, f"{scratch_dir}/table", f"{scratch_dir}/cp",
                                         files_per_batch=1)
    query.awaitTermination()
    got = changes.payment_total_table(spark, f"{scratch_dir}/table")
    want = (payments.dropDuplicates(["payment_id"]).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
                 F.max("payment_date").alias("last_payment_date")))
    assert _sorted(got) == _sorted(want)


def test_streams_read_tables_stored_as_one_file_or_as_a_folder(spark, scratch_dir):
    for name, run in (("rentals", changes.rental_change_stream), ("payments", changes.payment_stream_totals)):
        table = read_table(spark, data_dir("sf0.001"), name)
        table.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
        from_folder = _sorted(run(spark, scratch_dir))
        assert from_folder and from_folder == _sorted(run(spark, data_dir("sf0.001")))
