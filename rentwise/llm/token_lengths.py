"""How long documents are in tokens, and what any context limit would keep of them.

Documents are counted by encoded length.  That histogram is exact and far
smaller than the corpus; running sums over it, from the longest length down,
tell for every limit how many documents are cut and how many tokens remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm.byte_pairs import byte_pair_encoding, tokenizer_folder
from rentwise.sources.storage import materialize

# Lengths summed within one task; the sums of whole blocks are then added up.
BLOCK = 1 << 14


def _token_count(folder: str):
    @F.arrow_udf(T.LongType())
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = byte_pair_encoding(folder)
        for column in texts:
            yield pa.array([len(encoding.encode_to_numpy(x.as_py() or "", allowed_special="all")) for x in column], pa.int64())

    return count


def length_histogram(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many rows of ``docs(text)`` encode to each length; null texts count as empty."""
    return docs.select(_token_count(tokenizer_folder(folder))("text").alias("n_tokens")).groupBy("n_tokens").agg(
        F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit, what it would keep.

    ``n_tokens`` (the limit), ``n_docs`` of just that length, ``docs_cut``
    longer ones, ``share_whole`` of all documents not cut, ``tokens_whole`` in
    those, and ``tokens_kept`` when longer ones are truncated to the limit.
    An empty histogram gives no rows.  Limits between two lengths keep what the
    next lower one keeps plus ``docs_cut`` tokens for each step up.  The
    histogram is written out first, since two aggregations read it.
    """
    histogram = materialize(histogram, "length-histogram")
    rows = histogram.select("n_tokens", "n_docs", F.floor(F.col("n_tokens") / BLOCK).alias("block"),
                            (F.col("n_tokens") * F.col("n_docs")).alias("tokens"))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    everything, longer = Window.partitionBy(), Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block", F.sum("block_docs").over(everything).alias("all_docs"), F.sum("block_tokens").over(everything).alias("all_tokens"),
        F.coalesce(F.sum("block_docs").over(longer), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("later_tokens"))
    above = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block").withColumns({
        "docs_cut": F.col("later_docs") + F.coalesce(F.sum("n_docs").over(above), F.lit(0)),
        "tokens_whole": F.col("all_tokens") - F.col("later_tokens") - F.coalesce(F.sum("tokens").over(above), F.lit(0))})
    return summed.select(
        "n_tokens", "n_docs", "docs_cut", (1 - F.col("docs_cut") / F.col("all_docs")).alias("share_whole"), "tokens_whole",
        (F.col("tokens_whole") + F.col("docs_cut") * F.col("n_tokens")).alias("tokens_kept"))


def length_for_share(limits: DataFrame, share: float) -> int | None:
    """The smallest limit that keeps at least ``share`` of the documents whole; None without documents."""
    return limits.filter(F.col("share_whole") >= share - 1e-12).agg(F.min("n_tokens")).first()[0]


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """What every context limit keeps of a folder's documents."""
    return context_limits(length_histogram(spark.read.parquet(f"{root}/documents.parquet")))
