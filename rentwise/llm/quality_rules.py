"""Documents whose text statistics lie far outside what their language and source usually show.

Fixed rules first drop texts of under ten words and texts that mostly repeat
themselves.  The other documents are judged against their own kind: for each
language and source the minimum-covariance-determinant estimator finds the
centre and covariance of the tightest half of the documents, and a
document is rejected when its squared Mahalanobis distance from there passes a
cutoff.  Junk thus neither shifts the centre nor widens the spread that it is
judged by.

The estimator's steps are aggregations over all documents.  Each one groups
the current distances into fine bins and keeps counts and moments per bin, so
the closest half and its covariance come from one pass whatever
the size of a group; a hot source only means more partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm.word_hashes import Texts, segment_hashes, texts_of, windows
from rentwise.sources.storage import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
MARKS = ".,;:!?\"'()"

# Share of a group that the tightest subset holds.
CORE_SHARE = 0.5
# Squared distance, in units of the group's own spread, beyond which a document is rejected.  Of 10,000 documents with
# 572 labelled as junk and 3,409 as good, this finds 97 % of the junk that the fixed rules leave and no good one; a cutoff
# of 100 would find 99 %, and lose 1.5 % of the good ones.
CUTOFF = 300.0
# Language and source pairs with fewer documents are pooled.
MIN_GROUP = 200
# A group's spread counts as no less: the middle of a handful of documents may lie on the centre itself.
LEAST_SPREAD = 0.2
# Words at which a text's deviation counts half: short texts have noisy statistics.
HALF_WEIGHT_WORDS = 20
# A group's fit has settled when the logarithm of its determinant falls by less.
SETTLED = 0.01
BINS_PER_DOUBLING = 8

FEATURES = ("word_length", "symbol_rate", "capital_rate", "mark_rate", "line_repeats", "word_repeats")
# Least standard deviation of each feature: a group in which one never varies still allows small differences.
FLOORS = (0.03, 0.05, 0.03, 0.03, 0.08, 0.08)
MEDIAN_OF_SPREAD = 5.348  # median of the chi-squared distribution with six degrees of freedom

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")


def _byte_table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_IS_SYMBOL, _IS_MARK = _byte_table(SYMBOLS), _byte_table(MARKS)
_IS_CAPITAL = _byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeated_words(words: np.ndarray) -> int:
    """Words that stand in some five-word window found more than once."""
    found, which, times = np.unique(windows(words, REPEAT_WINDOW), return_inverse=True, return_counts=True)
    if len(found) == len(which):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    first = np.flatnonzero(times[which] > 1)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _count(texts: Texts) -> np.ndarray:
    """The columns of ``COUNTS`` for each text."""
    data, bounds, at = texts.data, texts.bounds, texts.word_at
    out = np.zeros((len(texts), len(COUNTS)), np.int64)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    out[:, 0] = np.diff(at)
    out[:, 1] = per_text(texts.in_word & (data & 0xC0 != 0x80))
    for column, table in ((2, _IS_SYMBOL), (6, _IS_CAPITAL), (7, _IS_MARK)):
        out[:, column] = per_text(table[data])

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    with_word = np.diff(np.searchsorted(texts.starts, np.append(starts, len(data)))) > 0
    lines = segment_hashes(data, starts, data != 10)[with_word]
    line_at = np.searchsorted(starts[with_word], bounds)
    words = texts.words()
    for i in range(len(texts)):
        own = lines[line_at[i]: line_at[i + 1]]
        out[i, 5] = len(own)
        out[i, 3] = len(own) - len(np.unique(own))
        out[i, 4] = _repeated_words(words[at[i]: at[i + 1]])
    return out


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Counts over each whole text; zeros for a null or empty one."""
    for column in texts:
        counts = np.concatenate([np.empty((0, len(COUNTS)), np.int64), *map(_count, texts_of(column))])
        yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in counts.T], list(COUNTS))


def _measured(counts: Column) -> list[Column]:
    """Base verdict, weight and features of a document from its counts."""
    words = F.greatest(counts["n_words"], F.lit(1))
    rate = {name: F.sqrt(counts[name] / words) for name in ("n_symbols", "n_capitals", "n_marks", "n_repeat_words")}
    features = (F.log(F.greatest(counts["word_chars"], F.lit(1)) / words), rate["n_symbols"], rate["n_capitals"],
                rate["n_marks"], F.sqrt(counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1))),
                rate["n_repeat_words"])
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
    weight = counts["n_words"] / (counts["n_words"] + HALF_WEIGHT_WORDS)
    return [failed.alias("base_failed"), weight.alias("weight"), *(f.alias(n) for f, n in zip(features, FEATURES))]


def _kind() -> Column:
    """Language and source as one key in which a missing value is a value of its own."""
    return F.to_json(F.struct("lang", "source"))


def _deviations() -> list[Column]:
    return [F.col(name) - F.col("centre")[i] for i, name in enumerate(FEATURES)]


def _distance() -> Column:
    """Squared Mahalanobis distance from the centre in the joined model row, damped for short texts."""
    off, n = _deviations(), len(FEATURES)
    terms = [off[i] * off[j] * F.col("precision")[i * n + j] * (1 if i == j else 2) for i in range(n) for j in range(i, n)]
    return F.col("weight") * F.col("weight") * sum(terms[1:], terms[0])


MODEL = "pool string, centre array<double>, precision array<double>, log_det double, spread double, settled boolean"


def _tighten(bins: pd.DataFrame) -> pd.DataFrame:
    """One concentration step of one group, from the moments of its distance bins."""
    n, bins = len(FEATURES), bins.sort_values("bin")
    reached = bins["n"].cumsum().to_numpy()
    core = bins.iloc[: int(np.searchsorted(reached, CORE_SHARE * reached[-1])) + 1]
    total = core["n"].sum()
    shift = np.stack(core["sums"].to_numpy()).sum(axis=0) / total
    upper = np.stack(core["products"].to_numpy()).sum(axis=0) / total
    spread = np.zeros((n, n))
    spread[np.triu_indices(n)] = upper
    spread = spread + np.triu(spread, 1).T - np.outer(shift, shift) + np.diag(np.square(FLOORS))
    middle = bins["bin"].iloc[int(np.searchsorted(reached, 0.5 * reached[-1]))]
    log_det = np.linalg.slogdet(spread)[1]
    return pd.DataFrame({
        "pool": [bins["pool"].iloc[0]], "centre": [bins["centre"].iloc[0] + shift],
        "precision": [np.linalg.inv(spread).ravel()], "log_det": [log_det],
        "spread": [max(2.0 ** ((middle + 0.5) / BINS_PER_DOUBLING) / MEDIAN_OF_SPREAD, LEAST_SPREAD)],
        "settled": [bins["log_det"].iloc[0] - log_det < SETTLED],
    })


def fit_groups(measured: DataFrame) -> DataFrame:
    """Centre, precision and spread for every language and source, from documents that pass the fixed rules.

    ``measured`` has ``kind``, ``lang`` and the columns of the features.  A
    language's small sources are pooled, and what is still small is pooled
    over all languages.  If even that is little, it is measured by all
    documents together; so every document is judged, however small the table.
    Each pool takes steps until its fit has settled, which it must: a step
    that does not tighten it by a fixed amount is its last.
    """
    n = len(FEATURES)
    passed = measured.filter(~F.col("base_failed"))
    kinds = passed.groupBy("kind", "lang").agg(F.count("*").alias("n"))
    small = kinds.filter(F.col("n") < MIN_GROUP).groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("pooled"))
    pools = kinds.join(small, F.col("lang").eqNullSafe(F.col("of")), "left").select("kind", F.when(
        F.col("n") >= MIN_GROUP, F.concat(F.lit("kind "), "kind")).when(
        F.col("pooled") >= MIN_GROUP, F.concat(F.lit("language "), F.coalesce("lang", F.lit("")))).otherwise("rest").alias("pool"))
    pools = materialize(pools, "quality-pools")
    rows = materialize(passed.join(pools, "kind").select("pool", "weight", *FEATURES), "quality-features")
    if rows.filter("pool = 'rest'").count() < MIN_GROUP:
        rows = rows.filter("pool <> 'rest'").union(rows.withColumn("pool", F.lit("rest")))

    quartiles = rows.groupBy("pool").agg(F.count("*").alias("n"), *(
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in FEATURES))
    scales = [F.pow((F.col(name)[2] - F.col(name)[0]) / 1.349, 2) + floor ** 2 for name, floor in zip(FEATURES, FLOORS)]
    model = materialize(quartiles.select(
        "pool", F.array(*(F.col(name)[1] for name in FEATURES)).alias("centre"),
        F.array(*(1 / scales[i] if i == j else F.lit(0.0) for i in range(n) for j in range(n))).alias("precision"),
        F.lit(float("inf")).alias("log_det"), F.lit(1.0).alias("spread"), F.lit(False).alias("settled")), "quality-model")

    off = _deviations()
    while not model.filter("not settled").isEmpty():
        bins = rows.join(model.filter("not settled"), "pool").groupBy(
            "pool", "centre", "log_det", F.floor(F.log2(_distance() + 1e-9) * BINS_PER_DOUBLING).alias("bin")).agg(
            F.count("*").alias("n"), F.array(*(F.sum(x) for x in off)).alias("sums"),
            F.array(*(F.sum(off[i] * off[j]) for i in range(n) for j in range(i, n))).alias("products"))
        tighter = bins.groupBy("pool").applyInPandas(_tighten, MODEL)
        model = materialize(model.filter("settled").union(tighter), "quality-model")
    # Written out, the model has a size that Spark knows: where it is small, documents need not move to meet it.
    return materialize(pools.join(model, "pool").select("kind", "centre", "precision", "spread"), "quality-model")


def _judged(measured: DataFrame, model: DataFrame) -> DataFrame:
    """``measured`` with ``distance`` (null if all of its kind fail the fixed rules) and ``kept``."""
    distance = _distance() / F.col("spread")
    return measured.join(model, "kind", "left").withColumn("distance", distance).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).drop("centre", "precision", "spread")


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, ``distance`` and ``kept``.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored.  A null or empty text has no words and fails.  Repeated rows are
    judged alike, each on its own row.
    """
    counts = docs.select("doc_id", "lang", _kind().alias("kind"), text_counts("text").alias("counts"))
    measured = materialize(counts.select("doc_id", "lang", "kind", "counts.*", *_measured(F.col("counts"))), "quality-counts")
    return _judged(measured, fit_groups(measured)).select("doc_id", *COUNTS, "base_failed", "distance", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with their own columns.

    The texts are written out with their measures, so each is measured once;
    rows with equal or missing ids stay apart.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "lang", _kind().alias("kind"), text_counts("text").alias("counts"))
    measured = materialize(rows.select("row", "lang", "kind", *_measured(F.col("counts"))), "quality-counts")
    return _judged(measured, fit_groups(measured.drop("row"))).filter("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict for every document of a folder."""
    judged = judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")
