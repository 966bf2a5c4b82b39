"""The language of a text, from its words and, for unknown ones, from their letters.

Every word speaks for each language by its log frequency there.  A word not
seen in training falls back to its character n-grams: the longest ones of
which any is known, then shorter ones, down to single letters.

All words of all labelled documents count, however rare they or their language
are.  The most frequent ones make up nearly all of any text, so each process
holds them in memory; the others are looked up by a join with the full table.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.sources.storage import materialize

LONGEST_NGRAM = 5
UNKNOWN = "und"
# Words, times languages, that each process holds in memory.  Only speed depends on it.
HELD = 400_000
# Every language is taken to have this many further words, spread as in all languages together.
PRIOR_WORDS = 10
# For up to so many unseen words, only their own n-grams are counted.
FEW_WORDS = 10_000

_WORD = re.compile(r"[^\W\d_]+")


def _ngrams(term: str, size: int) -> Column:
    """The distinct n-grams of a word; its ends count as letters, except for single ones."""
    word = F.concat(F.lit("<"), F.col(term), F.lit(">")) if size > 1 else F.col(term)
    starts = F.when(F.length(word) >= size, F.sequence(F.lit(1), F.length(word) - (size - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(word, at, F.lit(size))))


def _logs(n: Column, totals: list[int]) -> Column:
    """The log of each language's share of a term that it has ``n`` times, all languages weighing the same."""
    counts = [n[i] for i in range(len(totals))]
    prior = reduce(add, counts) * (PRIOR_WORDS / sum(totals))
    shares = [(count + prior) / (total + PRIOR_WORDS) for count, total in zip(counts, totals)]
    return F.array(*(F.ln(share / reduce(add, shares)) for share in shares))


class LanguageModel:
    """All labelled words: ``counts`` has ``term``, ``n`` and ``logs``, its count and log share in each of the ``languages``."""

    def __init__(self, counts: DataFrame, totals: dict[str, int], held: int = HELD):
        self.counts, self.languages = counts, sorted(totals)
        self.totals = [totals[lang] for lang in self.languages]
        self.held: dict[str, int] = {}
        if totals:
            size = reduce(add, (F.col("n")[i] for i in range(len(totals))))
            top = counts.orderBy(size.desc(), "term").limit(max(held // len(totals), 1))
            top = top.select("term", *(F.col("logs")[i].cast("float") for i in range(len(totals)))).toArrow()
            self.held = dict(zip(top.column(0).to_pylist(), range(len(top))))
            logs = np.column_stack([column.to_numpy() for column in top.columns[1:]])
            # The last row, of zeros, is for words that are not held.
            self.table = np.vstack([np.hstack([logs, np.exp(logs)]), np.zeros(2 * len(totals))]).astype(np.float32)

    def from_letters(self, words: DataFrame) -> DataFrame:
        """``term`` and ``logs`` of unseen words: the mean over the longest n-grams of which any is known."""
        each = range(len(self.totals))
        found = []
        for sizes in ([LONGEST_NGRAM], range(1, LONGEST_NGRAM)):  # nearly all words have a known one of the longest
            left = words.count()
            if not left:
                break
            grams = F.explode(F.flatten(F.array(*(_ngrams("term", size) for size in sizes)))).alias("gram")
            wanted, known = words.select("term", grams), self.counts.select("n", grams)
            if left <= FEW_WORDS:
                known = known.join(F.broadcast(wanted.select("gram").distinct()), "gram", "left_semi")
            known = known.groupBy("gram").agg(F.array(*(F.sum(F.col("n")[i]) for i in each)).alias("n"))
            known = wanted.join(known.select("gram", _logs(F.col("n"), self.totals).alias("logs")), "gram")
            means = known.groupBy("term", F.length("gram").alias("size")).agg(F.array(*(F.avg(F.col("logs")[i]) for i in each)).alias("logs"))
            found.append(materialize(means.groupBy("term").agg(F.max_by("logs", "size").alias("logs")), "unseen-words"))
            words = words.join(found[-1], "term", "left_anti")
        even = words.withColumn("logs", F.array(*[F.lit(-float(np.log(len(self.totals))))] * len(self.totals)))
        return reduce(DataFrame.unionByName, found, even)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and score of one text; for many texts use ``predict_languages``."""
        row = self.counts.sparkSession.createDataFrame([(text,)], "text string")
        return tuple(predict_languages(row, self).select("lang_pred", "score").first())


def fit_languages(docs: DataFrame, held: int = HELD) -> LanguageModel:
    """A model from all rows of ``docs(text, lang)`` that have both."""
    labelled = docs.filter("text is not null and lang is not null")
    counts = labelled.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term")).filter("term <> ''")
    counts = materialize(counts.groupBy("term", "lang").agg(F.count("*").alias("n")), "word-counts")
    totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    each = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in sorted(totals)]
    table = counts.groupBy("term").agg(F.array(*each).cast("array<long>").alias("n"))
    if totals:
        table = table.withColumn("logs", _logs(F.col("n"), [totals[lang] for lang in sorted(totals)]))
    return LanguageModel(materialize(table, "words-by-language"), totals, held)


def _evidence(model: LanguageModel):
    """A column function: a text's number of words, what the held ones say, and the others."""
    shared = model.counts.sparkSession.sparkContext.broadcast((model.held, model.table))
    kind = T.StructType([T.StructField("words", T.LongType()), T.StructField("sums", T.ArrayType(T.DoubleType())),
                         T.StructField("others", T.ArrayType(T.StringType()))])

    @F.arrow_udf(kind)
    def evidence(texts: pa.Array) -> pa.Array:
        held, table = shared.value
        sizes, sums, others = [], [], []
        for text in texts:
            words = _WORD.findall((text.as_py() or "").lower())
            if not any(any(map(str.isalpha, word)) for word in words):
                words = []
            rows = [held.get(word, -1) for word in words]
            sizes.append(len(words))
            sums.append(table[np.array(rows, np.int64)].sum(axis=0, dtype=np.float64))
            others.append([word for word, row in zip(words, rows) if row < 0])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.float64())),
                                           pa.array(others, pa.list_(pa.string()))], ["words", "sums", "others"])

    return evidence


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names.

    The score, from 0 to 1, is the mean share that the text's words give the
    predicted language: texts in several languages score low.  A text that is
    null or has no letter is ``und`` with score 0, as is every text when
    nothing was labelled.
    """
    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    # Equal texts share a key; their sums and numbers of words grow alike, which changes neither result.
    keyed = docs.withColumn("_text", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    found = keyed.filter("text is not null").select("_text", _evidence(model)("text").alias("found"))
    found = materialize(found, "language-evidence").select("_text", "found.*")
    others = found.select("_text", F.explode("others").alias("term"))
    unseen = materialize(others.select("term").distinct().join(model.counts, "term", "left_anti"), "unseen")
    known = model.counts.select("term", "logs").unionByName(model.from_letters(unseen))
    n = len(model.languages)
    logs, sums = [F.col("logs")[i] for i in range(n)], [F.col("sums")[i].alias(f"s{i}") for i in range(2 * n)]
    others = others.join(known, "term").select("_text", F.lit(0).cast("long").alias("words"), *logs, *map(F.exp, logs))
    sums = found.select("_text", "words", *sums).union(others).groupBy("_text").agg(
        F.sum("words").alias("words"), *(F.sum(f"s{i}").alias(f"s{i}") for i in range(2 * n)))
    best = F.array_max(F.array(*(F.struct(F.col(f"s{i}").alias("log"), F.lit(-i).alias("order"), F.lit(lang).alias("lang"),
                                          F.col(f"s{n + i}").alias("share")) for i, lang in enumerate(model.languages))))
    judged = sums.filter("words > 0").select(F.col("_text").alias("_judged"), "words", best.alias("best")).select(
        "_judged", F.col("best.lang").alias("lang_pred"), F.least(F.col("best.share") / F.col("words"), F.lit(1.0)).alias("score"))
    return keyed.join(judged, F.col("_text") == F.col("_judged"), "left").select(
        *(keyed[c] for c in docs.columns), F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of a folder's documents, by a model that never saw the held-out quarter of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit_languages(docs.filter("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
