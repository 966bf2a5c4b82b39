"""Groups of documents whose sets of word runs overlap almost fully.

Two documents link when the Jaccard similarity of their sets of word runs
reaches a threshold; a group is everything that links connect.  No linked pair
of different texts is missed, yet pairs are never listed group by group.

* Texts with equal sets form one class, which goes on as one document.
* Runs are put in one order, rare ones first.  Of two sets that are similar
  enough, each one's *prefix* of a few runs must hold a shared run; with a
  prefix longer by k runs, 1 + k shared ones.  Each document picks the length
  that promises the least work, from estimated frequencies of its runs: common
  ones in the prefix make it worth asking for several matches.
* Where many documents share a run, all are first compared with one hub, the
  document in which that run has the fewest rarer ones before it, which is the
  text that the others were made from.  What is then connected needs no
  comparison within itself; only pairs across are looked for.
* Candidates are first compared by how many runs each has per hash bucket,
  which bounds what they can share; only those that pass fetch their whole
  sets, on which similarity is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm.components import smallest_reachable
from rentwise.llm.word_hashes import mix, shingles, texts_of
from rentwise.sources.storage import materialize

# Run frequencies are estimated in this many shared counters, sent to every executor (8 MB).
COUNTERS = 1 << 20
SLICES = 64
MOST_MATCHES = 4
# What comparing two documents costs, in runs read.
COMPARISON = 8
# Hash buckets in which a set's runs are counted to bound what two sets can share.
BUCKETS = 128

_SUMMARY = "doc_id long, n int, high long, low long, slice int, counts binary"


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for chunk in texts_of(texts, fold_case=True):
        words = chunk.words()
        for i in range(len(chunk)):
            yield shingles(words[chunk.word_at[i]: chunk.word_at[i + 1]], size)


def _summaries(size: int):
    """Per document the size and 128-bit fingerprint of its set; per task the counters of all its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, schema = np.zeros(COUNTERS, np.uint32), None
        for batch in batches:
            rows, pending = [], []
            for found in _sets(batch.column(1), size):
                rows.append((len(found), int(found.sum(dtype=np.uint64).view(np.int64)),
                             int(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))))
                pending.append(found)
                if sum(map(len, pending[-64:])) > 100_000 or len(pending) == 4096:
                    total += np.bincount((np.concatenate(pending) % COUNTERS).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
                    pending = []
            if pending:
                total += np.bincount((np.concatenate(pending) % COUNTERS).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
            n, high, low = zip(*rows) if rows else ((), (), ())
            none = pa.nulls(len(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(n, pa.int32()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 none.cast(pa.int32()), none.cast(pa.binary())], ["doc_id", "n", "high", "low", "slice", "counts"])
        parts = np.split(total, SLICES)
        none = pa.nulls(SLICES)
        yield pa.RecordBatch.from_arrays(
            [none.cast(pa.int64()), none.cast(pa.int32()), none.cast(pa.int64()), none.cast(pa.int64()),
             pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())],
            ["doc_id", "n", "high", "low", "slice", "counts"])

    return run


def _add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for part in parts:
        for at, counts in zip(part["slice"], part["counts"]):
            sums[at] = sums.get(at, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
    yield pd.DataFrame({"slice": list(sums), "counts": [x.tobytes() for x in sums.values()]})


def _frequencies(summaries: DataFrame) -> np.ndarray:
    """The counters summed over all tasks; their size is fixed, whatever the number of documents."""
    parts = summaries.filter("slice is not null").select("slice", "counts").repartition("slice")
    rows = parts.mapInPandas(_add_up, "slice int, counts binary").collect()
    total = np.zeros((SLICES, COUNTERS // SLICES), np.uint64)
    for at, counts in rows:
        total[at] = np.frombuffer(counts, np.uint64)
    return total.ravel()


def _least_shared(n: int, percent: int) -> int:
    """The fewest runs that a set of ``n`` must share with any set similar enough to it."""
    return -(-percent * n // 100)


def _prefixes(frequencies, size: int, percent: int):
    """Each document's runs in the common order, as far as its prefix goes, with the matches it asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        usual = counts.mean()
        noise = usual + 4 * np.sqrt(usual) + 1
        for batch in batches:
            sizes, matches, tokens, buckets = [], [], [], []
            for found in _sets(batch.column(1), size):
                n = len(found)
                first = n - _least_shared(n, percent) + 1 if n else 0
                seen = counts[(found % COUNTERS).astype(np.int64)]
                order = np.lexsort((found, seen))[: first + MOST_MATCHES - 1]
                common = np.maximum(seen[order].astype(np.float64) - noise, 0)
                # Documents met in the part that counts for partners of equal size, plus those to compare: with k matches.
                met = np.cumsum(common)
                equal = n - -(-2 * percent * n // (100 + percent))
                reach = np.minimum(equal + np.arange(MOST_MATCHES), len(order) - 1)
                cost = met[reach] + reach + COMPARISON * met[reach] / np.arange(1, MOST_MATCHES + 1) if n else np.zeros(1)
                k = int(np.argmin(cost[: max(_least_shared(n, percent), 1)])) + 1  # never more than similar sets share
                sizes.append(n)
                matches.append(k)
                buckets.append(np.bincount((found >> np.uint64(57)).astype(np.int64), minlength=BUCKETS))
                tokens.append(found[order[: first + k - 1]].view(np.int64) if n else found.view(np.int64))
            ends = np.cumsum([0, *map(len, tokens)])
            flat = pa.array(np.concatenate(tokens) if tokens else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int32()), pa.array(matches, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
                 pa.ListArray.from_arrays(pa.array(range(0, BUCKETS * len(sizes) + 1, BUCKETS), pa.int32()),
                                          pa.array(np.concatenate([np.empty(0, np.int32), *buckets]).astype(np.int32)))],
                ["node", "n", "k", "tokens", "buckets"])

    return run


def _whole_sets(size: int):
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def whole(texts: pa.Array) -> pa.Array:
        found = [x.view(np.int64) for x in _sets(texts, size)]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found) if found else np.empty(0, np.int64)))

    return whole


def _similar(pairs: DataFrame, shapes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough; ``shapes`` has each node's bucket counts."""
    left, right = (shapes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("buckets").alias(f"in_{x}")) for x in "ab")
    most = F.aggregate(F.zip_with("in_a", "in_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    pairs = pairs.join(left, "a").join(right, "b").filter((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b")))
    pairs = materialize(pairs.select("a", "b"), "likely-pairs")

    named = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = texts.join(named, texts["doc_id"] == named["node"]).select("node", _whole_sets(size)("text").alias("runs"))
    sets = materialize(sets, "candidate-sets")
    left, right = (sets.select(F.col("node").alias(x), F.col("runs").alias(f"runs_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("runs_a", "runs_b")).cast("long")
    union = F.size("runs_a") + F.size("runs_b") - shared
    return pairs.join(left, "a").join(right, "b").filter(100 * shared >= percent * union).select("a", "b")


def _within_reach(position: str, n: str, other: Column | str, k: Column | str, percent: int) -> Column:
    """Whether a run at ``position`` of a set of ``n`` can be one of the first k shared with a set of ``other``."""
    together = F.col(n) + (F.col(other) if isinstance(other, str) else other)
    needed = F.ceil(percent * together / (100 + percent) - 1e-9)
    return F.col(position) <= F.col(n) - needed + k


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``n_shingles`` counts the distinct runs of ``size`` words (A-Z in lower
    case); a shorter text is one run.  ``component_id`` is the smallest id that
    links reach, where two documents link when ``percent`` hundredths of their
    joint runs are shared.  A null, empty or blank text has no runs and only
    itself for a group.  Rows that repeat an id count as one document, which
    links wherever one of its texts does; a row without id gets no group.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    summaries = materialize(texts.mapInArrow(_summaries(size), _SUMMARY), "set-summaries")
    frequencies = spark.sparkContext.broadcast(_frequencies(summaries))
    rows = summaries.filter("slice is null").select("doc_id", "n", "high", "low")
    classes = rows.filter("n > 0 and doc_id is not null").groupBy("n", "high", "low").agg(F.min("doc_id").alias("node"))
    classes = materialize(classes, "set-classes")

    prefixes = texts.mapInArrow(_prefixes(frequencies, size, percent), "node long, n int, k int, tokens array<long>, buckets array<int>")
    prefixes = prefixes.join(classes.select("node").distinct(), "node", "left_semi")
    prefixes = materialize(prefixes, "set-prefixes")
    postings = prefixes.select("node", "n", "k", F.posexplode("tokens").alias("at", "token")).withColumn("at", F.col("at") + 1)
    held = postings.groupBy("token").agg(F.count("*").alias("held")).filter("held > 1").select("token")
    postings = materialize(postings.join(held, "token"), "shared-postings")

    # Per shared run its hub, and the smallest set: whoever cannot match even that one leaves the run.
    runs = postings.groupBy("token").agg(F.min(F.struct("at", "node", "n", "k")).alias("hub"), F.min("n").alias("least"))
    smallest = F.greatest(F.col("least"), F.ceil(percent * F.col("n") / 100).cast("int"))
    shared = postings.join(runs, "token").filter(_within_reach("at", "n", smallest, F.col("k"), percent))
    shared = materialize(shared.drop("least"), "shared-runs")

    hub_k = F.least("k", "hub.k")
    to_hub = shared.filter(F.col("node") != F.col("hub.node")).filter(
        _within_reach("at", "n", "hub.n", hub_k, percent) & _within_reach("hub.at", "hub.n", "n", hub_k, percent)
        & (100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")))
    to_hub = materialize(to_hub.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct(),
                         "hub-pairs")
    links = materialize(_similar(to_hub, prefixes, texts, size, percent), "hub-links")
    joined = materialize(smallest_reachable(links), "hub-groups")

    # What no hub has connected: pairs across groups, at least one of them outside the hub's group.
    group = lambda name: joined.select(F.col("node").alias(f"{name}_node"), F.col("component").alias(name))
    placed = shared.withColumn("hub_node", F.col("hub.node")).join(group("own"), F.col("node") == F.col("own_node"), "left").join(
        group("hubs"), F.col("hub_node") == F.col("hubs_node"), "left").select(
        "token", "node", "n", "k", "at", F.coalesce("own", "node").alias("own"), F.coalesce("hubs", "hub_node").alias("hubs"))
    placed = materialize(placed.withColumn("stray", F.col("own") != F.col("hubs")), "placed-runs")
    one = placed.filter("stray").select("token", *(F.col(c).alias(f"{c}_a") for c in ("node", "n", "k", "at", "own")))
    other = placed.select("token", "stray", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "k", "at", "own")))
    k = F.least("k_a", "k_b")
    across = one.join(other, "token").filter((F.col("own_a") != F.col("own_b")) & (~F.col("stray") | (F.col("node_a") < F.col("node_b")))).filter(
        _within_reach("at_a", "n_a", "n_b", k, percent) & _within_reach("at_b", "n_b", "n_a", k, percent)
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    across = across.groupBy(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).agg(
        F.count("*").alias("matches"), F.min(k).alias("k")).filter("matches >= k").select("a", "b")
    more = _similar(across.join(to_hub, ["a", "b"], "left_anti"), prefixes, texts, size, percent)

    # Ids that stand for several texts tie those texts' classes together.
    named = rows.filter("n > 0 and doc_id is not null").join(classes, ["n", "high", "low"]).select("doc_id", "node")
    named = materialize(named.distinct(), "named-classes")
    ties = named.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a <> b")
    ties = named.join(ties.select("doc_id", "a"), "doc_id").select("a", F.col("node").alias("b"))
    groups = smallest_reachable(links.union(more).union(ties))
    of = named.join(groups, "node", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("component"))
    return rows.join(of, "doc_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One of the rows of ``docs`` of each group, the same one in every run.

    A document is an id with a text: different texts that share an id stand in
    groups of their own, and rows that repeat both count once.
    """
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("/"), F.coalesce("text", F.lit("")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), "text")
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "text"), size, percent)
    others = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct()
    return rows.join(others, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs, over a folder's documents."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)
