"""The exact nearest vectors by inner product, comparing only groups that can matter.

Vectors are grouped by their nearest pivot.  Each group is summed up by how
far its members lie from the pivot: the largest distance bounds every score a
query can reach there from above, the smallest ones guarantee scores from
below.  A query thus knows a score that its result will reach at least, and
only groups that may hold more are copied to it.  There, blocks of queries and
vectors meet in one matrix product, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.sources.storage import materialize

PIVOTS = 64
PIVOT_SAMPLE = 4096
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def choose_pivots(vectors: DataFrame, pivots: int, seed: int = 7) -> np.ndarray:
    """Pivots that lie far apart, from a bounded sample of the vectors that is the same in every run."""
    rows = vectors.orderBy(F.xxhash64("id", F.lit(seed))).limit(PIVOT_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    sample = _matrix(rows)
    chosen, far = [0][: len(sample)], np.full(len(sample), np.inf)
    while 0 < len(chosen) < min(pivots, len(sample)):
        far = np.minimum(far, np.square(sample - sample[chosen[-1]]).sum(axis=1))
        if not far.max():
            break
        chosen.append(int(far.argmax()))
    return sample[chosen]


def _assign(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = np.square(pivots).sum(axis=1)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                group = np.argmin(squares - 2 * vectors @ pivots.T, axis=1)
                radius = np.sqrt(np.square(vectors - pivots[group]).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group, pa.int32()), pa.array(radius)],
                                                 [*batch.schema.names, "group", "radius"])

    return run


def _needed(pivots: np.ndarray, summaries: list, k: int):
    """For each query the groups that may hold one of its ``k`` best."""
    groups = np.array([row["group"] for row in summaries], np.int64)
    widest = np.array([row["widest"] for row in summaries])
    near = [(at, radius) for at, row in enumerate(summaries) for radius in row["nearest"]]
    near_at, near_radius = np.array([at for at, _ in near], np.int64), np.array([radius for _, radius in near])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            queries = _matrix(batch.column("vector"))
            centre = queries @ pivots[groups].T
            length = np.sqrt(np.square(queries).sum(axis=1, keepdims=True))
            sure = centre[:, near_at] - length * near_radius
            # One of the vectors counted on may be the query itself.
            least = np.partition(sure, -(k + 1), axis=1)[:, -(k + 1)] if sure.shape[1] > k else np.full(len(queries), -np.inf)
            slack = 1e-6 * (1 + np.abs(centre) + length * widest)
            query, group = np.nonzero(centre + length * widest + slack >= least[:, None])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(query)), batch.column("vector").take(pa.array(query)),
                 batch.column("group").take(pa.array(query)), pa.array(groups[group], pa.int32())], ["id", "vector", "home", "group"])

    return run


def _solve(k: int):
    """The ``k`` best vectors of one block for each query of one block."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and vectors.num_rows:
            ids = np.sort(vectors["id"].to_numpy())
            order = np.argsort(vectors["id"].to_numpy(), kind="stable")
            scores = _matrix(queries["vector"].combine_chunks()) @ _matrix(vectors["vector"].combine_chunks())[order].T
            for query, row in zip(queries["id"].to_pylist(), scores):
                row = np.where(ids == query, -np.inf, row)
                # All ties of the k-th score stay in, so that the smaller id can win.
                best = np.flatnonzero(row >= np.partition(row, -k)[-k]) if len(row) > k else np.arange(len(row))
                best = best[np.argsort(-row[best], kind="stable")][:k]
                out += [(query, int(ids[i]), int(row[i])) for i in best if np.isfinite(row[i])]
        columns = zip(*out) if out else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def _query_parts(homes: dict[int, int]) -> tuple[Column, Column]:
    """The first part and the number of parts for the queries of each home group, from how many there are.

    Small groups share a part and large ones have several, so a vector is
    copied at most once for every full block of queries.
    """
    found, part, held = {-1: (0, 1)}, 0, 0
    for home, n in sorted(homes.items()):
        if held and held + n > QUERY_BLOCK:
            part, held = part + 1, 0
        found[home] = part, max(-(-n // QUERY_BLOCK), 1)
        part, held = part + found[home][1] - 1, held + n if n <= QUERY_BLOCK else QUERY_BLOCK
    of = lambda at: F.create_map(*(F.lit(x) for home, places in found.items() for x in (home, places[at])))[F.col("home")]
    return of(0), of(1)


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every row that ``is_query`` marks.

    ``vectors`` has ``id`` (long, unique) and ``vector`` (an array of whole
    numbers as doubles, all of one length, whose products stay below 2**53).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores rank by the smaller id, and a table with fewer vectors gives fewer
    rows.  Rows without id or vector take no part.  Repeated rows of an id are
    one vector.
    """
    vectors = vectors.select("id", "vector", is_query.alias("query"))
    vectors = materialize(vectors.filter("id is not null and vector is not null").dropDuplicates(["id"]),
                          "vectors")
    centres = choose_pivots(vectors, pivots)
    if not centres.size:
        return vectors.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                              F.col("id").alias("score")).filter("false")
    placed = vectors.mapInArrow(_assign(centres), "id long, vector array<double>, query boolean, group int, radius double")
    placed = materialize(placed, "grouped-vectors")

    nearest = placed.withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy("radius"))).filter(F.col("place") <= k + 1)
    nearest = nearest.groupBy("group").agg(F.collect_list("radius").alias("nearest"))
    sizes = placed.groupBy("group").agg(F.count("*").alias("n"), F.max("radius").alias("widest"))
    summaries = sizes.join(nearest, "group").collect()  # a row per pivot

    wanted = placed.filter("query").select("id", "vector", "group").mapInArrow(
        _needed(centres, summaries, k), "id long, vector array<double>, home int, group int")
    parts = {row["group"]: -(-row["n"] // VECTOR_BLOCK) for row in summaries}
    blocks = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))[F.col("group")]
    first, parts = _query_parts({row["group"]: row["n"] for row in placed.filter("query").groupBy("group").agg(F.count("*").alias("n")).collect()})
    queries = materialize(wanted.select("id", "vector", "group", (first + F.pmod(F.xxhash64("id"), parts)).alias("part")), "routed-queries")

    places = materialize(queries.select("part", "group").distinct(), "query-places")
    copies = placed.select("id", "vector", "group", F.pmod(F.xxhash64("id"), blocks).alias("block")).join(places, "group")
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    key = ["part", "group", "block"]
    found = queries.groupBy(*key).cogroup(copies.groupBy(*key)).applyInArrow(_solve(k), "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on components in steps of 1/256."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.filter(finite).select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector"))
    return nearest_by_inner_product(vectors, F.col("id") % 50 == 0, k=5)
