"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers spell out the same bytes.  The tokens of a text, as rows over
its bytes, form a sparse incidence matrix; multiplying one tokenizer's matrix
by the other's transposed links the tokens that overlap.  Where tokens of both
end at the same byte the text falls into groups, the smallest stretches that
can be exchanged for one another; the groups' own incidence over the bytes,
multiplied by either transposed matrix, tells which tokens share a group.

The matrices are plain arrays in compressed sparse rows, and products are
formed row by row (Gustavson's method) for many texts at a time.  Links of the
same two token ids are counted over all documents, which shows the usual
counterpart of a token.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.byte_pairs import byte_pair_encoding, tokenizer_folder
from rentwise.llm.sentence_pieces import piece_model
from rentwise.sources.storage import materialize

# Characters tokenized together, and bytes multiplied together.
PORTION = 1 << 20
BLOCK = 1 << 20
# Id pairs that hold more than this share of all linked pairs are broadcast; there can be no more than its inverse.
FREQUENT_SHARE = 1 / (1 << 18)


class Rows(NamedTuple):
    """A sparse matrix of ones: row ``i`` has its ones in the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Rows:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))])
        return Rows(starts, rows[np.argsort(self.columns, kind="stable")])


def intervals(ends: np.ndarray, first: int = 0) -> Rows:
    """The incidence of consecutive stretches of bytes, given by their ends, over the bytes from ``first`` on."""
    starts = np.concatenate([[0], ends - first])
    return Rows(starts, np.arange(starts[-1]))


def product(left: Rows, right: Rows, width: int) -> Rows:
    """Where ``left @ right`` is not zero: each row is the union of the rows of ``right`` that ``left`` picks."""
    sizes = np.diff(right.starts)[left.columns]
    shift = np.repeat(right.starts[left.columns] - np.cumsum(sizes) + sizes, sizes)
    columns = right.columns[np.arange(len(shift)) + shift]
    cells = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes) * width + columns
    if np.any(cells[1:] < cells[:-1]):
        cells.sort()
    cells = cells[np.append(True, cells[1:] != cells[:-1])] if len(cells) else cells
    rows = cells // max(width, 1)
    return Rows(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(left.starts) - 1))]), cells - rows * width)


class Alignment(NamedTuple):
    """Links ``link_a[k]``–``link_b[k]`` between token numbers, and each group's end in the tokens of either side."""

    link_a: np.ndarray
    link_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two sequences of tokens, given by their sizes in bytes, that spell out the same bytes.

    Long sequences are multiplied in blocks that end where a group ends, so
    memory stays bounded unless a single group is very long.
    """
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    group_ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
    cuts = np.flatnonzero(np.diff(group_ends // BLOCK, append=-1)) + 1
    found, at = [], (0, 0, 0, 0)  # group, byte, token of a, token of b
    for cut in cuts.tolist():
        group, byte, a, b = at
        at = cut, int(group_ends[cut - 1]), *(int(np.searchsorted(ends, group_ends[cut - 1])) + 1 for ends in (ends_a, ends_b))
        tokens_a, tokens_b = intervals(ends_a[a:at[2]], byte), intervals(ends_b[b:at[3]], byte)
        groups, width = intervals(group_ends[group:cut], byte), at[1] - byte
        of_a, of_b = tokens_a.transposed(width), tokens_b.transposed(width)
        links = product(tokens_a, of_b, at[3] - b)
        found.append((np.repeat(np.arange(a, at[2]), np.diff(links.starts)), links.columns + b,
                      product(groups, of_a, at[2] - a).starts[1:] + a, product(groups, of_b, at[3] - b).starts[1:] + b))
    return Alignment(*map(np.concatenate, zip(*found))) if found else Alignment(*[np.empty(0, np.int64)] * 4)


class Tokenizers:
    """Both tokenizers of a folder, with the bytes of their tokens."""

    def __init__(self, folder: str):
        self.bytes_a, self.pieces = byte_pair_encoding(folder), piece_model(folder)
        self.sizes_a = np.array([len(self.bytes_a.decode_single_token_bytes(i)) for i in range(self.bytes_a.n_vocab)])
        self.sizes_b = np.array([len(x) for x in self.pieces.spelled])
        # Token ids as text with what follows them: within a side, at its end, and likewise for the other side.
        self.width_a, self.width_b = len(self.sizes_a), len(self.sizes_b)
        self.written = [b"%d%s" % (i, after) for width, marks in ((self.width_a, b",|"), (self.width_b, b",;"))
                        for after in (marks[:1], marks[1:]) for i in range(width)]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """The ids of each text on either side; None where there is no text or the tokens spell something else."""
        pairs = []
        for text, b in zip(texts, self.pieces.encode(texts)):
            a, b, size = self.bytes_a.encode_to_numpy(" " + text, disallowed_special=()), b[1:-1], len(text.encode()) + 1
            # Tokens are cut out of the text one after the other: if they are as long, they are the text.
            # Pieces differ from it only where it holds the mark that they use for a blank, which is longer than a blank.
            same = text and self.sizes_a[a].sum() == size and self.sizes_b[b].sum() == size
            pairs.append((a.astype(np.int64), b.astype(np.int64)) if same else None)
        return pairs

    def write_groups(self, ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment) -> np.ndarray:
        """Numbers into ``written`` that spell the groups one after the other, those of ``a`` before those of ``b``."""
        last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        last_a[found.group_a - 1] = last_b[found.group_b - 1] = True
        before_a = np.repeat(np.concatenate([[0], found.group_b[:-1]]), np.diff(found.group_a, prepend=0))
        before_b = np.repeat(found.group_a, np.diff(found.group_b, prepend=0))
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + before_a] = ids_a + last_a * self.width_a
        order[np.arange(len(ids_b)) + before_b] = ids_b + 2 * self.width_a + last_b * self.width_b
        return order


@functools.cache
def tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of some documents at a time; a null text counts as empty."""
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            docs.append(doc.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > PORTION:
                yield docs, texts
                docs, texts, size = [], [], 0
    yield docs, texts


def _aligned(both: Tokenizers, texts: list[str]) -> Iterator[tuple | None]:
    """Per text its ids on either side and their alignment, all in numbers of that text; texts are aligned together."""
    encoded = both.encode(texts)
    kept = [x for x in encoded if x]
    if kept:
        flat_a, flat_b = (np.concatenate(side) for side in zip(*kept))
        found = align(both.sizes_a[flat_a], both.sizes_b[flat_b])
    a = b = link = group = 0
    for ids in encoded:
        if ids is None:
            yield None
            continue
        next_a, next_b = a + len(ids[0]), b + len(ids[1])
        next_link, next_group = np.searchsorted(found.link_a, next_a), np.searchsorted(found.group_a, next_a) + 1
        yield *ids, Alignment(found.link_a[link:next_link] - a, found.link_b[link:next_link] - b,
                              found.group_a[group:next_group] - a, found.group_b[group:next_group] - b)
        a, b, link, group = next_a, next_b, next_link, next_group


_GROUPS = pa.schema([("doc_id", pa.int64()), ("groups", pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])))])


def aligned_groups(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The smallest exchangeable stretches of tokens of every text.

    One row per row of ``docs(doc_id, text)``: ``groups``, an array of structs
    with the byte-level BPE ids ``a`` and the SentencePiece ids ``b`` of each
    group, in the order of the text.  All tokens of a group are linked with one
    another by sharing it.  No groups for null and empty texts, and for the
    few that either tokenizer does not spell out exactly.
    """
    folder = tokenizer_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(folder)
        for ids, texts in _portions(batches):
            groups = []
            for found in _aligned(both, texts):
                a, b, own = found or (*[np.empty(0, np.int64)] * 2, align(*[np.empty(0, np.int64)] * 2))
                groups.append([{"a": x, "b": y} for x, y in zip(np.split(a, own.group_a)[:-1], np.split(b, own.group_b)[:-1])])
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "groups": groups}, _GROUPS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, groups array<struct<a:array<int>,b:array<int>>>")


_ALIGNED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])


def _summaries(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, row = tokenizers(folder), TaskContext.get().partitionId() << 40
        for docs, texts in _portions(batches):
            rows = []
            for doc, found in zip(docs, _aligned(both, texts)):
                row += 1
                if found is None:
                    rows.append((row, doc, 0, 0, 0, 0, "", [], []))
                    continue
                a, b, own = found
                pairs, times = np.unique(a[own.link_a] * both.width_b + b[own.link_b], return_counts=True)
                written = b"".join(map(both.written.__getitem__, both.write_groups(a, b, own).tolist()))
                rows.append((row, doc, len(a), len(b), len(own.group_a), len(own.link_a),
                             hashlib.sha256(written[:-1]).hexdigest(), pairs, times))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ALIGNED)], schema=_ALIGNED)

    return run


def alignment_summary(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How the two tokenizers' tokens correspond in every document, and how usual its links are in the corpus.

    One row per row of ``docs(doc_id, text)``: tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links`` (overlapping tokens), a checksum of the groups'
    ids, ``n_best``: links to a token's most usual counterparts, ties included,
    and ``count_sum``: over all links, in how many documents their two ids are
    linked.  Repeated rows count as documents of their own.  Texts without
    tokens (see ``aligned_groups``) have zeros and an empty checksum.

    Pairs with a large share of all links are few and looked up in every task;
    only the others, none of them frequent, are joined by a shuffle.
    """
    folder = tokenizer_folder(folder)
    stored = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _summaries(folder), "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
                            " pairs array<long>, times array<int>"), "alignment", compression="zstd")
    n_docs = stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    n_docs = materialize(n_docs.withColumn("a", F.expr(f"pair div {len(piece_model(folder).spelled)}")), "linked-pairs")
    highest = n_docs.groupBy("a").agg(F.max("n_docs").alias("highest"))  # at most one row per token of the vocabulary
    counts = n_docs.join(F.broadcast(highest), "a").select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))
    least = (n_docs.agg(F.sum("n_docs")).first()[0] or 0) * FREQUENT_SHARE
    frequent, others = F.broadcast(counts.filter(F.col("n_docs") > least)), counts.filter(F.col("n_docs") <= least)

    links = stored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    known = links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(others, "pair"))
    sums = known.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                    F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return stored.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers correspond in every document of a folder."""
    return alignment_summary(spark.read.parquet(f"{root}/documents.parquet"))
