"""Packing tokenized documents into training sequences with hardly any padding.

Bounded-space online packing: each task walks once through its documents and
keeps a fixed number of partly filled windows.  What is left of a document
after cutting off full windows goes where it fits best; when it fits nowhere
and all windows are in use, the fullest one is sent off.  The windows still
open at a task's end are merged with those of neighbouring tasks.

A window that would be sent off with a wide gap is first topped up with the
beginning of the document at hand, so cuts are rare and padding stays low.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.byte_pairs import byte_pair_encoding, tokenizer_folder
from rentwise.sources.storage import materialize

OPEN_WINDOWS = 64
# A window is sent off with at most this share of padding.
WIDEST_GAP = 1 / 128
# Tasks whose open windows are merged together.
MERGED_TASKS = 16

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open_in", pa.int64())])
_SQL_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"

Piece = tuple[int | None, int, int, np.ndarray]  # document, start in it, tokens in it, ids


class Windows:
    """A fixed number of open windows; ``done`` has those sent off."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.gap = size, most, int(size * WIDEST_GAP)
        self.free: list[tuple[int, int]] = []  # (free tokens, window), sorted
        self.pieces: dict[int, list[Piece]] = {}
        self.made = 0
        self.done: list[list[Piece]] = []

    def place(self, piece: Piece) -> None:
        doc, start, total, ids = piece
        while len(ids) >= self.size:
            self.done.append([(doc, start, total, ids[: self.size])])
            start, ids = start + self.size, ids[self.size:]
        if not len(ids):
            return
        at = bisect_left(self.free, (len(ids), -1))
        if at < len(self.free):
            free, window = self.free.pop(at)
        elif len(self.free) < self.most:
            free, window = self.size, self.made
            self.made, self.pieces[window] = self.made + 1, []
        else:
            free, window = self.free.pop(0)
            full = self.pieces.pop(window)
            if free > self.gap:
                full.append((doc, start, total, ids[:free]))
                start, ids = start + free, ids[free:]
            self.done.append(full)
            return self.place((doc, start, total, ids))
        self.pieces[window].append((doc, start, total, ids))
        if free > len(ids):
            insort(self.free, (free - len(ids), window))
        else:
            self.done.append(self.pieces.pop(window))


def _rows(sequence: list[Piece], number: int) -> Iterator[tuple]:
    offset = 0
    for doc, start, total, ids in sequence:
        yield doc, start, len(ids), total, ids.astype("<u4").tobytes(), number, offset
        offset += len(ids)


def _pack(folder: str, size: int, end_id: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = byte_pair_encoding(folder), TaskContext.get().partitionId()
        windows, rows, number, held = Windows(size, most), [], task << 33, 0

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.uint32(end_id))
                windows.place((doc.as_py(), 0, len(ids), ids))
                for sequence in windows.done:
                    rows += [(*row, None) for row in _rows(sequence, number)]
                    number, held = number + 1, held + 4 * size
                windows.done.clear()
                if held > 1 << 22:
                    yield table()
                    rows, held = [], 0
        for sequence in windows.pieces.values():
            rows += [(*row, task // MERGED_TASKS) for row in _rows(sequence, number)]
            number += 1
        if rows:
            yield table()

    return run


def _merge(size: int):
    """Put the pieces of open windows on end and cut them into full windows.

    What is left at the end is cut into powers of two, the longest first:
    sequences of such lengths form batches of their own without padding.
    """

    def run(key: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        left, room, rows = sum(piece["length"] for piece in pieces), 0, []
        number, offset = (1 << 62) + (key[0].as_py() << 33) - 1, 0
        for piece in pieces:
            at = 0
            while at < piece["length"]:
                if not room:
                    room = size if left >= size else 1 << (left.bit_length() - 1)
                    number, offset = number + 1, 0
                take = min(room, piece["length"] - at)
                rows.append(piece | {"start": piece["start"] + at, "length": take, "ids": piece["ids"][4 * at: 4 * (at + take)],
                                     "sequence_id": number, "offset": offset})
                at, room, left, offset = at + take, room - take, left - take, offset + take
        return pa.Table.from_pylist(rows, _PIECES).drop_columns("open_in")

    return run


def pack_documents(docs: DataFrame, folder: str | None = None, size: int = 1024, end_id: int = 0,
                   open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of tokenized documents with their places in sequences of at most ``size`` tokens.

    Each text of ``docs(doc_id, text)`` becomes its tokens and ``end_id``; a
    null or empty text is ``end_id`` alone.  One row per piece: ``doc_id``,
    ``start`` and ``length`` in the document's tokens, ``doc_tokens``, ``ids``
    (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    there.  Every token lies in exactly one piece and a sequence has no gaps.
    Repeated rows are packed as often as they occur; ids may be missing.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    packed = materialize(rows.mapInArrow(_pack(tokenizer_folder(folder), size, end_id, open_windows), f"{_SQL_PIECES}, open_in long"),
                         "packed", compression="zstd")
    merged = packed.filter("open_in is not null").groupBy("open_in").applyInArrow(_merge(size), _SQL_PIECES)
    return packed.filter("open_in is null").drop("open_in").union(merged)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of a folder's documents lies in the packed sequences, with a checksum of its tokens."""
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
