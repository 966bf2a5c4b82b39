"""Words and word windows of whole texts as 64-bit hashes, a batch at a time.

Texts are read straight from their Arrow buffers: one pass over the bytes
marks words (runs of bytes other than blank, tab, line feed, vertical tab,
form feed and carriage return) and hashes them all at once, so no Python
string is made per word.  Equal words always have equal hashes; two different
ones share a hash with a chance of about 2**-64, which the callers accept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
# Bytes of text hashed at once, unless a single text is longer.
CHUNK_BYTES = 1 << 20

_TABLE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
_WINDOW_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (one-to-one on 64-bit values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_FACTOR, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)


def segment_hashes(data: np.ndarray, starts: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """A hash of each segment that begins at ``starts`` and ends where the next begins.

    Bytes outside ``counted`` are left out; they may only stand at a segment's end.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    n = len(data)
    up, down = (_UP, _DOWN) if n <= CHUNK_BYTES else (_powers(_FACTOR, n), _powers(_INVERSE, n))
    terms = _TABLE[data] * up[:n]
    if counted is not None:
        terms[~counted] = 0
    return mix(np.add.reduceat(terms, starts) * down[starts])


class Texts:
    """The bytes of some texts on end, with the words in them.

    ``ends[i]`` is where text i ends in ``data``; ``word_at[i]:word_at[i+1]``
    are its words, whose first bytes are ``starts``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, fold_case: bool):
        if fold_case:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        self.data, self.bounds = data, bounds
        self.in_word = ~np.isin(data, SPACES)
        first = self.in_word.copy()
        first[1:] &= ~self.in_word[:-1]
        begins = bounds[:-1][bounds[:-1] < bounds[1:]]
        first[begins] = self.in_word[begins]
        self.starts = np.flatnonzero(first)
        self.word_at = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> np.ndarray:
        return segment_hashes(self.data, self.starts, self.in_word)


def texts_of(column: pa.Array, fold_case: bool = False) -> Iterator[Texts]:
    """The column's texts in order, in chunks of about ``CHUNK_BYTES``; nulls are empty texts."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield Texts(data[offsets[at]: offsets[end]], offsets[at: end + 1] - offsets[at], fold_case)
        at = end


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; none when there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out = mix(out * _WINDOW_FACTOR + words[k: k + n])
    return out


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The set of word runs of a text, sorted; a shorter text is one run of all its words."""
    return np.unique(windows(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)
