"""Encoding and decoding with a SentencePiece BPE model, many words at a time.

The model joins the best-ranked pair of neighbouring symbols, the leftmost of
equal ones, until no pair is a piece.  Words do not influence each other, so
all new words of a batch are merged together: their symbols lie in one flat
array, and every round looks up the ranks of all neighbouring pairs, takes the
least rank per word and joins its pairs in all words at once.  A word leaves
the array when it has no pair left.  Encoded words are kept for later texts.

Supported are models as used for language models: BPE with byte fallback,
no text normalisation and a blank put before the text.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from rentwise.llm.byte_pairs import tokenizer_folder

BLANK = "▁"
# Encoded words that a process remembers before it starts afresh.
REMEMBERED = 500_000
NO_PAIR = np.iinfo(np.int32).max


class PieceModel:
    """The pieces of a model as arrays, with its merge rules and a store of encoded words."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = {model.id_to_piece(i): i for i in ids
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.spelled = [model.id_to_piece(i).replace(BLANK, " ").encode() if model.id_to_piece(i) in plain else b"" for i in ids]
        self.controls = np.array([model.is_control(i) for i in ids])
        for value, i in enumerate(self.byte_ids):
            self.spelled[i] = bytes([value])

        # Symbols are the pieces and, above them, single characters that only occur inside pieces.
        self.symbols = dict(plain)
        for piece in plain:
            for character in piece:
                self.symbols.setdefault(character, len(ids) + len(self.symbols))
        self.width = len(ids) + len(self.symbols) + 1
        scores = {i: model.get_score(i) for i in plain.values()}
        rank_of = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted(
            (self.symbols[piece[:cut]] * self.width + self.symbols[piece[cut:]], rank_of[scores[i]], i)
            for piece, i in plain.items() for cut in range(1, len(piece))
            if piece[:cut] in self.symbols and piece[cut:] in self.symbols)
        self.pair_keys, self.pair_ranks, self.pair_ids = np.array(pairs, np.int64).reshape(-1, 3).T.copy()

        # A text may be cut before a blank unless some piece has that blank after another character.
        if any(BLANK in piece.lstrip(BLANK) for piece in plain):
            raise ValueError("pieces with a blank inside are not supported")
        self.of_character = np.full(0x110000, self.width - 1, np.int32)
        for character in filter(lambda symbol: len(symbol) == 1, self.symbols):
            self.of_character[ord(character)] = self.symbols[character]
        alone = "\n" if not any("\n" in piece for piece in plain) else ""
        self.word = re.compile(f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+" + (f"|{alone}" if alone else ""))
        self.known: dict[str, bytes] = {}

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined symbol of each pair; ``NO_PAIR`` where the two do not make a piece."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        return np.where(found, self.pair_ranks[at], NO_PAIR), self.pair_ids[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """The encoded form of each word: its ids as little-endian 32-bit integers."""
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.of_character[characters].astype(np.int64)
        at = np.arange(len(symbols))  # the character where a symbol begins
        lengths = np.array([len(w) for w in words], np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        final = np.full(len(symbols), -1, np.int64)
        ranks, joined = self._pairs(symbols, word, at)
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
            over = best == NO_PAIR
            final[at[over]] = symbols[over]
            chosen = self._joinable(symbols, word, ranks, joined, np.flatnonzero((ranks == best) & ~over))
            symbols[chosen] = joined[chosen]
            stays = ~over
            stays[chosen + 1] = False
            moved = np.cumsum(stays)[chosen] - 1
            symbols, at, word, ranks, joined = symbols[stays], at[stays], word[stays], ranks[stays], joined[stays]
            changed = np.concatenate([moved, moved[moved > 0] - 1])  # only pairs next to a joined one are new
            ranks[changed], joined[changed] = self._pairs(symbols, word, changed)
        return self._spell(characters, final, lengths)

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined symbol of each symbol in ``at`` with the next one of its word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        ranks, joined = self.look_up(symbols[at], symbols[after])
        return np.where((word[at] == word[after]) & (after > at), ranks, NO_PAIR), joined

    def _joinable(self, symbols, word, ranks, joined, pairs) -> np.ndarray:
        """Which of the best-ranked ``pairs`` the model would join before it turns to any other pair.

        From left to right, every other one of overlapping pairs, up to the
        first whose joining makes a new pair of the same or a better rank.
        """
        if not len(pairs):
            return pairs
        new_run = np.append(True, np.diff(pairs) != 1)
        start = pairs[np.maximum.accumulate(np.where(new_run, np.arange(len(pairs)), 0))]
        pairs = pairs[(pairs - start) % 2 == 0]
        own = joined[pairs]
        twin = np.append(False, np.diff(pairs) == 2)  # the symbol before has just been joined, too
        before = np.where(twin, np.roll(own, 1), symbols[pairs - 1])
        has_before = (pairs > 0) & (word[pairs - 1] == word[pairs])
        after = np.minimum(pairs + 2, len(symbols) - 1)
        has_after = (pairs + 2 < len(symbols)) & (word[after] == word[pairs])
        stops = has_before & (self.look_up(before, own)[0] <= ranks[pairs])
        stops |= has_after & (self.look_up(own, symbols[after])[0] <= ranks[pairs])
        stops_before = np.cumsum(stops) - stops
        first = np.append(True, word[pairs][1:] != word[pairs][:-1])
        at_first = stops_before[np.maximum.accumulate(np.where(first, np.arange(len(pairs)), 0))]
        return pairs[stops_before == at_first]

    def _spell(self, characters: np.ndarray, final: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The ids of each word, from the symbols at its characters; characters that are no piece become their bytes."""
        made = np.flatnonzero(final >= 0)
        ids, unknown = final[made], np.flatnonzero(final[made] >= len(self.spelled))
        owner = np.repeat(np.arange(len(lengths)), lengths)[made]
        if len(unknown):
            spelled = [[self.byte_ids[b] for b in chr(c).encode()] for c in characters[made[unknown]].tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = [len(x) for x in spelled]
            into = np.repeat(np.isin(np.arange(len(ids)), unknown), sizes)
            ids, owner = np.repeat(ids, sizes), np.repeat(owner, sizes)
            ids[into] = [i for x in spelled for i in x]
        flat = ids.astype("<u4").tobytes()
        ends = np.searchsorted(owner, np.arange(1, len(lengths) + 1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with the begin and end ids."""
        cut = [self.word.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*cut).difference(self.known))
        self.known.update(zip(new, self.merge(new)))
        edges = (np.array([self.begin], "<u4").tobytes(), np.array([self.end], "<u4").tobytes())
        return [np.frombuffer(edges[0] + b"".join(map(self.known.__getitem__, words)) + edges[1], "<u4") for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids: without control ids and the blank put before the text; a broken byte becomes U+FFFD."""
        parts = np.split(ids, np.flatnonzero(self.controls[ids]))  # bytes on either side of a control id do not combine
        text = "".join(self._text(b"".join(map(self.spelled.__getitem__, part.tolist()))) for part in parts)
        return text[1:] if text[:1] == " " else text

    @staticmethod
    def _text(spelled: bytes) -> str:
        try:
            return spelled.decode()
        except UnicodeDecodeError:
            return "".join("�" if "\udc80" <= c <= "\udcff" else c for c in spelled.decode(errors="surrogateescape"))


@functools.cache
def piece_model(folder: str, name: str = "piece_bpe_32k.model") -> PieceModel:
    return PieceModel(os.path.join(folder, name))


def _portions(texts: pa.Array, characters: int = 1 << 21) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > characters:
            yield held
            held, size = [], 0
    yield held


def encode_texts(folder: str | None = None):
    """A column function: text to its ids, with begin and end ids; a null text counts as empty."""
    folder = tokenizer_folder(folder)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        model = piece_model(folder)
        found = [ids for part in _portions(texts) for ids in model.encode(part)]
        ends = np.cumsum([0, *map(len, found)])
        flat = np.concatenate(found).view(np.int32) if found else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    return encode


def decode_ids(folder: str | None = None):
    """A column function: ids to their text; null for null."""
    folder = tokenizer_folder(folder)

    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        model = piece_model(folder)
        return pa.array([None if ids is None else model.decode(np.array(ids, np.int64)) for ids in lists.to_pylist()], pa.string())

    return decode


def _digests(folder: str):
    names = {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}

    @F.arrow_udf(T.StructType([T.StructField(name, kind) for name, kind in names.items()]))
    def digest(texts: pa.Array) -> pa.Array:
        model = piece_model(folder)
        rows = [(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(model.decode(ids).encode()).hexdigest())
                for part in _portions(texts) for ids in model.encode(part)]
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], list(names))

    return digest


def encoding_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` the number of ids and checksums of the ids and of the text decoded from them.

    The ids are checked where they are made, so they never leave the task.
    """
    return docs.select("doc_id", _digests(tokenizer_folder(folder))("text").alias("digest")).select("doc_id", "digest.*")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of the SentencePiece encoding and its round trip for every document of a folder."""
    return encoding_digests(spark.read.parquet(f"{root}/documents.parquet"))
