"""Tokenizing, packing and length counts against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rentwise.llm import packing, sentence_pieces, token_lengths

FOLDER = os.environ["TOKENIZER_DIR"]
#: Odd texts: empty, blank, control characters, markers as plain text, scripts without blanks, very long words.
ODD = ["", None, " ", "   a  b ", "\n\n\n", "a\t\n b", "▁x ▁", "\x00a\x1f b\x85c\xa0 d", "日本語のテキスト", "aaaa" * 2000, "abab" * 9,
       " " * 70, "😀 é ñ’s I'll", "<s> </s> <0x0A> <unk> <|endoftext|>x<|endoftext|>", "12345 67.8", "the the the"]


def texts() -> list[str | None]:
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("thearionsd  \n.,09éß語") for _ in range(rng.randint(1, 400))) for _ in range(150)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", -1) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(3)


@pytest.fixture(scope="module")
def byte_pairs():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts()], add_special_tokens=False)]


def check_packing(pieces, encoded, size):
    """Every token once and in order, sequences without gaps and no longer than ``size``; returns the share of padding."""
    of_doc, of_sequence = {}, {}
    for p in pieces:
        of_doc.setdefault(p["doc_id"], []).append(p)
        of_sequence.setdefault(p["sequence_id"], []).append(p)
    for doc, own in of_doc.items():
        ids = b"".join(p["ids"] for p in sorted(own, key=lambda p: p["start"]))
        assert ids == struct.pack(f"<{len(encoded[doc])}I", *encoded[doc]) and {p["doc_tokens"] for p in own} == {len(encoded[doc])}
    lengths = []
    for own in of_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at and p["length"] > 0
            at += p["length"]
        lengths.append(at)
    assert max(lengths) <= size and set(of_doc) == set(encoded)
    padding = sum(size - n for n in lengths if n & (n - 1))
    return padding / (padding + sum(lengths))


@pytest.mark.parametrize("size, windows", [(1024, 64), (64, 3)])
def test_every_token_is_packed_once(docs, byte_pairs, size, windows):
    pieces = packing.pack_documents(docs, FOLDER, size=size, open_windows=windows).collect()
    assert check_packing(pieces, {i: ids + [0] for i, ids in enumerate(byte_pairs)}, size) < 0.02


def test_packing_repeated_rows_missing_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b"), (2 ** 60 + 1, "a"), (2 ** 60 + 1, "a")], "doc_id long, text string")
    got = packing.pack_documents(rows, FOLDER).groupBy("doc_id").agg(F.sum("length"), F.max("doc_tokens")).collect()
    assert sorted(map(tuple, got), key=str) == [(2 ** 60 + 1, 4, 2), (None, 3, 3)]
    assert packing.pack_documents(rows.limit(0), FOLDER).count() == 0


def test_limits_of_the_length_histogram(spark, docs, byte_pairs, monkeypatch):
    monkeypatch.setattr(token_lengths, "BLOCK", 50)
    lengths = [len(ids) for ids in byte_pairs]
    limits = token_lengths.context_limits(token_lengths.length_histogram(docs, FOLDER))
    got = {r["n_tokens"]: tuple(r)[1:] for r in limits.collect()}
    for limit in set(lengths):
        whole = [n for n in lengths if n <= limit]
        n, cut, share, tokens, kept = got.pop(limit)
        assert (n, cut, tokens, kept) == (lengths.count(limit), len(lengths) - len(whole), sum(whole), sum(min(x, limit) for x in lengths))
        assert share == pytest.approx(len(whole) / len(lengths))
    assert not got
    assert token_lengths.length_for_share(limits, 0.5) == sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    empty = token_lengths.context_limits(token_lengths.length_histogram(docs.limit(0), FOLDER))
    assert empty.count() == 0 and token_lengths.length_for_share(empty, 0.5) is None


def test_sentence_pieces_equal_the_library(spark, docs):
    library = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    encoded = docs.select("doc_id", "text", sentence_pieces.encode_texts(FOLDER)("text").alias("pieces"))
    rows = encoded.select("*", sentence_pieces.decode_ids(FOLDER)("pieces").alias("again")).collect()
    for row in rows:
        expected = [1, *library.encode(row["text"] or ""), 2]
        assert row["pieces"] == expected and row["again"] == library.decode(expected)
    digests = {r["doc_id"]: r for r in sentence_pieces.encoding_digests(docs, FOLDER).collect()}
    for row in rows:
        got = digests[row["doc_id"]]
        assert got["n_tokens"] == len(row["pieces"])
        assert got["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(row['pieces'])}I", *row["pieces"])).hexdigest()
        assert got["decoded_sha256"] == hashlib.sha256(row["again"].encode()).hexdigest()


def test_decoding_broken_bytes_equals_the_library():
    library = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    model = sentence_pieces.piece_model(FOLDER)
    rng = random.Random(5)
    for _ in range(300):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000), 1, 2]) for _ in range(rng.randint(0, 9))]
        assert model.decode(np.array(ids, int)) == library.decode(ids), ids


def test_checksums_of_packed_pieces(spark, docs):
    row = packing.pack_documents(docs, FOLDER).withColumn("crc", F.crc32("ids")).first()
    assert row["crc"] == zlib.crc32(row["ids"])
