"""Token alignment against comparing every pair of tokens, with the public libraries' own tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rentwise.llm import token_alignment
from rentwise.llm.token_alignment import Rows, align, aligned_groups, alignment_summary, product

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["", None, " ", "a  b\n\n c\t", "▁x", "hahaha" * 40, "日本語 é 😀", "<s> <|endoftext|> <0x0A>", "the the cat", "the cat", "the cat", "\x00 x\x85"]


def texts() -> list[str | None]:
    rng = random.Random(2)
    return TEXTS + ["".join(rng.choice("thearionsd  \n.,09éß語") for _ in range(rng.randint(1, 120))) for _ in range(60)]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(x) for x in tokens]).tolist()
    return list(zip([0, *ends], ends))


def byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies write each byte: printable ones as they are, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@pytest.fixture(scope="module")
def expected():
    """Ids, links and groups of each text by their definitions; None where there are no tokens."""
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces, as_byte, found = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model")), byte_of_character(), []
    for text in texts():
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        spelled_a = [bytes(as_byte[c] for c in byte_level.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            found.append(None)
            continue
        at_a, at_b = spans(spelled_a), spans(spelled_b)
        links = [(a[i], b[j]) for i, x in enumerate(at_a) for j, y in enumerate(at_b) if x[0] < y[1] and y[0] < x[1]]
        groups, start = [], 0
        for end in sorted({x[1] for x in at_a} & {y[1] for y in at_b}):
            groups.append(tuple([i for i, x in zip(ids, at) if start <= x[0] < end] for ids, at in ((a, at_a), (b, at_b))))
            start = end
        found.append((a, b, links, groups))
    return found


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts())], "doc_id long, text string, pairs string").repartition(3)


def test_summary_equals_definitions(docs, expected, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", 1 / 200)  # both ways to count pairs are taken
    documents = Counter(pair for found in expected if found for pair in set(found[2]))
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    rows = alignment_summary(docs, FOLDER).collect()
    assert len(rows) == len(expected)
    for row in rows:
        if not expected[row["doc_id"]]:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, links, groups = expected[row["doc_id"]]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(row)[1:] == (len(a), len(b), len(groups), len(links), sum(documents[p] == highest[p[0]] for p in links),
                                  sum(documents[p] for p in links), hashlib.sha256(text.encode()).hexdigest())


def test_groups_equal_definitions(docs, expected):
    for row in aligned_groups(docs, FOLDER).collect():
        assert [(x["a"], x["b"]) for x in row["groups"]] == ((expected[row["doc_id"]] or [[]])[-1])


def test_no_rows(docs):
    assert alignment_summary(docs.limit(0), FOLDER).count() == 0 and aligned_groups(docs.limit(0), FOLDER).count() == 0


def test_product_of_sparse_matrices():
    rng = np.random.default_rng(4)
    for _ in range(20):
        left, right = rng.random((5, 7)) < 0.3, rng.random((7, 6)) < 0.3
        sparse = [Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (left, right)]
        for got, dense in ((product(*sparse, 6), left.astype(int) @ right > 0), (sparse[0].transposed(7), left.T)):
            assert got.columns.tolist() == np.nonzero(dense)[1].tolist() and np.diff(got.starts).tolist() == dense.sum(1).tolist()


def test_blocks_do_not_change_the_alignment(monkeypatch):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 5, 4000)
    cuts = np.sort(rng.choice(np.arange(1, sizes.sum()), 3000, replace=False))
    others = np.diff(np.concatenate([[0], cuts, [sizes.sum()]]))
    whole = align(sizes, others)
    monkeypatch.setattr(token_alignment, "BLOCK", 100)
    for got, want in zip(align(sizes, others), whole):
        assert np.array_equal(got, want)
