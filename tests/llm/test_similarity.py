"""Near-duplicate groups, vector search and word hashing against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentwise.llm import near_duplicates, vector_search
from rentwise.llm.components import smallest_reachable
from rentwise.llm.word_hashes import shingles, texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text, size):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i: i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def groups(texts, size, percent):
    """The smallest id that each id reaches, by comparing all pairs."""
    sets, of = {i: runs(text, size) for i, text in texts.items()}, {i: i for i in texts}
    for a, b in combinations(texts, 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and of[a] != of[b]:
            low, high = sorted((of[a], of[b]))
            of = {i: low if g == high else g for i, g in of.items()}
    return {i: (len(sets[i]), of[i]) for i in texts}


def found(spark, rows, **how):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, node string")
    return sorted((tuple(r) for r in near_duplicates.near_duplicate_groups(docs, **how).collect()), key=str)


@pytest.mark.parametrize("size, percent, length", [(3, 90, 60), (5, 80, 40)])
def test_groups_equal_those_of_all_pairs(spark, size, percent, length):
    """Made-up texts: copies with a few changed words, copies of copies, and a passage that many share."""
    rng = random.Random(size)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=12)
    texts = {}
    for i in range(220):
        if i % 3 and texts:
            base = texts[rng.choice(list(texts))].split()
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = rng.choice(words)
        else:
            base = rng.choices(words, k=length + rng.randint(0, 20)) + passage * (i % 2)
        texts[i * 7 % 1000] = " ".join(base)
    texts |= {2001: "", 2002: None, 2003: " \n\t", 2004: "one", 2005: "ONE", 2006: "one two", 2007: "x" * 50_000, 2008: "a b " * 20_000}
    expected = sorted(((i, *rest) for i, rest in groups(texts, size, percent).items()), key=str)
    assert found(spark, [(i, t, 1, "x") for i, t in texts.items()], size=size, percent=percent) == expected


def test_groups_with_repeated_rows_and_missing_ids(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(5, a, None, None), (5, a, None, None), (3, b, 1, ""), (5, b, 1, ""), (None, a, 1, ""), (9, a, 1, "")]
    assert found(spark, rows) == sorted([(5, 2, 3), (5, 2, 3), (3, 2, 3), (5, 2, 3), (None, 2, None), (9, 2, 3)], key=str)
    assert found(spark, []) == []
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, node string")
    kept = near_duplicates.keep_one_per_group(docs)
    # Two texts share the id 5: neither is lost, and each stays once.
    assert kept.columns == docs.columns and sorted(r["text"] for r in kept.collect()) == [a, b]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    rng = random.Random(1)
    rng.shuffle(links)
    got = {r["node"]: r["component"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}}


def test_word_hashes_find_the_same_words_and_runs():
    texts = ["a b\tc\n\x0b d", None, "", " lead", "Été été", "x", "b a", "no break", "end "]
    seen = {}
    at = 0
    for chunk in texts_of(pa.array(texts)):
        hashes = chunk.words()
        for i in range(len(chunk)):
            own, words = hashes[chunk.word_at[i]: chunk.word_at[i + 1]].tolist(), WORD.findall(texts[at] or "")
            assert len(own) == len(words) and all(seen.setdefault(w, h) == h for w, h in zip(words, own))
            assert len(shingles(np.array(own, np.uint64), 2)) == len(runs(texts[at], 2))
            at += 1
    assert at == len(texts) and len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("blocks", [(1024, 8192), (3, 16)])
def test_search_equals_all_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", blocks[1])
    rng = np.random.default_rng(4)
    centres = rng.integers(-90, 90, (6, 8))
    table = {i: (centres[i % 6] + rng.integers(-6, 6, 8)).tolist() for i in range(300)}
    table |= {300 + i: table[5] for i in range(20)}  # ties
    rows = [(i, [float(x) for x in v]) for i, v in table.items()] + [(7, [float(x) for x in table[7]]), (999, None), (None, [1.0] * 8)]
    got = vector_search.nearest_by_inner_product(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") % 25 == 0, 5, 8)
    expected = []
    for q in (i for i in table if i % 25 == 0):
        best = sorted((-int(np.dot(table[q], v)), i) for i, v in table.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_search_in_tables_with_hardly_any_vectors(spark):
    search = lambda rows: sorted(map(tuple, vector_search.nearest_by_inner_product(
        spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") == 0, 5).collect()))
    assert search([]) == [] and search([(0, [1.0])]) == [] and search([(1, [1.0]), (2, [1.0])]) == []
    assert search([(0, [2.0]), (4, [3.0]), (3, [3.0])]) == [(0, 1, 3, 6), (0, 2, 4, 6)]
