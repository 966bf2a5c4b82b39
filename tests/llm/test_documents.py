"""Document filters and labels on small made-up tables, and on held-out rows of the test data."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentwise.llm import language_id, line_spread, quality_rules
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Rows with nulls, empty and very long texts, repeats and a missing id.
ODD = [(1, None, "en", "a", 0), (2, "", None, None, None), (2, "", None, None, None), (None, "no id here", "en", "a", 1),
       (3, "word " * 60_000, "en", "a", 5), (4, "\n\n \n", "xx", "", 3), (5, "12 34 %$", "en", None, 8), (5, "12 34 %$", "en", None, 8)]


def counts(text):
    """The counts of one text, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= set(range(i, i + 5))
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_text_counts_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", " \x0b\x1c a", "é\nß #\né\n\n é", "a b c d e a b c d e", "x\n" * 30] + [
        "".join(rng.choice("ab  \n#é") for _ in range(rng.randint(0, 200))) for _ in range(100)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in rows.select("text", quality_rules.text_counts("text").alias("c")).collect():
        assert tuple(row["c"])[:5] == counts(row["text"]), repr(row["text"])


def test_outliers_go_and_their_number_does_not_shift_the_measure(spark):
    """A third of one source is junk; ordinary texts stay in every source, also in one too small to judge alone."""
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(900):
        text = ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(rng.randint(3, 30)))
        junk = i % 3 == 0
        rows.append((i, text.upper().replace(" ", "$$ ") if junk else text, "en", "small" if i % 90 == 1 else "big", 0))
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, DOCS))
    assert {r["doc_id"]: r["kept"] for r in judged.collect()} == {i: i % 3 != 0 for i in range(900)}


def ordinary(rng: random.Random, sentences: int) -> str:
    """Made-up prose."""
    letters = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9)))
    return ". ".join(" ".join(letters() for _ in range(12)).capitalize() for _ in range(sentences))


@pytest.mark.parametrize("n", [12, 180])
def test_small_tables_are_judged_too(spark, n):
    rng = random.Random(n)
    rows = [(i, ordinary(rng, rng.randint(3, 30)), "en" if i % 2 else None, "ab"[i % 5 % 2], 0) for i in range(n)]
    rows = [(i, text.upper().replace(" ", "$$ ") if i % 6 == 0 else text, *more) for i, text, *more in rows]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, DOCS))
    assert sorted(map(tuple, kept.collect())) == [row for row in rows if row[0] % 6]


def test_a_rare_language_is_measured_by_all_documents(spark):
    rng = random.Random(3)
    rows = [(i, ordinary(rng, rng.randint(3, 30)), "en", "a", 0) for i in range(300)]
    rows += [(300, ordinary(rng, 9), "xx", "b", 0), (301, ordinary(rng, 9).upper().replace(" ", "$$ "), "yy", "b", 0)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, DOCS))
    assert [r["doc_id"] for r in judged.filter("not kept").collect()] == [301]


def test_the_fit_equals_one_on_all_rows_at_once(spark):
    """The covariance of the tightest half, found by sorting all distances in memory until nothing changes."""
    rng = np.random.default_rng(8)
    rows = np.vstack([rng.normal(0, [1, 2, 1, 3, 1, 1], (700, 6)), rng.normal(9, 1, (300, 6))])
    table = spark.createDataFrame([("k", "en", False, 1.0, *map(float, row)) for row in rows],
                                  ["kind", "lang", "base_failed", "weight", *quality_rules.FEATURES])
    model = quality_rules.fit_groups(table).first()
    centre, precision, half = np.median(rows, axis=0), np.eye(6), None
    while True:
        off = rows - centre
        closest = np.sort(np.argsort(np.einsum("ij,jk,ik->i", off, precision, off))[:500])
        if half is not None and np.array_equal(half, closest):
            break
        half, centre = closest, rows[closest].mean(axis=0)
        precision = np.linalg.inv(np.cov(rows[closest].T, bias=True) + np.diag(np.square(quality_rules.FLOORS)))
    assert np.allclose(model["centre"], centre, atol=0.1)
    assert np.allclose(np.reshape(model["precision"], (6, 6)), precision, atol=0.15 * precision.max())


def test_quality_rules_on_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    judged = quality_rules.judge_documents(docs.withColumn("kept", F.lit("clash")))
    assert judged.count() == len(ODD) and judged.filter("kept").count() == 0 == judged.filter("not base_failed").count()
    assert quality_rules.keep_good_documents(docs.limit(0)).columns == docs.columns


def test_languages_of_held_out_documents(spark):
    judged = language_id.document_languages(spark, data_dir("sf0.01"))
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    held = judged.filter("held_out").join(truth, "doc_id")
    assert held.count() > 100 and held.filter("lang = lang_pred").count() >= 0.98 * held.count()


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS).withColumn("score", F.lit("clash"))
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("x", None)],
                                     "text string, lang string")
    model = language_id.fit_languages(labelled)
    got = language_id.predict_languages(docs, model).collect()
    assert len(got) == len(ODD) and all(0 <= r["score"] <= 1 for r in got)
    assert {r["lang_pred"] for r in got if not re.search("[a-z]", r["text"] or "")} == {"und"}
    assert [model.predict(t)[0] for t in ("und die", "the dogs", "²", "")] == ["de", "en", "und", "und"]
    assert language_id.fit_languages(labelled.limit(0)).predict("the cat") == ("und", 0.0)


def test_every_word_of_a_rare_language_counts(spark):
    """Made-up words: one language has a hundred thousand of them, the other a few that occur once."""
    rng = random.Random(4)
    make = lambda letters: "".join(rng.choices(letters, k=8))
    frequent, rare = [make("abcdefgh") for _ in range(100_000)], [make("abcdefgh") for _ in range(30)]
    rows = [(" ".join(frequent[i: i + 1000] * 2), "big") for i in range(0, len(frequent), 1000)] + [(" ".join(rare), "small")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    texts = spark.createDataFrame([(" ".join(rare[i: i + 3]), "small") for i in range(0, 30, 3)] + [(" ".join(frequent[-3:]), "big")],
                                  "text string, lang string")
    for held in (language_id.HELD, 2000):
        model = language_id.fit_languages(labelled, held=held)
        got = language_id.predict_languages(texts, model).collect()
        assert len(got) == 11 and all(r["lang"] == r["lang_pred"] for r in got)


@pytest.mark.parametrize("sites", [3, 40])
def test_lines_on_many_sites_stay_in_one_document(spark, sites):
    """Sites are counted exactly where the estimate is close to the threshold."""
    notice, near, rare = "all rights reserved by the owner", "just below the least number of sites", "this stands on two sites only"
    rows = [(100 - i, f"{notice}\nown line number {i} of this text\nshort\n{notice}" + (f"\n{near}" if i else "") + (f"\n{rare}" if i < 2 else ""),
             "en", f"s{i}", 0) for i in range(sites)] + [(200, f"{near}\n{notice}", "en", None, 0), (None, notice, "en", "s1", 0)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    got = line_spread.drop_widespread_lines(docs, sites)
    expected = [(i, text if i is None or i == 101 - sites else "\n".join(x for x in text.split("\n") if x != notice), *rest)
                for i, text, *rest in rows]
    assert got.columns == docs.columns and sorted(map(tuple, got.collect()), key=str) == sorted(expected + ODD, key=str)


def test_short_lines_need_more_sites(spark):
    """Length is counted in characters, so lines without blanks are found too."""
    notice, unspaced, menu, said = "All rights reserved.", "本网站所有内容均受版权保护未经许可不得转载", "Share this", "He said no."
    rows = [(i, "\n".join([f"text {i}", "\r", notice, unspaced, menu] + [said] * (i < 8)), "en", f"s{i}", 0) for i in range(9)]
    got = line_spread.drop_widespread_lines(spark.createDataFrame(rows, DOCS), 3).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {
        i: rows[0][1] if i == 0 else "\n".join([f"text {i}", "\r"] + [said] * (i < 8)) for i in range(9)}


def test_without_labels_all_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "The cat sat down.", None, "a", 17), (2, "12 %", None, "a", 4), (3, None, None, "a", 0), (4, "猫", None, "a", 1)], DOCS)
    got = corpus_pipeline.language_identification(spark, docs, "")
    assert got.columns == docs.columns and sorted((r["doc_id"], r["lang"]) for r in got.collect()) == [(1, None), (4, None)]


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    docs = docs.union(spark.createDataFrame(ODD, DOCS).select(docs.columns))
    good = labels.filter("quality = 1").join(docs.filter("size(split(text, ' ')) > 15"), "doc_id").count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialize(stage(spark, docs, data_dir("sf0.01")), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = docs.join(labels, "doc_id")
    assert kept.filter("quality = 1").count() >= 0.98 * good and kept.filter("quality = 0").count() <= 5
    once = corpus_pipeline.near_duplicates(spark, docs, "")
    assert 0 < once.count() < docs.count() and once.columns == docs.columns


def test_pipeline_with_nothing_to_keep(spark, scratch_dir):
    spark.createDataFrame(ODD, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
