"""Licence findings against a search without gates, and by hand."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rentwise.llm.license_rules import SIGNATURES, parse
from rentwise.llm.license_scan import PHRASES, _inside_earlier, document_licenses, scanner

RULES = parse(SIGNATURES)


def labels(text: str) -> set[str]:
    return {finding.label for finding in scanner().scan(text)[1]}


def test_there_are_hundreds_of_rules_and_none_twice():
    assert len(RULES) > 200 and len({expression for *_, expression in RULES}) == len(RULES)


@pytest.mark.parametrize("label, confidence, words, expression", RULES)
def test_every_match_has_a_word_that_calls_for_its_rule(label, confidence, words, expression):
    @settings(max_examples=10, deadline=None, database=None, suppress_health_check=list(HealthCheck))
    @given(st.from_regex(re.compile(expression, re.ASCII), fullmatch=True, alphabet=st.sampled_from("abcdefghijklmnopqrstuvwxyz0123456789 ")))
    def check(text):
        assert set(words) & set(text.split())
        assert 0 < confidence <= 1
        assert scanner().scan(text)[1], text

    check()


@pytest.mark.parametrize("text, expected", [
    ("Licensed under the GNU Lesser General Public License, version 2.1 or any later version.", {"lgpl-2.1"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", {"cc-by-nc-sa"}),
    ("SPDX-License-Identifier: GPL-2.0-or-later", {"gpl-2"}),
    ("Dual licensed: BSD-3-Clause, or the GNU General Public License (GPL) v3", {"bsd-3-clause", "gpl-3", "gpl"}),
    ("CC BY-NC-SA 4.0", {"cc-by-nc-sa", "cc-by-nc"}),  # the phrase is reported in any case
    ("The Apache License, Version 2.0. All rights reserved.", {"apache-2", "all-rights-reserved"}),
    ("An apache helicopter, a permit, and the limits of mitosis.", set()),
])
def test_labels(text, expected):
    assert labels(text) == expected


@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 6)), max_size=12))
def test_spans_inside_earlier_ones(pairs):
    spans = [(i, first, first + length) for i, (first, length) in enumerate(pairs)]
    expected = [any(a <= x and b >= y for _, a, b in spans[:i]) for i, x, y in spans]
    assert list(_inside_earlier(spans)) == expected


def test_documents_with_phrases_nulls_repeats_and_long_texts(spark):
    long = "wörd; " * 200_000 + "CC-BY-NC"
    texts = ["Under the MIT\n License. under the mit license, Apache License Version 2!", None, "", "under the mit licenseé", long, long]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r["doc_id"]: tuple(r)[1:] for r in document_licenses(docs).collect()}
    assert got[0] == (12, 3, 0, 8, "apache-2,mit", "apache-2,mit", 0.9)
    assert got[1] == got[2] == (0, 0, None, None, "", "", 0.0)
    assert got[3] == (4, 0, None, None, "", "", 0.0)
    assert got[4] == got[5] == (200_003, 1, 200_000, 200_000, "cc-by-nc", "cc-by-nc", 0.9)
    assert document_licenses(docs.limit(0)).count() == 0


def test_phrases_count_like_a_plain_search(spark):
    words = ["under", "the", "mit", "license", "cc", "by", "nc", "apache", "version", "2"]
    texts = [" ".join(words[(i * k + k // 3) % 10] for k in range(400)) for i in range(12)] + [" cc by nc" * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in document_licenses(docs).collect():
        said = texts[row["doc_id"]].split()
        places = [i for phrase, _ in PHRASES for i in range(len(said)) if said[i:i + len(phrase.split())] == phrase.split()]
        assert (row["n_base"], row["first_word"], row["last_word"]) == (len(places), min(places, default=None), max(places, default=None))
