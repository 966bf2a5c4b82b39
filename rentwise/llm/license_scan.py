"""Which licences a text names, by ordered signatures.

Hundreds of expressions (``license_rules``) describe how licences are named,
cited and granted.  Each is gated by a few words, one of which every match
contains: one look at a text's words leaves few or no expressions to search
for.  Where detections overlap, the order decides: one that lies inside the
match of an earlier rule is dropped, so that ``GNU Lesser General Public
License`` is not also reported as a plain GPL.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.license_rules import SIGNATURES, parse

#: Phrases that are reported wherever they stand, with their labels.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
PHRASE_CONFIDENCE = 0.9

# Letters a-z, digits and everything beyond ASCII make words; the rest separates them.
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Finding(NamedTuple):
    label: str
    first_word: int
    last_word: int
    confidence: float
    is_phrase: bool


class Scanner:
    """Phrases and signatures, in order of priority, behind the words that call for them."""

    def __init__(self, phrases: tuple[tuple[str, str], ...], signatures: str):
        rules = [(label, PHRASE_CONFIDENCE, [max(phrase.split(), key=len)], re.escape(phrase)) for phrase, label in phrases]
        rules += parse(signatures)
        self.n_phrases = len(phrases)
        self.labels, self.confidence = [r[0] for r in rules], [r[1] for r in rules]
        # Phrases count at every place, also where one overlaps itself: a match without width lets the search go on inside.
        self.expressions = [re.compile((rf"(?<![^ ])(?=({e})(?![^ ]))" if i < self.n_phrases else rf"(?<![^ ])({e})(?![^ ])").encode())
                            for i, (_, _, _, e) in enumerate(rules)]
        self.gates: dict[bytes, list[int]] = {}
        for i, (_, _, words, _) in enumerate(rules):
            for word in words:
                self.gates.setdefault(word.encode(), []).append(i)
        self.gate_words = frozenset(self.gates)

    def scan(self, text: str) -> tuple[int, list[Finding]]:
        """The number of words and what is found, by priority and place."""
        words = text.encode().translate(_TO_WORDS).split()
        called = sorted({i for word in self.gate_words.intersection(words) for i in self.gates[word]})
        if not called:
            return len(words), []
        joined = b" ".join(words)
        spans = [(i, *match.span(1)) for i in called for match in self.expressions[i].finditer(joined)]
        kept = [span for span, inside in zip(spans, _inside_earlier(spans)) if span[0] < self.n_phrases or not inside]
        number = _word_numbers(joined, sorted({at for _, first, last in kept for at in (first, last)}))
        return len(words), [Finding(self.labels[i], number[first], number[last], self.confidence[i], i < self.n_phrases)
                            for i, first, last in kept]


def _word_numbers(joined: bytes, places: list[int]) -> dict[int, int]:
    """For each place, in ascending order, how many words end before it."""
    numbers, at, count = {}, 0, 0
    for place in places:
        count, at = count + joined.count(b" ", at, place), place
        numbers[place] = count
    return numbers


def _inside_earlier(spans: list[tuple[int, int, int]]) -> Iterator[bool]:
    """For each of the spans, in order of priority, whether it lies within one before it.

    Only spans that no later one contains are remembered; their starts and
    ends ascend together, so a single neighbour decides.
    """
    starts, ends = [], []
    for _, first, last in spans:
        before = bisect_right(starts, first)
        inside = before > 0 and ends[before - 1] >= last
        if not inside:
            at, covered = bisect_left(starts, first), bisect_right(ends, last)
            starts[at:max(at, covered)], ends[at:max(at, covered)] = [first], [last]
        yield inside


@functools.cache
def scanner(phrases: tuple[tuple[str, str], ...] = PHRASES, signatures: str = SIGNATURES) -> Scanner:
    return Scanner(phrases, signatures)


_SCANNED = "struct<n_words:long,findings:array<struct<label:string,first_word:long,last_word:long,confidence:double,is_phrase:boolean>>>"
_FINDING = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("confidence", pa.float64()),
                      ("is_phrase", pa.bool_())])


def scan_licenses(phrases: tuple[tuple[str, str], ...] = PHRASES):
    """A column function: text to ``n_words`` and ``findings``.

    Words are runs of letters, digits and characters beyond ASCII.  A finding
    has its ``label``, its first and last word (counted from 0), a
    ``confidence`` up to 1, and ``is_phrase`` if it is one of ``phrases``
    (texts in lower case with single blanks, and their labels): those are
    reported at all their places.  A null text has no words.
    """

    @F.arrow_udf(_SCANNED)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = scanner(phrases)
        for column in texts:
            counts, findings = zip(*(rules.scan(text.as_py() or "") for text in column)) if len(column) else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array([[x._asdict() for x in own] for own in findings], pa.list_(_FINDING))],
                ["n_words", "findings"])

    return scan


def document_licenses(docs: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES) -> DataFrame:
    """The licences named in each text of ``docs(doc_id, text)``, one row per row.

    ``n_words``; ``n_base`` places of the ``phrases``, with the smallest and
    largest of their first words (null without any) and their ``base_labels``;
    all ``labels``; and the ``score`` of the surest finding, 0 without any.
    Labels are distinct, sorted and joined by commas.
    """
    found = docs.select("doc_id", scan_licenses(phrases)("text").alias("scan")).select("doc_id", "scan.*")
    base = F.filter("findings", lambda x: x["is_phrase"])
    places = F.transform(base, lambda x: x["first_word"])

    def labels(findings):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda x: x["confidence"])), F.lit(0.0)).alias("score"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licences named in every document of a folder."""
    return document_licenses(spark.read.parquet(f"{root}/documents.parquet"))
