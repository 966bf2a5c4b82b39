"""Properties checked over many generated rows in a single Spark job each."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from rentwise.functions.email import email_is_valid
from rentwise.functions.numbers import rounded_mean


def test_rounded_mean_equals_decimal_half_up(spark):
    rng = random.Random(17)
    cases = [(rng.randint(-10**15, 10**15), rng.randint(1, 10**9)) for _ in range(3000)]
    cases += [(201, 2), (-201, 2), (5, 10), (-5, 10), (10**17 + 1, 2 * 10**8)]
    df = spark.createDataFrame(cases, "total long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("total"), F.col("n"), precision=38)).collect()]
    ctx = Context(prec=80, rounding=ROUND_HALF_UP)
    for (t, n), g in zip(cases, got):
        want = ctx.divide(Decimal(t), Decimal(n) * 100).quantize(Decimal("0.01"), context=ctx)
        assert g == want, (t, n, g, want)


def test_email_rule_ignores_letter_case(spark):
    rng = random.Random(5)
    # Addresses made up for the test, valid and invalid.
    base = ["ann@example.com", "a.b-c@mail.example.org", "x@y", "a..b@example.com", "bob@@example.com",
            "o'neil@ex-ample.co", "q@exa_mple.com", "first.last+tag@sub.domain.info", "-a@b.cd", "a@b.c"]
    rows = []
    for e in base:
        for _ in range(20):
            rows.append((e, "".join(ch.upper() if rng.random() < 0.5 else ch.lower() for ch in e)))
    df = spark.createDataFrame(rows, "plain string, mixed string")
    bad = df.where(email_is_valid("plain") != email_is_valid("mixed")).count()
    assert bad == 0
