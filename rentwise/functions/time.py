"""Run timestamps.

Every time-dependent job takes one ``as_of`` (the run's "now") and turns it into
a single literal, so Catalyst folds it as a constant and a rerun with the same
``as_of`` reproduces the same rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = datetime | str


def as_of_text(as_of: AsOf) -> str:
    if isinstance(as_of, datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(as_of)


def as_of_literal(as_of: AsOf) -> Column:
    """The run time as a ``timestamp_ntz`` literal (time-zone independent)."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def one_year_before(as_of: AsOf) -> Column:
    """``as_of`` minus one calendar year, keeping the time of day."""
    return as_of_literal(as_of) - F.expr("INTERVAL 1 YEAR")


def days_before(as_of: AsOf, days: int) -> Column:
    return as_of_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
