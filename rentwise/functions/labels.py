"""Display labels built from text columns.

All labels propagate null: if any part is null the label is null.  ``concat``
has that behaviour in Spark (``concat_ws`` would silently skip the null part).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_address(address, city, country, district) -> Column:
    """``address, city, country (district)`` from trimmed parts."""
    return F.concat(
        F.trim(_col(address)), F.lit(", "), F.trim(_col(city)), F.lit(", "),
        F.trim(_col(country)), F.lit(" ("), F.trim(_col(district)), F.lit(")"),
    )


def full_name(first, last, trim: bool = False) -> Column:
    """``first last``; optionally trimming each part first."""
    f, l = _col(first), _col(last)
    if trim:
        f, l = F.trim(f), F.trim(l)
    return F.concat(f, F.lit(" "), l)


def annotated_label(value, note) -> Column:
    """``value (note)`` with both parts rendered as text."""
    return F.concat(_col(value).cast("string"), F.lit(" ("), _col(note).cast("string"), F.lit(")"))
