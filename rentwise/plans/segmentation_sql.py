"""Reference SQL (DuckDB dialect) for the segmentation features of the golden records."""

from __future__ import annotations

from rentwise.plans.golden_sql import GOLDEN_RECORD_REJECTS_SQL
from rentwise.plans.reports_sql import BASE_CTES, CUSTOMER_METRICS_SQL

_BASE = ["overdue_score", "lifetime_value", "total_rental_count", "average_rental_duration",
         "average_rental_payment"]


def _clean(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE ({x}) END)"


def _columns() -> list[str]:
    b = {c: f"b_{c}" for c in _BASE}
    cols = [f"{b[c]} AS {c}" for c in _BASE]
    cols += [f"{_clean(f'CASE WHEN {b[y]} = 0 THEN NULL ELSE {b[x]} / {b[y]} END')} AS {x}_div_{y}"
             for x in _BASE for y in _BASE if x != y]
    cols += [f"{_clean(f'{b[x]} * {b[y]}')} AS {x}_mlt_{y}" for x in _BASE for y in _BASE if x != y]
    cols += [f"(CASE WHEN {b[x]} > 0 THEN ln({b[x]}) ELSE 0.0 END) AS log_{x}" for x in _BASE]
    cols += [f"(CASE WHEN {b[x]} >= 0 THEN sqrt({b[x]}) ELSE 0.0 END) AS sqrt_{x}" for x in _BASE]
    cols += [f"{_clean(f'{b[x]} * {b[x]}')} AS pow_{x}" for x in _BASE]
    return cols


SEGMENTATION_FEATURES_SQL = "WITH " + BASE_CTES + f""",
metrics AS ({CUSTOMER_METRICS_SQL}),
rejected AS ({GOLDEN_RECORD_REJECTS_SQL}),
valid AS (
  SELECT m.customer_id AS id,
         {", ".join(f"{_clean(f'CAST(m.{c} AS DOUBLE)')} AS b_{c}" for c in _BASE)}
  FROM dims d JOIN metrics m ON m.customer_id = d.customer_id
  WHERE d.active = 1 AND d.customer_id NOT IN (SELECT id FROM rejected)
)
SELECT id, {", ".join(_columns())}
FROM valid"""
