"""Reference SQL (DuckDB dialect) for the reports of the view refresh and the
table migration."""

from __future__ import annotations

from rentwise.plans.checks_sql import _FKS, _KEYS, _LIMITS, _REQUIRED
from rentwise.plans.reports_sql import AS_OF, BASE_CTES, CUSTOMER_METRICS_SQL

REFRESH_CUSTOMER_VIEWS_SQL = "WITH " + BASE_CTES + f""",
metrics AS ({CUSTOMER_METRICS_SQL}),
counts AS (
  SELECT 'customer_profile' AS view, (SELECT count(*) FROM dims WHERE active = 1) AS n
  UNION ALL SELECT 'last_rentals', (SELECT count(*) FROM last10)
  UNION ALL SELECT 'customer_metrics', (SELECT count(*) FROM metrics)
)
SELECT view, CAST(n AS BIGINT) AS row_count, CAST(NULL AS TIMESTAMP) AS previous_refresh,
       CASE WHEN n > 0 THEN {AS_OF} END AS last_refresh,
       CASE WHEN n = 0 THEN 'empty' ELSE 'refreshed' END AS status
FROM counts"""

# Parents first; among ready tables the alphabetically first.
MIGRATION_ORDER = ["countries", "cities", "addresses", "films", "film_cast", "renters", "staff", "stores",
                   "inventory", "rentals", "payments"]
_KEY_COLUMNS = dict(_KEYS, film_cast="film_id, actor_id")


def _row_checks(table: str) -> str:
    parts = [f"{c} IS NULL" for c in _REQUIRED[table]]
    parts += [f"coalesce(length({c}) > {n}, false)" for t, _, _, c, n in _LIMITS if t == table]
    if table == "films":
        parts.append("coalesce(rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17'), false)")
    if table == "cities":
        parts.append("coalesce(isnan(latitude) OR latitude < -90 OR latitude > 90, false)")
        parts.append("coalesce(isnan(longitude) OR longitude < -180 OR longitude > 180, false)")
    keys = _KEY_COLUMNS[table]
    parts.append(f"({keys}) IN (SELECT ({keys}) FROM {table} GROUP BY {keys} HAVING count(*) > 1)")
    if table == "rentals":
        parts.append("(rental_date, inventory_id, customer_id) IN (SELECT (rental_date, inventory_id, customer_id) "
                     "FROM rentals GROUP BY ALL HAVING count(*) > 1)")
    for child, col, parent, pcol, _, _ in _FKS:
        if child == table:
            parts.append(f"({col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} "
                         f"WHERE {pcol} IS NOT NULL))")
    return " OR ".join(parts)


_PER_TABLE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", {i + 1} AS position, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE {_row_checks(t)}) AS violations FROM {t}"
    for i, t in enumerate(MIGRATION_ORDER)
)

TABLE_MIGRATION_SQL = f"""
WITH per AS ({_PER_TABLE}),
first_bad AS (SELECT coalesce(min(position), 99) AS p FROM per WHERE violations > 0)
SELECT "table", CAST(position AS INTEGER) AS position,
       CASE WHEN position <= (SELECT p FROM first_bad) THEN CAST(rows_read AS BIGINT) END AS rows_read,
       CASE WHEN position <= (SELECT p FROM first_bad) THEN CAST(violations AS BIGINT) END AS violations,
       CASE WHEN position < (SELECT p FROM first_bad) THEN 'copied'
            WHEN position = (SELECT p FROM first_bad) THEN 'failed' ELSE 'not_run' END AS status
FROM per"""
