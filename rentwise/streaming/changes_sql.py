"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from __future__ import annotations

from rentwise.plans.reports_sql import CURRENT_RENTALS_SQL

# After every row has arrived, the stream's current table is the current rentals.
RENTAL_CHANGE_STREAM_SQL = CURRENT_RENTALS_SQL

PAYMENT_STREAM_TOTALS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount, max(payment_date) AS last_payment_date
FROM (SELECT DISTINCT * FROM payments) GROUP BY customer_id"""
