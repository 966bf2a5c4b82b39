"""Reference SQL (DuckDB dialect) for golden-record validation.

States independently which candidate records are rejected and why: the
profile of each active renter, its metrics (the metrics view's statement)
and its recent rentals, checked field by field.
"""

from __future__ import annotations

from rentwise.plans.checks_sql import VALIDATE_EMAIL_SQL
from rentwise.plans.reports_sql import BASE_CTES, CUSTOMER_METRICS_SQL

_REQUIRED = [
    "first_name", "last_name", "is_active", "full_address", "address", "city", "country", "latitude",
    "longitude", "assistant_name", "assistant_email", "overdue_score", "lifetime_value", "total_rental_count",
    "average_rental_duration", "average_rental_payment", "average_film_duration", "last_year_rental_count",
    "last_year_payments_sum", "last_payment",
]
_NON_NEGATIVE = ["lifetime_value", "total_rental_count", "average_rental_payment", "average_film_duration",
                 "last_year_rental_count", "last_year_payments_sum", "last_payment"]

_RULES = (
    [f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _REQUIRED]
    + ["CASE WHEN isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'latitude' END",
       "CASE WHEN isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'longitude' END",
       "CASE WHEN overdue_score < 0 OR overdue_score > 100 THEN 'overdue_score' END",
       "CASE WHEN average_rental_duration < 0 OR average_rental_duration > 500 THEN 'average_rental_duration' END"]
    + [f"CASE WHEN {c} < 0 THEN '{c}' END" for c in _NON_NEGATIVE]
    + ["CASE WHEN NOT email_ok THEN 'email' END",
       "CASE WHEN bad_rental THEN 'last_ten_rentals' END",
       "CASE WHEN no_metrics OR no_rentals THEN 'sources' END"]
)

GOLDEN_RECORD_REJECTS_SQL = "WITH " + BASE_CTES + f""",
metrics AS ({CUSTOMER_METRICS_SQL}),
emails AS ({VALIDATE_EMAIL_SQL}),
recent AS (
  SELECT customer_id,
         bool_or(title IS NULL OR category IS NULL OR store IS NULL OR rental_date IS NULL OR amount IS NULL
                 OR amount < 0 OR rental_duration < 0) AS bad_rental
  FROM last10 GROUP BY customer_id
),
cand AS (
  SELECT d.customer_id AS id, d.first_name, d.last_name, d.is_active, d.full_address, d.address, d.city,
         d.country, d.latitude, d.longitude, d.assistant_name || ' ' || d.assistant_last_name AS assistant_name,
         d.assistant_email, m.overdue_score, m.lifetime_value, m.total_rental_count, m.average_rental_duration,
         m.average_rental_payment, m.average_film_duration, m.last_year_rental_count, m.last_year_payments_sum,
         m.last_payment, e.valid AS email_ok, coalesce(r.bad_rental, false) AS bad_rental,
         m.customer_id IS NULL AS no_metrics, r.customer_id IS NULL AS no_rentals
  FROM dims d
  LEFT JOIN metrics m ON m.customer_id = d.customer_id
  LEFT JOIN emails e ON e.customer_id = d.customer_id
  LEFT JOIN recent r ON r.customer_id = d.customer_id
  WHERE d.active = 1
),
checked AS (
  SELECT id, list_sort(list_distinct(list_filter([{', '.join(_RULES)}], lambda x: x IS NOT NULL))) AS errors
  FROM cand
)
SELECT id, errors FROM checked WHERE len(errors) > 0"""
