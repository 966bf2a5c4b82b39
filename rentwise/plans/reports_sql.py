"""Reference SQL (DuckDB dialect) for the rental facts and customer views.

Each constant is an independent statement of what the matching entry point in
``rentwise.plans.reports`` returns, over the source tables registered as views
under their own names.  The test-suite runs both and compares the rows.
"""

from __future__ import annotations

from rentwise.plans.views import DEFAULT_AS_OF

AS_OF = f"TIMESTAMP '{DEFAULT_AS_OF}'"

_DAYS = ("CAST(trunc((epoch_us(coalesce(r.return_date, {as_of})) - epoch_us(r.rental_date))"
         " / 86400000000.0) AS BIGINT)").format(as_of=AS_OF)

# Building blocks shared by the statements below.
BASE_CTES = f"""
cur AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
  FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn_
        FROM rentals) WHERE rn_ = 1
),
pay AS (
  SELECT rental_id, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(18,2)) AS paid
  FROM (SELECT DISTINCT payment_id, rental_id, amount FROM payments) GROUP BY rental_id
),
labels AS (
  SELECT s.store_id,
         trim(a.address) || ', ' || trim(ci.city) || ', ' || trim(co.country) || ' (' || trim(a.district) || ')'
           AS label,
         st.first_name || ' ' || st.last_name AS manager_name,
         st.email AS manager_email
  FROM stores s
  LEFT JOIN addresses a ON a.address_id = s.address_id
  LEFT JOIN cities ci ON ci.city_id = a.city_id
  LEFT JOIN countries co ON co.country_id = ci.country_id
  LEFT JOIN staff st ON st.staff_id = s.manager_staff_id
),
facts AS (
  SELECT r.rental_id, r.customer_id, r.rental_date, r.return_date, f.film_id, f.title, f.release_year,
         f.length, f.category,
         CAST(coalesce(p.paid, f.rental_rate) AS DECIMAL(18,2)) AS amount,
         {_DAYS} AS rental_duration,
         r.return_date IS NOT NULL AS is_completed,
         coalesce({_DAYS} > f.rental_duration, false) AS is_overdue,
         l.label AS store
  FROM cur r
  LEFT JOIN pay p ON p.rental_id = r.rental_id
  LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
  LEFT JOIN films f ON f.film_id = i.film_id
  LEFT JOIN labels l ON l.store_id = i.store_id
  WHERE r.customer_id IN (SELECT customer_id FROM renters WHERE active = 1)
),
dims AS (
  SELECT rt.customer_id, rt.first_name, rt.last_name, coalesce(rt.active = 1, false) AS is_active,
         a.address, a.district, ci.city, ci.longitude, ci.latitude, co.country,
         trim(a.address) || ', ' || trim(ci.city) || ', ' || trim(co.country) || ' (' || trim(a.district) || ')'
           AS full_address,
         a.phone, rt.email, a.postal_code,
         st.first_name AS assistant_name, st.last_name AS assistant_last_name, st.email AS assistant_email,
         {AS_OF} AS last_refresh_date, rt.active
  FROM renters rt
  LEFT JOIN addresses a ON a.address_id = rt.address_id
  LEFT JOIN cities ci ON ci.city_id = a.city_id
  LEFT JOIN countries co ON co.country_id = ci.country_id
  LEFT JOIN stores s ON s.store_id = rt.store_id
  LEFT JOIN staff st ON st.staff_id = s.manager_staff_id
),
ranked_recent AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rental_date DESC, rental_id DESC) AS recency
  FROM facts
),
last10 AS (
  SELECT rental_id, customer_id, title, category, amount, rental_date, return_date, rental_duration,
         is_completed, is_overdue, store, {AS_OF} AS last_refresh_date
  FROM ranked_recent WHERE recency <= 10
)"""


def _favourite_cte(name: str, value_sql: str, source: str = "facts", count_sql: str = "count(*)",
                   date_sql: str = "max(rental_date)") -> str:
    return f"""
{name}_groups AS (
  SELECT customer_id, {value_sql} AS v, {count_sql} AS n, {date_sql} AS last_date
  FROM {source} GROUP BY customer_id, {value_sql}
),
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, last_date DESC, v ASC NULLS LAST) AS rk
  FROM {name}_groups
)"""


_ACTOR_SOURCE = """
actor_rows AS (
  SELECT f.customer_id, trim(c.first_name) || ' ' || trim(c.last_name) AS actor_name, f.rental_date
  FROM facts f LEFT JOIN film_cast c ON c.film_id = f.film_id
)"""

FAVOURITE_CTES = ",".join([
    _favourite_cte("store", "store"),
    _favourite_cte("cat", "category"),
    _favourite_cte("title", "title"),
    _favourite_cte("year", "release_year"),
    _ACTOR_SOURCE,
    _favourite_cte("actor", "actor_name", source="actor_rows"),
])


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


CURRENT_RENTALS_SQL = _with(BASE_CTES) + "SELECT * FROM cur"

RENTAL_AMOUNTS_SQL = _with(BASE_CTES) + """
SELECT r.rental_id, CAST(coalesce(p.payment_count, 0) AS BIGINT) AS payment_count, p.paid,
       CAST(coalesce(p.paid, f.rental_rate) AS DECIMAL(18,2)) AS amount
FROM cur r
LEFT JOIN pay p ON p.rental_id = r.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN films f ON f.film_id = i.film_id"""

RENTAL_DURATIONS_SQL = _with(BASE_CTES) + f"""
SELECT r.rental_id, r.customer_id, r.return_date IS NOT NULL AS is_completed,
       {_DAYS} AS rental_duration, f.rental_duration AS allowance,
       coalesce({_DAYS} > f.rental_duration, false) AS is_overdue
FROM cur r
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN films f ON f.film_id = i.film_id"""

STORE_LABELS_SQL = _with(BASE_CTES) + "SELECT * FROM labels"

RENTAL_FACTS_SQL = _with(BASE_CTES) + "SELECT * FROM facts"

CUSTOMER_DIMENSIONS_SQL = _with(BASE_CTES) + """
SELECT * EXCLUDE (active) FROM dims"""

CUSTOMER_PROFILE_SQL = _with(BASE_CTES) + """
SELECT * EXCLUDE (active) FROM dims WHERE active = 1"""

RECENCY_RANK_SQL = _with(BASE_CTES) + """
SELECT rental_id, customer_id, rental_date,
       row_number() OVER (PARTITION BY customer_id ORDER BY rental_date DESC, rental_id DESC) AS recency
FROM cur"""

LAST_RENTALS_SQL = _with(BASE_CTES) + "SELECT * FROM last10"

CATEGORY_FREQUENCY_SQL = _with(BASE_CTES) + """
SELECT customer_id, category, count(*) AS rental_count, max(rental_date) AS last_rental_date
FROM facts GROUP BY customer_id, category"""

FAVOURITE_STORE_SQL = _with(BASE_CTES, FAVOURITE_CTES) + """
SELECT customer_id, v AS store, n AS rental_count, v || ' (' || n || ')' AS most_recent_store
FROM store_ranked WHERE rk = 1"""

FAVOURITE_TITLE_SQL = _with(BASE_CTES, FAVOURITE_CTES) + """
SELECT customer_id, v AS title, n AS rental_count, v || ' (' || n || ')' AS most_recent_film_title
FROM title_ranked WHERE rk = 1"""

FAVOURITE_YEAR_SQL = _with(BASE_CTES, FAVOURITE_CTES) + """
SELECT customer_id, v AS release_year, n AS rental_count,
       CAST(v AS VARCHAR) || ' (' || n || ')' AS most_recent_film_year
FROM year_ranked WHERE rk = 1"""

FAVOURITE_ACTOR_SQL = _with(BASE_CTES, FAVOURITE_CTES) + """
SELECT customer_id, v AS actor_name, n AS rental_count, v || ' (' || n || ')' AS most_recent_film_actor
FROM actor_ranked WHERE rk = 1"""

FAVOURITE_CATEGORIES_SQL = _with(BASE_CTES, FAVOURITE_CTES) + """
SELECT customer_id,
       max(CASE WHEN rk = 1 THEN v || ' (' || n || ')' END) AS most_recent_category,
       max(CASE WHEN rk = 2 THEN v || ' (' || n || ')' END) AS second_most_recent_category,
       max(CASE WHEN rk = 3 THEN v || ' (' || n || ')' END) AS third_most_recent_category
FROM cat_ranked GROUP BY customer_id"""

RENTAL_ID_LIST_SQL = _with(BASE_CTES) + """
SELECT customer_id,
       string_agg(CAST(rental_id AS VARCHAR), ', ' ORDER BY rental_date DESC, rental_id DESC) AS rental_ids
FROM last10 GROUP BY customer_id"""

OVERDUE_OPEN_RENTALS_SQL = _with(BASE_CTES) + """
SELECT rental_id, customer_id, title, rental_date, rental_duration, store
FROM facts WHERE NOT is_completed AND is_overdue"""


def _rounded(total_hundredths: str, n: str) -> str:
    """Half-away-from-zero rounding of total/n to two places, in integers."""
    t = f"CAST({total_hundredths} AS HUGEINT)"
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({t}) * ((2 * abs({t}) + {n}) // (2 * {n})) AS DECIMAL(38,0))"
            f" / 100 END")


CUSTOMER_METRICS_SQL = _with(BASE_CTES, FAVOURITE_CTES, f"""
totals AS (
  SELECT customer_id,
         CAST((100 * count_if(is_overdue)) // count(*) AS BIGINT) AS overdue_score,
         arg_max_null(title || ' (' || category || ')', (rental_date, rental_id)) AS last_rental_film,
         max(rental_date) AS last_rental_date,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS lifetime_value,
         CAST(count(*) AS BIGINT) AS total_rental_count,
         CAST({_rounded('sum(rental_duration) * 100', 'count(rental_duration)')} AS DECIMAL(10,2))
           AS average_rental_duration,
         CAST({_rounded('sum(amount * 100)', 'count(amount)')} AS DECIMAL(10,2)) AS average_rental_payment,
         CAST({_rounded('sum(length) * 100', 'count(length)')} AS DECIMAL(10,2)) AS average_film_duration,
         CAST(count_if(rental_date >= {AS_OF} - INTERVAL 1 YEAR) AS BIGINT) AS last_year_rental_count,
         CAST(coalesce(sum(CASE WHEN rental_date >= {AS_OF} - INTERVAL 1 YEAR THEN amount END), 0)
              AS DECIMAL(18,2)) AS last_year_payments_sum,
         CAST(arg_max_null(amount, (rental_date, rental_id)) AS DECIMAL(18,2)) AS last_payment
  FROM facts GROUP BY customer_id
)""") + f"""
SELECT t.customer_id, t.overdue_score, s.v || ' (' || s.n || ')' AS most_recent_store,
       t.last_rental_film, t.last_rental_date, t.lifetime_value, t.total_rental_count,
       t.average_rental_duration, t.average_rental_payment, t.average_film_duration,
       t.last_year_rental_count, t.last_year_payments_sum, t.last_payment,
       (SELECT v || ' (' || n || ')' FROM cat_ranked c WHERE c.customer_id = t.customer_id AND rk = 1)
         AS most_recent_category,
       (SELECT v || ' (' || n || ')' FROM cat_ranked c WHERE c.customer_id = t.customer_id AND rk = 2)
         AS second_most_recent_category,
       (SELECT v || ' (' || n || ')' FROM cat_ranked c WHERE c.customer_id = t.customer_id AND rk = 3)
         AS third_most_recent_category,
       ti.v || ' (' || ti.n || ')' AS most_recent_film_title,
       ac.v || ' (' || ac.n || ')' AS most_recent_film_actor,
       CAST(y.v AS VARCHAR) || ' (' || y.n || ')' AS most_recent_film_year,
       {AS_OF} AS last_refresh_date
FROM totals t
LEFT JOIN store_ranked s ON s.customer_id = t.customer_id AND s.rk = 1
LEFT JOIN title_ranked ti ON ti.customer_id = t.customer_id AND ti.rk = 1
LEFT JOIN actor_ranked ac ON ac.customer_id = t.customer_id AND ac.rk = 1
LEFT JOIN year_ranked y ON y.customer_id = t.customer_id AND y.rk = 1"""

# Every rental is looked at anew for every month that knows of it.
CUSTOMER_METRICS_HISTORY_SQL = _with(BASE_CTES, f"""
snapshots AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(rental_date) FROM rentals)), {AS_OF}, INTERVAL 1 MONTH)) AS TIMESTAMP) AS seen
),
paid_by AS (
  SELECT s.seen, p.rental_id, sum(p.amount) AS paid
  FROM snapshots s JOIN (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payments) p ON p.payment_date < s.seen
  GROUP BY s.seen, p.rental_id
),
known AS (
  SELECT s.seen, r.customer_id, coalesce(p.paid, f.rental_rate) AS amount, f.rental_duration AS allowance,
         CAST(trunc((epoch_us(CASE WHEN r.return_date < s.seen THEN r.return_date ELSE s.seen END) - epoch_us(r.rental_date))
              / 86400000000.0) AS BIGINT) AS days
  FROM snapshots s JOIN cur r ON r.rental_date < s.seen
  LEFT JOIN paid_by p ON p.seen = s.seen AND p.rental_id = r.rental_id
  LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
  LEFT JOIN films f ON f.film_id = i.film_id
  WHERE r.customer_id IN (SELECT customer_id FROM renters WHERE active = 1)
)""") + f"""
SELECT customer_id, CAST(seen AS DATE) AS month,
       CAST((100 * count_if(coalesce(days > allowance, false))) // count(*) AS BIGINT) AS overdue_score,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS lifetime_value,
       CAST(count(*) AS BIGINT) AS total_rental_count,
       CAST({_rounded('sum(days) * 100', 'count(days)')} AS DECIMAL(10,2)) AS average_rental_duration,
       CAST({_rounded('sum(amount * 100)', 'count(amount)')} AS DECIMAL(10,2)) AS average_rental_payment
FROM known GROUP BY customer_id, seen"""
