"""Reference SQL (DuckDB dialect) for the constraint checks, the cascade, the
e-mail rule and coordinate enrichment.

The constraint lists are written out here on their own, so a mistake in the
table specs of ``rentwise.sources.tables`` shows up as a test difference.
"""

from __future__ import annotations

from rentwise.plans.reports_sql import AS_OF

# Text limits of the source schema: (table, id column, second id, column, limit).
_LIMITS = [
    ("countries", "country_id", None, "country", 50),
    ("cities", "city_id", None, "city", 50),
    ("addresses", "address_id", None, "address", 50),
    ("addresses", "address_id", None, "address2", 50),
    ("addresses", "address_id", None, "district", 20),
    ("addresses", "address_id", None, "phone", 20),
    ("addresses", "address_id", None, "postal_code", 10),
    ("renters", "customer_id", None, "email", 50),
    ("staff", "staff_id", None, "email", 50),
    ("staff", "staff_id", None, "first_name", 45),
    ("staff", "staff_id", None, "last_name", 45),
    ("staff", "staff_id", None, "username", 16),
    ("staff", "staff_id", None, "password", 40),
    ("renters", "customer_id", None, "first_name", 45),
    ("renters", "customer_id", None, "last_name", 45),
    ("film_cast", "film_id", "actor_id", "first_name", 45),
    ("film_cast", "film_id", "actor_id", "last_name", 45),
    ("films", "film_id", None, "title", 255),
    ("films", "film_id", None, "category", 25),
]

CONFORM_TYPES_SQL = "SELECT \"table\", id, id2, \"column\", CAST(max(length) AS INTEGER) AS length FROM (\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS \"table\", CAST({i} AS BIGINT) AS id, CAST({j or 'NULL'} AS BIGINT) AS id2, "
        f"'{c}' AS \"column\", length({c}) AS length FROM {t} WHERE length({c}) > {n}"
        for t, i, j, c, n in _LIMITS
    ) + "\n) GROUP BY ALL"

# Required columns per table.
_REQUIRED = {
    "countries": ["country_id", "country", "last_update"],
    "cities": ["city_id", "city", "country_id", "latitude", "longitude", "is_set", "last_update"],
    "addresses": ["address_id", "address", "district", "city_id", "phone", "last_update"],
    "staff": ["staff_id", "first_name", "last_name", "address_id", "store_id", "active", "username",
              "last_update"],
    "stores": ["store_id", "manager_staff_id", "address_id", "last_update"],
    "renters": ["customer_id", "store_id", "first_name", "last_name", "address_id", "activebool",
                "create_date"],
    "films": ["film_id", "title", "language_id", "rental_duration", "rental_rate", "replacement_cost",
              "fulltext", "last_update"],
    "film_cast": ["film_id", "actor_id", "first_name", "last_name", "last_update"],
    "inventory": ["inventory_id", "film_id", "store_id", "last_update"],
    "rentals": ["rental_id", "rental_date", "inventory_id", "customer_id", "staff_id", "last_update"],
    "payments": ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"],
}

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)"
    f" AS null_count FROM {t}"
    for t, cols in _REQUIRED.items() for c in cols
)

CHECK_DOMAIN_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'films' AS "table", film_id AS id, 'rating' AS "column" FROM films
  WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
  UNION ALL
  SELECT 'cities', city_id, 'latitude' FROM cities
  WHERE latitude IS NOT NULL AND (isnan(latitude) OR latitude < -90 OR latitude > 90)
  UNION ALL
  SELECT 'cities', city_id, 'longitude' FROM cities
  WHERE longitude IS NOT NULL AND (isnan(longitude) OR longitude < -180 OR longitude > 180)
)"""

_KEYS = {
    "countries": "country_id", "cities": "city_id", "addresses": "address_id", "staff": "staff_id",
    "stores": "store_id", "renters": "customer_id", "films": "film_id", "inventory": "inventory_id",
    "rentals": "rental_id", "payments": "payment_id",
}

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS \"table\", 'primary' AS \"constraint\", CAST({k} AS BIGINT) AS id, "
     f"CAST(NULL AS BIGINT) AS id2, CAST(count(*) AS BIGINT) AS occurrences FROM {t} GROUP BY {k} "
     f"HAVING count(*) > 1" for t, k in _KEYS.items()]
    + ["SELECT 'film_cast', 'primary', film_id, actor_id, count(*) FROM film_cast "
       "GROUP BY film_id, actor_id HAVING count(*) > 1",
       "SELECT 'rentals', 'natural', min(rental_id), NULL, count(*) FROM rentals "
       "GROUP BY rental_date, inventory_id, customer_id HAVING count(*) > 1"]
)

# Every foreign key: (child, column, parent, parent column, child id, child second id).
_FKS = [
    ("cities", "country_id", "countries", "country_id", "city_id", None),
    ("addresses", "city_id", "cities", "city_id", "address_id", None),
    ("staff", "address_id", "addresses", "address_id", "staff_id", None),
    ("stores", "address_id", "addresses", "address_id", "store_id", None),
    ("renters", "address_id", "addresses", "address_id", "customer_id", None),
    ("stores", "manager_staff_id", "staff", "staff_id", "store_id", None),
    ("rentals", "staff_id", "staff", "staff_id", "rental_id", None),
    ("payments", "staff_id", "staff", "staff_id", "payment_id", None),
    ("film_cast", "film_id", "films", "film_id", "film_id", "actor_id"),
    ("inventory", "film_id", "films", "film_id", "inventory_id", None),
    ("inventory", "store_id", "stores", "store_id", "inventory_id", None),
    ("rentals", "inventory_id", "inventory", "inventory_id", "rental_id", None),
    ("rentals", "customer_id", "renters", "customer_id", "rental_id", None),
    ("payments", "customer_id", "renters", "customer_id", "payment_id", None),
    ("payments", "rental_id", "rentals", "rental_id", "payment_id", None),
]

CHECK_FOREIGN_KEY_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"table\", '{col}' AS \"column\", CAST(ch.{cid} AS BIGINT) AS id, "
    f"CAST({('ch.' + cid2) if cid2 else 'NULL'} AS BIGINT) AS id2, CAST(ch.{col} AS BIGINT) AS missing "
    f"FROM {c} ch WHERE ch.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} pa WHERE pa.{pcol} = ch.{col})"
    for c, col, p, pcol, cid, cid2 in _FKS
) + "\n)"

CASCADE_DELETE_SQL = """
WITH s AS (SELECT DISTINCT staff_id FROM staff WHERE staff_id IN (1)),
st AS (SELECT DISTINCT store_id FROM stores WHERE manager_staff_id IN (SELECT staff_id FROM s)),
inv AS (SELECT DISTINCT inventory_id FROM inventory WHERE store_id IN (SELECT store_id FROM st)),
r AS (SELECT DISTINCT rental_id FROM rentals
      WHERE inventory_id IN (SELECT inventory_id FROM inv) OR staff_id IN (SELECT staff_id FROM s)),
p AS (SELECT DISTINCT payment_id FROM payments
      WHERE rental_id IN (SELECT rental_id FROM r) OR staff_id IN (SELECT staff_id FROM s))
SELECT 'staff' AS "table", CAST(staff_id AS BIGINT) AS id FROM s
UNION ALL SELECT 'stores', store_id FROM st
UNION ALL SELECT 'inventory', inventory_id FROM inv
UNION ALL SELECT 'rentals', rental_id FROM r
UNION ALL SELECT 'payments', payment_id FROM p"""

VALIDATE_EMAIL_SQL = r"""
SELECT customer_id, email,
  CASE WHEN email IS NULL THEN true ELSE coalesce(
    NOT regexp_matches(email, '\s')
    AND length(email) - length(replace(email, '@', '')) = 1
    AND regexp_full_match(split_part(email, '@', 1), '[A-Za-z0-9._%+''-]{1,64}')
    AND NOT starts_with(split_part(email, '@', 1), '.')
    AND NOT ends_with(split_part(email, '@', 1), '.')
    AND NOT contains(split_part(email, '@', 1), '..')
    AND regexp_full_match(split_part(email, '@', 2),
                          '([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z][A-Za-z]+'), false)
  END AS valid
FROM renters"""

PENDING_CITIES_SQL = """
SELECT c.city_id, c.city, co.country
FROM cities c LEFT JOIN countries co ON co.country_id = c.country_id
WHERE NOT c.is_set"""

_STRIP = "lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"

_LOOKUP_CTES = f"""
WITH g AS (
  SELECT place_id, latitude, longitude, importance,
         {_STRIP.format(x='place_name')} AS pk, {_STRIP.format(x='country_name')} AS ck
  FROM gazetteer
  WHERE NOT isnan(latitude) AND NOT isnan(longitude)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pk, ck ORDER BY importance DESC NULLS LAST,
                                             place_id) AS rn FROM g) WHERE rn = 1
),
p AS (
  SELECT c.city_id, {_STRIP.format(x='c.city')} AS pk, {_STRIP.format(x='co.country')} AS ck
  FROM cities c JOIN countries co ON co.country_id = c.country_id
  WHERE NOT c.is_set
),
found AS (
  SELECT p.city_id, b.place_id, b.latitude, b.longitude FROM p JOIN best b ON b.pk = p.pk AND b.ck = p.ck
)"""

GEOCODE_LOOKUP_SQL = _LOOKUP_CTES + "\nSELECT * FROM found"

GEOCODE_MISSES_SQL = _LOOKUP_CTES + """
SELECT c.city_id, c.city, co.country
FROM cities c LEFT JOIN countries co ON co.country_id = c.country_id
WHERE NOT c.is_set AND c.city_id NOT IN (SELECT city_id FROM found)"""

COORDINATE_ENRICHMENT_SQL = _LOOKUP_CTES + f"""
SELECT c.city_id, c.city, c.country_id,
       CASE WHEN f.city_id IS NULL THEN c.latitude ELSE f.latitude END AS latitude,
       CASE WHEN f.city_id IS NULL THEN c.longitude ELSE f.longitude END AS longitude,
       CASE WHEN f.city_id IS NULL THEN c.is_set ELSE true END AS is_set,
       CASE WHEN f.city_id IS NULL THEN c.last_update ELSE {AS_OF} END AS last_update
FROM cities c LEFT JOIN found f ON f.city_id = c.city_id"""
