"""Rental facts: the change extract collapsed, valued, timed and widened.

Shuffle plan (the rentals extract is the largest table):

* ``current_rentals`` brings the versions of a rental together by ``rental_id``.
* payment totals aggregate on ``rental_id`` too, so the two sides meet in a
  join that reuses that partitioning.
* film, copy and store lookups are pre-joined into one dimension keyed by
  ``inventory_id``; those tables are fixed-size, so the dimension is
  broadcast after a row-count check and the facts are never shuffled for it.
* the active-renter filter is a left-semi join on ``customer_id``; renters
  grow with the data, so it may become a sort-merge join, where adaptive skew
  handling splits the corporate account's hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.labels import format_address, full_name
from rentwise.operators.dimensions import bounded_broadcast, is_bounded
from rentwise.functions.numbers import whole_days
from rentwise.functions.time import AsOf, as_of_literal

RENTAL_COLUMNS = [
    "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
    "last_update",
]
MONEY = "decimal(18,2)"


def current_rentals(rentals: DataFrame) -> DataFrame:
    """One row per ``rental_id``: the version with the greatest ``last_update``.

    Rows equal in (rental_id, last_update) are copies, so taking each column's
    value at the greatest ``last_update`` (``max_by``, which keeps nulls such
    as an open rental's return date) picks the current version exactly.  All
    aggregation buffers are fixed-width, so Spark plans a hash aggregate with
    map-side partial aggregation.  Nothing else is repaired.  Idempotent.
    """
    rest = [c for c in RENTAL_COLUMNS if c not in ("rental_id", "last_update")]
    return (rentals.select(*RENTAL_COLUMNS).repartition("rental_id").groupBy("rental_id")
            .agg(*[F.max_by(c, "last_update").alias(c) for c in rest],
                 F.max("last_update").alias("last_update"))
            .select(*RENTAL_COLUMNS))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per ``rental_id``: number and sum of distinct payments (repeats count once).

    Payments are hash-partitioned by ``rental_id`` once; both the de-duplication
    by ``(rental_id, payment_id)`` and the per-rental totals then run on that
    partitioning without a second shuffle, and the result is already laid out
    for the join with the current rentals on ``rental_id``.
    """
    distinct = (payments.select("rental_id", "payment_id", "amount").repartition("rental_id")
                .groupBy("rental_id", "payment_id").agg(F.first("amount").alias("amount")))
    return distinct.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount").cast(MONEY).alias("paid"),
    )


def rental_amounts(current: DataFrame, payments: DataFrame, inventory: DataFrame,
                   films: DataFrame) -> DataFrame:
    """Value of each current rental: its paid total, else its film's rental rate."""
    rate = inventory.select("inventory_id", "film_id").join(
        films.select("film_id", "rental_rate"), "film_id", "inner")
    out = (current.select("rental_id", "inventory_id")
           .join(payment_totals(payments), "rental_id", "left")
           .join(rate, "inventory_id", "left"))
    return out.select(
        "rental_id",
        F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
        "paid",
        F.coalesce("paid", F.col("rental_rate")).cast(MONEY).alias("amount"),
    )


def duration_columns(as_of: AsOf, allowance: str = "allowance") -> list:
    """Days held (to return, or to ``as_of`` while open), completion and overdue flags."""
    end = F.coalesce(F.col("return_date"), as_of_literal(as_of))
    days = whole_days("rental_date", end).cast("long")
    return [
        F.col("return_date").isNotNull().alias("is_completed"),
        days.alias("rental_duration"),
        F.coalesce(days > F.col(allowance), F.lit(False)).alias("is_overdue"),
    ]


def rental_durations(current: DataFrame, inventory: DataFrame, films: DataFrame,
                     as_of: AsOf) -> DataFrame:
    allow = inventory.select("inventory_id", "film_id").join(
        films.select("film_id", F.col("rental_duration").alias("allowance")), "film_id", "inner")
    out = current.join(allow.drop("film_id"), "inventory_id", "left")
    cols = duration_columns(as_of)
    return out.select("rental_id", "customer_id", cols[0], cols[1], "allowance", cols[2])


def store_labels(stores: DataFrame, addresses: DataFrame, cities: DataFrame,
                 countries: DataFrame, staff: DataFrame) -> DataFrame:
    """One display label per store, plus its manager's name and e-mail.

    Stores are a fixed-size table while addresses grow with the renters.  The
    addresses are first cut down to the stores' own addresses by a semi-join
    against the (size-checked, broadcast) store keys; that leaves at most one
    address per store (addresses are unique by id), so the result can be
    broadcast back to the stores without a shuffle of the address table.
    """
    keys = stores.select("store_id", "manager_staff_id", "address_id")
    bounded = is_bounded(keys)
    small = F.broadcast(keys) if bounded else keys
    store_addresses = (addresses.select("address_id", "address", "district", "city_id")
                       .join(small.select("address_id"), "address_id", "left_semi")
                       .join(cities.select("city_id", "city", "country_id"), "city_id", "left")
                       .join(countries.select("country_id", "country"), "country_id", "left"))
    managers = staff.select(
        F.col("staff_id").alias("manager_staff_id"),
        full_name("first_name", "last_name").alias("manager_name"),
        F.col("email").alias("manager_email"))
    out = (small.join(F.broadcast(store_addresses) if bounded else store_addresses, "address_id", "left")
           .join(managers, "manager_staff_id", "left"))
    return out.select(
        "store_id",
        format_address("address", "city", "country", "district").alias("label"),
        "manager_name", "manager_email",
    )


def copy_dimension(inventory: DataFrame, films: DataFrame, labels: DataFrame, stores: DataFrame) -> DataFrame:
    """Everything a rental needs to know about its copy, keyed by ``inventory_id``.

    Built only from fixed-size tables (copies, films, stores), so it stays
    small enough for Spark's size-checked broadcast.
    """
    film_cols = films.select("film_id", "title", "release_year", "length", "category",
                             F.col("rental_duration").alias("allowance"), "rental_rate")
    return (inventory.select("inventory_id", "film_id", "store_id")
            .join(film_cols, "film_id", "left")
            .join(bounded_broadcast(labels.select("store_id", F.col("label").alias("store")), stores), "store_id", "left")
            .select("inventory_id",
                    # A copy whose film is missing has no film attributes at all.
                    F.when(F.col("title").isNotNull() | F.col("allowance").isNotNull(), F.col("film_id"))
                    .alias("film_id"),
                    "title", "release_year", "length", "category", "allowance", "rental_rate", "store"))


def active_renters(renters: DataFrame) -> DataFrame:
    """Renters whose ``active`` flag is exactly 1 (null and 0 are inactive)."""
    return renters.where(F.col("active") == 1)


def of_active(rows: DataFrame, renters: DataFrame) -> DataFrame:
    """The ``rows(customer_id, ...)`` of active renters."""
    return rows.join(active_renters(renters).select("customer_id"), "customer_id", "left_semi")


FACT_COLUMNS = [
    "rental_id", "customer_id", "rental_date", "return_date", "film_id", "title", "release_year",
    "length", "category", "amount", "rental_duration", "is_completed", "is_overdue", "store",
]


def rental_facts(current: DataFrame, payments: DataFrame, inventory: DataFrame, films: DataFrame,
                 renters: DataFrame | None, labels: DataFrame, stores: DataFrame, as_of: AsOf,
                 by_customer: bool = False) -> DataFrame:
    """Every current rental of an active renter with its film, value, duration and store; of anyone without ``renters``.

    Each rental keeps exactly one row: payments are aggregated per rental
    before the join, and actors are not joined here.  Payments are joined first,
    while the rentals still lie by ``rental_id``.  With ``by_customer`` a
    customer's facts end up in one task, except those of very busy customers;
    they are brought together before the film's texts make them wide, if the
    films and copies are few enough to be looked up afterwards.
    """
    dims, few = copy_dimension(inventory, films, labels, stores), is_bounded(inventory)
    facts = (current.select("rental_id", "rental_date", "inventory_id", "customer_id", "return_date")
             .join(payment_totals(payments).select("rental_id", "paid"), "rental_id", "left"))
    if renters is not None:
        facts = of_active(facts, renters)
    if by_customer and few:
        facts = facts.hint("rebalance", F.col("customer_id"))
    facts = facts.join(F.broadcast(dims) if few else dims, "inventory_id", "left")
    if by_customer and not few:
        facts = facts.hint("rebalance", F.col("customer_id"))
    completed, days, overdue = duration_columns(as_of)
    return facts.select(
        "rental_id", "customer_id", "rental_date", "return_date", "film_id", "title",
        "release_year", "length", "category",
        F.coalesce("paid", "rental_rate").cast(MONEY).alias("amount"),
        days, completed, overdue, "store",
    )


def overdue_open_rentals(facts: DataFrame) -> DataFrame:
    """Rentals still out at ``as_of`` and already past their film's allowance."""
    return facts.where(~F.col("is_completed") & F.col("is_overdue")).select(
        "rental_id", "customer_id", "title", "rental_date", "rental_duration", "store")
