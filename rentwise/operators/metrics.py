"""Behaviour metrics per active renter (the metrics view).

One partial-then-final aggregation over the rental facts computes the totals,
rounded averages, last-year figures and the newest rental; the favourites are
small per-customer tables joined on ``customer_id``.  Totals are true totals:
nothing is joined to the facts before aggregating, so no rental is counted
more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.numbers import rounded_mean
from rentwise.functions.time import AsOf, as_of_literal, one_year_before
from rentwise.operators import ranking
from rentwise.operators.rentals import MONEY

METRIC_COLUMNS = [
    "customer_id", "overdue_score", "most_recent_store", "last_rental_film", "last_rental_date",
    "lifetime_value", "total_rental_count", "average_rental_duration", "average_rental_payment",
    "average_film_duration", "last_year_rental_count", "last_year_payments_sum", "last_payment",
    "most_recent_category", "second_most_recent_category", "third_most_recent_category",
    "most_recent_film_title", "most_recent_film_actor", "most_recent_film_year", "last_refresh_date",
]


def customer_totals(facts: DataFrame, as_of: AsOf) -> DataFrame:
    """Counts, sums, rounded averages and last-year figures (fixed-width buffers,
    so one hash aggregate with map-side partial aggregation)."""
    recent = F.col("rental_date") >= one_year_before(as_of)
    cents = F.col("amount") * 100
    agg = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_overdue")).alias("overdue"),
        F.sum("amount").alias("amount_sum"),
        F.sum(cents).alias("amount_cents"), F.count("amount").alias("amount_n"),
        F.sum("rental_duration").alias("days_sum"), F.count("rental_duration").alias("days_n"),
        F.sum("length").alias("length_sum"), F.count("length").alias("length_n"),
        F.count_if(recent).alias("last_year_rental_count"),
        F.sum(F.when(recent, F.col("amount"))).alias("last_year_sum"),
    )
    return agg.select(
        "customer_id",
        F.expr("(100 * overdue) div n").cast("long").alias("overdue_score"),
        F.coalesce("amount_sum", F.lit(0)).cast(MONEY).alias("lifetime_value"),
        F.col("n").cast("long").alias("total_rental_count"),
        rounded_mean(F.col("days_sum") * 100, F.col("days_n")).alias("average_rental_duration"),
        rounded_mean(F.col("amount_cents"), F.col("amount_n")).alias("average_rental_payment"),
        rounded_mean(F.col("length_sum") * 100, F.col("length_n")).alias("average_film_duration"),
        F.col("last_year_rental_count").cast("long").alias("last_year_rental_count"),
        F.coalesce("last_year_sum", F.lit(0)).cast(MONEY).alias("last_year_payments_sum"),
    )


def newest_rental(facts: DataFrame) -> DataFrame:
    """Each customer's newest rental as ``title (category)``, its date and amount.

    A row-number cut at 1, which Spark limits per task before the shuffle.
    """
    return ranking.latest_rentals(facts, 1).select(
        "customer_id",
        F.concat(F.col("title"), F.lit(" ("), F.col("category"), F.lit(")")).alias("last_rental_film"),
        F.col("rental_date").alias("last_rental_date"),
        F.col("amount").cast(MONEY).alias("last_payment"),
    )


def customer_metrics(facts: DataFrame, film_cast: DataFrame, as_of: AsOf, copies: DataFrame | None = None) -> DataFrame:
    """The metrics view: one row per customer with rows in the facts; for ``copies`` see ``ranking.favourite_labels``."""
    totals = customer_totals(facts, as_of)
    out = (totals.join(newest_rental(facts), "customer_id", "left")
           .join(ranking.favourite_labels(facts, film_cast, copies=copies), "customer_id", "left")
           .withColumn("last_refresh_date", as_of_literal(as_of)))
    return out.select(*METRIC_COLUMNS)
