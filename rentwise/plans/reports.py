"""Path-level entry points for the rental facts and customer views.

Each function takes a Spark session and the folder holding the source tables
(``<root>/<table>.parquet``) and returns a DataFrame.  ``customer_metrics`` and
``recency_rank`` write shared intermediate data at once; the others run when
the caller writes or collects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.functions.time import AsOf
from rentwise.operators import history, ranking, rentals
from rentwise.plans.views import DEFAULT_AS_OF, RentalViews


def current_rentals(spark: SparkSession, root: str) -> DataFrame:
    """One current row per rental from the rental change extract."""
    return RentalViews.open(spark, root).current


def rental_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each current rental's distinct-payment total, or its film's rate when unpaid."""
    v = RentalViews.open(spark, root)
    c = v.catalog
    return rentals.rental_amounts(v.current, c.payments, c.inventory, c.films)


def rental_durations(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Whole days held, completion and overdue flag of each current rental."""
    v = RentalViews.open(spark, root, as_of)
    return rentals.rental_durations(v.current, v.catalog.inventory, v.catalog.films, as_of)


def store_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label and manager of each store."""
    return RentalViews.open(spark, root).store_labels


def rental_facts(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Wide fact table of active renters' current rentals."""
    return RentalViews.open(spark, root, as_of).facts


def customer_profile(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Profile view of active renters."""
    return RentalViews.open(spark, root, as_of).profile


def customer_dimensions(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every renter with address, geography and home-store manager."""
    return RentalViews.open(spark, root, as_of).dimensions


def recency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every current rental numbered newest-first within its renter."""
    return ranking.recency_rank(RentalViews.open(spark, root).current)


def last_rentals(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Recent-rentals view: ten newest rentals per active renter."""
    return RentalViews.open(spark, root, as_of).last_rentals


def customer_metrics(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Behaviour view: totals, averages, last rental and favourites per active renter."""
    return RentalViews.open(spark, root, as_of).share_facts().metrics


def customer_metrics_history(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The segmentation metrics of each active renter as they stood on the first of every month."""
    v = RentalViews.open(spark, root, as_of)
    c = v.catalog
    return history.monthly_metrics(history.metric_bookings(v.current, c.payments, c.inventory, c.films), c.renters, as_of)


def category_frequency(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Rentals and latest rental date per active renter and film category."""
    v = RentalViews.open(spark, root, as_of)
    return v.of_active(ranking.category_frequency(v.facts_of_all))


def favourite_store(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Most used store label per active renter."""
    v = RentalViews.open(spark, root, as_of)
    return v.of_active(ranking.favourite_store(v.facts_of_all))


def favourite_categories(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Three most rented categories per active renter."""
    v = RentalViews.open(spark, root, as_of)
    return v.of_active(ranking.favourite_categories(v.facts_of_all))


def favourite_title(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Most rented title per active renter."""
    v = RentalViews.open(spark, root, as_of)
    return v.of_active(ranking.favourite_title(v.facts_of_all))


def favourite_year(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Most rented release year per active renter."""
    v = RentalViews.open(spark, root, as_of)
    return v.of_active(ranking.favourite_year(v.facts_of_all))


def favourite_actor(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Most seen actor per active renter."""
    v = RentalViews.open(spark, root, as_of)
    return v.of_active(ranking.favourite_actor(v.facts_of_all, v.catalog.film_cast))


def rental_id_list(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Ten latest rental ids per active renter as one text."""
    return ranking.rental_id_list(RentalViews.open(spark, root, as_of).last_rentals)


def overdue_open_rentals(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Rentals still out at ``as_of`` and past their film's allowance."""
    return rentals.overdue_open_rentals(RentalViews.open(spark, root, as_of).facts)
