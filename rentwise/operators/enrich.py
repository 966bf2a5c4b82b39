"""Coordinate enrichment: resolve pending cities through a place-name gazetteer.

The gazetteer stands in for a geocoding service: instead of one remote call
per city, pending cities are matched to gazetteer entries with an equi-join
on a normalised ``(place, country)`` key, and the best entry per key is
chosen with a window over the (fixed-size) gazetteer.  Only pending cities
are touched, so a rerun only redoes cities still pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.functions.time import AsOf
from rentwise.operators.mutate import update_from


def name_key(c: str | Column) -> Column:
    """Lower-cased name without surrounding white space of any script (the match key)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+\z", ""))


def pending_cities(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Cities still waiting for coordinates, with their country's name as stored."""
    return (cities.where(~F.col("is_set")).select("city_id", "city", "country_id")
            .join(countries.select("country_id", "country"), "country_id", "left")
            .select("city_id", "city", "country"))


def best_places(gazetteer: DataFrame) -> DataFrame:
    """One entry per normalised (place, country): valid coordinates only; highest
    importance (null lowest), then least ``place_id``."""
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = (~F.isnan(lat) & ~F.isnan(lon) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
    keyed = gazetteer.where(valid).select(
        name_key("place_name").alias("place_key"), name_key("country_name").alias("country_key"),
        "place_id", "latitude", "longitude", "importance")
    w = Window.partitionBy("place_key", "country_key").orderBy(F.desc_nulls_last("importance"), "place_id")
    return keyed.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def geocode_lookup(cities: DataFrame, countries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Pending cities resolved to one gazetteer entry each.

    A city whose country is missing never matches (inner join on country).
    """
    pending = (cities.where(~F.col("is_set")).select("city_id", "city", "country_id")
               .join(countries.select("country_id", "country"), "country_id", "inner")
               .select("city_id", name_key("city").alias("place_key"),
                       name_key("country").alias("country_key")))
    return (pending.join(best_places(gazetteer), ["place_key", "country_key"], "inner")
            .select("city_id", "place_id", "latitude", "longitude"))


def geocode_misses(cities: DataFrame, countries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Pending cities the gazetteer cannot resolve; they stay pending."""
    found = geocode_lookup(cities, countries, gazetteer).select("city_id")
    return pending_cities(cities, countries).join(found, "city_id", "left_anti")


# Typed layout of a coordinate change set.
CHANGE_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])


def staged_changes(changes: DataFrame, view: str | None = None) -> DataFrame:
    """Conform a change set to its typed layout (column order and types) and
    optionally expose it to SQL as a temporary view."""
    staged = changes.to(CHANGE_SCHEMA)
    if view:
        staged.createOrReplaceTempView(view)
    return staged


def enrich_coordinates(cities: DataFrame, countries: DataFrame, gazetteer: DataFrame,
                       as_of: AsOf) -> DataFrame:
    """The cities table after one enrichment run.

    Resolved cities get the entry's coordinates, ``is_set`` true and
    ``last_update = as_of``; every other row is unchanged.  Each city is
    resolved at most once, so the change set's keys are unique by construction.
    """
    found = staged_changes(geocode_lookup(cities, countries, gazetteer))
    return update_from(cities, found, "city_id", ["latitude", "longitude"],
                       flags={"is_set": True}, stamp="last_update", as_of=as_of)
