"""Path-level entry points for coordinate enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.functions.time import AsOf
from rentwise.operators import enrich
from rentwise.plans.views import DEFAULT_AS_OF
from rentwise.sources.snapshots import SnapshotStore
from rentwise.sources.storage import run_folder
from rentwise.sources.tables import Catalog


def pending_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities still waiting for coordinates, with their country's name."""
    c = Catalog(spark, root)
    return enrich.pending_cities(c.cities, c.countries)


def geocode_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Pending cities resolved through the gazetteer."""
    c = Catalog(spark, root)
    return enrich.geocode_lookup(c.cities, c.countries, c.gazetteer)


def geocode_misses(spark: SparkSession, root: str) -> DataFrame:
    """Pending cities the gazetteer cannot resolve."""
    c = Catalog(spark, root)
    return enrich.geocode_misses(c.cities, c.countries, c.gazetteer)


def enrich_cities(c: Catalog, cities: SnapshotStore, misses: SnapshotStore, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Weekly job: resolve the pending cities, publish the table's next version and report the cities not found.

    The first run starts from the source table, later ones from ``cities``, so
    only cities still pending are looked up again.  Returns the new version.
    """
    latest = cities.latest()
    before = cities.read(version=latest) if latest else c.cities
    misses.write(enrich.geocode_misses(before, c.countries, c.gazetteer))
    version = cities.write(enrich.enrich_coordinates(before, c.countries, c.gazetteer, as_of), sort_within=["city_id"])
    return cities.read(version=version)


def coordinate_enrichment(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, base: str | None = None) -> DataFrame:
    """One enrichment run that writes ``cities`` and ``misses`` under ``base`` (a fresh run folder by default)."""
    base = base or run_folder(spark, "enrichment")
    return enrich_cities(Catalog(spark, root), SnapshotStore(spark, f"{base}/cities"), SnapshotStore(spark, f"{base}/misses"), as_of)
