"""When the nightly job must stop, what it leaves behind, and what the weekly enrichment publishes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rentwise.plans import enrichment, golden, nightly, refresh
from rentwise.plans.views import DEFAULT_AS_OF
from rentwise.sources.snapshots import SnapshotStore
from rentwise.sources.tables import Catalog
from tests.conftest import data_dir


@pytest.fixture()
def collection(spark, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/collection")
    store.write(golden.empty_collection(spark, golden.golden_record_build(spark, data_dir("sf0.001"))))
    return store


def test_a_stale_view_stops_the_job(spark, scratch_dir, collection):
    refresh.refresh_views(spark, data_dir("sf0.001"), f"{scratch_dir}/run/views", DEFAULT_AS_OF)
    with pytest.raises(refresh.StaleViewError):
        nightly.nightly_refresh(spark, data_dir("sf0.001"), f"{scratch_dir}/run", collection, threshold=0.0)
    assert collection.versions() == [1]


def test_enrichment_publishes_cities_and_misses_and_then_changes_nothing(spark, scratch_dir):
    root = data_dir("sf0.001")
    cities, misses = (SnapshotStore(spark, f"{scratch_dir}/{name}") for name in ("cities", "misses"))
    first = enrichment.enrich_cities(Catalog(spark, root), cities, misses)
    missing = {r["city_id"] for r in misses.read().collect()}
    assert missing == {r["city_id"] for r in enrichment.geocode_misses(spark, root).collect()}
    assert {r["city_id"] for r in first.where(~F.col("is_set")).collect()} == missing
    assert first.count() == Catalog(spark, root).cities.count()
    second = enrichment.enrich_cities(Catalog(spark, root), cities, misses, "2027-01-01 00:00:00")
    assert sorted(first.collect()) == sorted(second.collect()) and cities.versions() == [1, 2]
