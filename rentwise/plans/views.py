"""The customer views of one run, built once and shared.

``RentalViews`` holds the lazily built DataFrames of one run (one folder of
source tables and one ``as_of``).  Using the same DataFrame objects for every
view keeps one definition per run.  Column pruning gives each consumer of the
facts its own projection, so Spark cannot share their shuffles across
consumers; jobs that derive several results from the facts call
``share_facts()`` to compute them once (see ``sources.storage.materialize``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rentwise.functions.time import AsOf
from rentwise.operators import customers, metrics, ranking, rentals
from rentwise.operators.dimensions import is_bounded
from rentwise.sources.storage import materialize
from rentwise.sources.tables import Catalog

# Run time used by the path-level entry points when none is given: midnight
# after the last event of the current extracts, so repeated runs agree.
DEFAULT_AS_OF = "2026-10-04 00:00:00"


VIEW_NAMES = ("customer_profile", "last_rentals", "customer_metrics")


class RentalViews:
    def __init__(self, catalog: Catalog, as_of: AsOf = DEFAULT_AS_OF):
        self.catalog = catalog
        self.as_of = as_of
        self.shared = False

    @classmethod
    def open(cls, spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF) -> "RentalViews":
        return cls(Catalog(spark, root), as_of)

    @cached_property
    def current(self) -> DataFrame:
        return rentals.current_rentals(self.catalog.rentals)

    @cached_property
    def store_labels(self) -> DataFrame:
        c = self.catalog
        return rentals.store_labels(c.stores, c.addresses, c.cities, c.countries, c.staff)

    @cached_property
    def facts(self) -> DataFrame:
        c = self.catalog
        facts = rentals.rental_facts(self.current, c.payments, c.inventory, c.films, c.renters,
                                     self.store_labels, c.stores, self.as_of, by_customer=self.shared)
        return materialize(facts, "facts") if self.shared else facts

    @cached_property
    def facts_of_all(self) -> DataFrame:
        """Facts of inactive renters too, for counts per renter that drop those afterwards.

        Meeting the renters first would bring all rentals of one renter into one task.
        """
        c = self.catalog
        return rentals.rental_facts(self.current, c.payments, c.inventory, c.films, None, self.store_labels, c.stores, self.as_of)

    def of_active(self, rows: DataFrame) -> DataFrame:
        return rentals.of_active(rows, self.catalog.renters)

    def share_facts(self) -> "RentalViews":
        """Materialize the facts once for a job that derives several results from them."""
        self.shared = True
        return self

    @cached_property
    def profile(self) -> DataFrame:
        c = self.catalog
        return customers.customer_profile(c.renters, c.addresses, c.cities, c.countries, c.stores,
                                          c.staff, self.as_of)

    @cached_property
    def dimensions(self) -> DataFrame:
        c = self.catalog
        return customers.customer_dimensions(c.renters, c.addresses, c.cities, c.countries, c.stores,
                                             c.staff, self.as_of)

    @cached_property
    def last_rentals(self) -> DataFrame:
        """From shared facts when there are some; else only the ten newest rentals per renter are made into facts."""
        if self.shared:
            return ranking.last_rentals(self.facts, self.as_of)
        c = self.catalog
        newest = self.of_active(ranking.latest_rentals(self.current))
        facts = rentals.rental_facts(newest, c.payments, c.inventory, c.films, c.renters, self.store_labels, c.stores, self.as_of)
        return ranking.recent_rentals_view(facts, self.as_of)

    @cached_property
    def metrics(self) -> DataFrame:
        c = self.catalog
        copies = rentals.copy_dimension(c.inventory, c.films, self.store_labels, c.stores) if is_bounded(c.inventory) else None
        return metrics.customer_metrics(self.facts, c.film_cast, self.as_of, copies)
