"""rentwise: customer analytics for a film-rental chain on Apache Spark.

The library turns the chain's raw operational extracts (renters, rentals,
payments, films, stores and their geography) into

* clean fact tables (current rentals, rental values and durations),
* customer views (profile, recent rentals, behaviour metrics and favourites),
* one validated, nested golden record per active renter, merged by key into a
  stored collection,
* value tiers from silhouette-gated k-means clustering,
* coordinates for cities, resolved from a place-name gazetteer,
* constraint checks and a parents-first migration of the source tables,

all as DataFrame plans that Spark can partition, shuffle and optimise.

Packages:

``sources``    table specs, typed readers, snapshots and keyed collections
``functions``  column expressions (labels, day counts, e-mail rule, JSON kinds)
``operators``  DataFrame -> DataFrame building blocks
``plans``      whole jobs and path-level entry points ``f(spark, root)``
``streaming``  Structured Streaming jobs over the change extracts
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
