"""Jobs and path-level entry points ``f(spark, root)``.

``reports``       rental facts, customer views and favourites
``checks``        constraint checks, cascade delete, e-mail rule
``enrichment``    pending cities, gazetteer lookup and the enrichment run
``golden``        golden-record build, rejects, provenance, export and the upsert job
``refresh``       view snapshots and their freshness report
``migration``     parents-first migration with constraint checks
``segmentation``  features, k-means, PCA, sweep and the segmentation job
``nightly``       refresh, upsert and segmentation in order, resumable

The ``*_sql`` modules hold reference statements (DuckDB dialect) that the
tests compare with the entry points.
"""
