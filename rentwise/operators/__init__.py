"""DataFrame -> DataFrame building blocks.

``rentals``     current rentals, payment totals, values, durations, store labels, facts
``customers``   renter profile and dimensions
``ranking``     favourites, newest-first cuts and the skew-safe full ranking
``metrics``     per-customer totals, rounded averages and the metrics view
``golden``      golden-record candidates, validation, provenance, export, staleness
``quality``     constraint checks, cascade delete, dependency order
``mutate``      defaults, surrogate ids, added columns, keyed updates and merges
``enrich``      gazetteer lookup and coordinate enrichment
``payloads``    JSON payload fields, monthly breakdown, totals
``segment``     features, k-means, silhouette, tiers, PCA, gating
``dimensions``  size-checked broadcast of lookup tables
"""
