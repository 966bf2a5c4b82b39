"""Hand-computed cases for the operators, on small rows built by each test."""

from __future__ import annotations

import datetime as dt
import re
import time
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.functions.email import email_is_valid
from rentwise.functions.numbers import rounded_mean
from rentwise.operators import dimensions, enrich, mutate, payloads, quality, ranking, rentals

T = dt.datetime
RENTAL_SCHEMA = ("rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
                 "return_date timestamp_ntz, staff_id long, last_update timestamp_ntz")


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_whole_days_and_overdue(spark):
    df = spark.createDataFrame([
        (1, T(2005, 6, 1), T(2005, 7, 5), 5),
        (2, T(2005, 1, 31), T(2005, 3, 1), 40),
        (3, T(2005, 1, 1), T(2005, 1, 4, 23), 3),
        (4, T(2005, 1, 10), T(2005, 1, 8, 12), 3),
        (5, T(2005, 1, 10), None, None),
    ], "rental_id long, rental_date timestamp_ntz, return_date timestamp_ntz, allowance int")
    out = df.select("rental_id", *rentals.duration_columns("2005-01-20 00:00:00"))
    assert rows(out, "rental_id") == [
        (1, True, 34, True), (2, True, 29, False), (3, True, 3, False), (4, True, -1, False),
        (5, False, 10, False)]


def test_rounded_mean_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 2), (-201, 2), (10, 3), (0, 0)], "total long, n long")
    out = [r[0] for r in df.select(rounded_mean(F.col("total"), F.col("n"))).collect()]
    assert out == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.03"), None]


def test_current_rentals_keeps_latest_version_and_is_idempotent(spark):
    df = spark.createDataFrame([
        (1, T(2024, 1, 1), 10, 7, None, 1, T(2024, 1, 1)),
        (1, T(2024, 1, 1), 10, 7, T(2024, 1, 5), 1, T(2024, 1, 6)),
        (1, T(2024, 1, 1), 10, 7, T(2024, 1, 5), 1, T(2024, 1, 6)),
        (2, T(2023, 1, 1), 11, 8, None, 2, T(2024, 2, 1)),
    ], RENTAL_SCHEMA)
    once = rentals.current_rentals(df)
    assert rows(once, "rental_id") == [
        (1, T(2024, 1, 1), 10, 7, T(2024, 1, 5), 1, T(2024, 1, 6)),
        (2, T(2023, 1, 1), 11, 8, None, 2, T(2024, 2, 1))]
    assert rows(rentals.current_rentals(once), "rental_id") == rows(once, "rental_id")


def test_payments_sum_per_rental_once(spark):
    pays = spark.createDataFrame([
        (1, 5, 1, 100, Decimal("1.00"), T(2024, 1, 1)),
        (2, 5, 1, 100, Decimal("2.00"), T(2024, 1, 1)),
        (2, 5, 1, 100, Decimal("2.00"), T(2024, 1, 1)),
        (3, 6, 1, 101, Decimal("0.00"), T(2024, 1, 1)),
    ], "payment_id long, customer_id long, staff_id long, rental_id long, amount decimal(5,2), "
       "payment_date timestamp_ntz")
    out = rentals.payment_totals(pays)
    assert rows(out, "rental_id") == [(100, 2, Decimal("3.00")), (101, 1, Decimal("0.00"))]


def _facts(spark, data):
    return spark.createDataFrame(data, "rental_id long, customer_id long, rental_date timestamp_ntz, "
                                       "film_id long, category string, title string, store string, "
                                       "release_year int")


def test_favourite_categories_example(spark):
    facts = _facts(spark, [(1, 9, T(2024, 1, 1), 1, "A", "X", "S", 2001),
                           (2, 9, T(2024, 1, 2), 2, "A", "Y", "S", 2001),
                           (3, 9, T(2024, 1, 3), 3, "B", "Z", "S", 2002)])
    assert rows(ranking.favourite_categories(facts)) == [(9, "A (2)", "B (1)", None)]


def test_favourite_ties_break_on_latest_then_value_with_nulls_last(spark):
    facts = _facts(spark, [(1, 9, T(2024, 1, 1), 1, "B", "X", None, None),
                           (2, 9, T(2024, 1, 1), 2, "A", "Y", "S1", None),
                           (3, 9, T(2024, 1, 2), 3, None, "Z", "S2", 1999)])
    # All categories occur once; the null group is the latest, so it wins rank 1.
    assert rows(ranking.favourite_categories(facts)) == [(9, None, "A (1)", "B (1)")]
    assert rows(ranking.favourite_store(facts).select("store")) == [("S2",)]
    # Two rows have no release year, so the null group wins and its label is null.
    assert rows(ranking.favourite_year(facts).select("release_year", "rental_count", "most_recent_film_year")) == [
        (None, 2, None)]


def test_favourite_actor_merges_namesakes_and_counts_rentals(spark):
    facts = _facts(spark, [(1, 9, T(2024, 1, 1), 1, "A", "X", "S", 2001),
                           (2, 9, T(2024, 1, 2), 2, "A", "Y", "S", 2001),
                           (3, 9, T(2024, 1, 3), 3, "B", "Z", "S", 2002),
                           (4, 9, T(2024, 1, 4), None, None, None, "S", None)])
    cast = spark.createDataFrame([(1, 10, "A ", "B"), (2, 11, "A", " B"), (3, 10, "A", "B")],
                                 "film_id long, actor_id long, first_name string, last_name string")
    assert rows(ranking.favourite_actor(facts, cast)) == [(9, "A B", 3, "A B (3)")]
    labels = ranking.favourite_labels(facts, cast)
    assert rows(labels.select("most_recent_film_actor", "most_recent_category")) == [("A B (3)", "A (2)")]


def test_favourite_actor_is_counted_in_more_tasks_for_larger_inputs(spark):
    facts = _facts(spark, [(1, 9, T(2024, 1, 1), 1, "A", "X", "S", 2001)])
    cast = spark.createDataFrame([(1, 10, "A", "B")], "film_id long, actor_id long, first_name string, last_name string")
    plan = ranking.favourite_actor(facts, cast)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2


@pytest.mark.parametrize("split_rows", [10**9, 50, 3])
def test_recency_rank_matches_brute_force_under_skew(spark, split_rows):
    rng = np.random.default_rng(5)
    data = []
    for i in range(600):
        cust = 1 if i % 3 else int(rng.integers(2, 40))  # one hot customer with two thirds of rows
        data.append((i, T(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 50))), cust))
    df = spark.createDataFrame(data, "rental_id long, rental_date timestamp_ntz, customer_id long")
    got = {r["rental_id"]: r["recency"] for r in ranking.recency_rank(df, split_rows).collect()}
    want = {}
    for cust in {c for _, _, c in data}:
        mine = sorted([d for d in data if d[2] == cust], key=lambda d: (d[1], d[0]), reverse=True)
        want.update({d[0]: i + 1 for i, d in enumerate(mine)})
    assert got == want


def test_one_day_of_one_customer_is_numbered_by_many_tasks(spark):
    """Half of the rentals share customer and time, some have no customer; no task holds more than its range."""
    rng = np.random.default_rng(6)
    data = [(i, T(2024, 1, 1 + (0 if i % 2 else int(rng.integers(0, 9)))), 1 if i % 2 else [None, 0, 2][int(rng.integers(0, 3))])
            for i in range(800)]
    df = spark.createDataFrame(data, "rental_id long, rental_date timestamp_ntz, customer_id long").repartition(3)
    got = ranking.recency_rank(df, 60)
    want = {}
    for customer in {d[2] for d in data}:
        own = sorted((d for d in data if d[2] == customer), key=lambda d: (d[1], d[0]), reverse=True)
        want |= {d[0]: i + 1 for i, d in enumerate(own)}
    assert {r["rental_id"]: r["recency"] for r in got.collect()} == want
    assert ranking.recency_rank(df.limit(0)).count() == 0


def test_email_rule(spark):
    # Addresses made up for the test.
    cases = [
        ("ann@example.com", True), ("Ann.Lee@Example.COM", True), (None, True),
        ("ann@@example.com", False), ("annexample.com", False), (" ann@example.com", False),
        ("ann@example.com ", False), ("an n@example.com", False), (".ann@example.com", False),
        ("ann.@example.com", False), ("a..nn@example.com", False), ("ann@example", False),
        ("ann@-example.com", False), ("ann@example.c", False), ("o'hara+x@mail.example.org", True),
        ("a" * 65 + "@example.com", False), ("a" * 64 + "@example.com", True), ("ann@exa_mple.com", False),
    ]
    df = spark.createDataFrame(cases, "email string, want boolean")
    got = [(r[0], r[1]) for r in df.select("want", email_is_valid("email")).collect()]
    assert all(w == g for w, g in got), [c for c, (w, g) in zip(cases, got) if w != g]


def test_upsert_overwrites_supplied_fields_and_keeps_others(spark):
    stored = spark.createDataFrame([(1, "555", ("Gold", "x")), (2, "777", ("Bronze", "y"))],
                                   "id long, phone string, category struct<name:string,category_description:string>")
    update = spark.createDataFrame([(1, None), (3, "999")], "id long, phone string")
    once = mutate.upsert_by_key(stored, update, "id")
    assert rows(once, "id") == [(1, None, ("Gold", "x")), (2, "777", ("Bronze", "y")), (3, "999", None)]
    assert rows(mutate.upsert_by_key(once, update, "id"), "id") == rows(once, "id")


def test_nested_upsert_adds_stub_for_unknown_id(spark):
    stored = spark.createDataFrame([(1, "a", None)], "id long, name string, category string")
    changes = spark.createDataFrame([(1, "T1"), (-7, "T3")], "id long, category string")
    out = mutate.nested_upsert(stored, changes, "id", "category")
    assert rows(out, "id") == [(-7, None, "T3"), (1, "a", "T1")]


def test_update_from_ignores_unknown_keys_and_rejects_duplicates(spark):
    cities = spark.createDataFrame([(1, 0.0, False, T(2020, 1, 1)), (2, 0.0, False, T(2020, 1, 1))],
                                   "city_id long, latitude double, is_set boolean, last_update timestamp_ntz")
    changes = spark.createDataFrame([(1, 10.5), (-3, 1.0)], "city_id long, latitude double")
    out = mutate.update_from(cities, changes, "city_id", ["latitude"], flags={"is_set": True},
                             stamp="last_update", as_of="2024-01-01 00:00:00")
    assert rows(out, "city_id") == [(1, 10.5, True, T(2024, 1, 1)), (2, 0.0, False, T(2020, 1, 1))]
    with pytest.raises(mutate.DuplicateKeyError):
        mutate.require_unique(changes.unionByName(changes), "city_id")


def test_assign_identity_numbers_every_row_once(spark, scratch_dir):
    """Also when adaptive execution joins up the small partitions of a shuffled input."""
    existing = spark.range(0, 91).select(F.col("id").alias("rental_id"))
    new = spark.range(0, 50_000).repartition(64, "id").groupBy("id").count()
    mutate.assign_identity(new, existing, "new_id").write.parquet(f"{scratch_dir}/ids")
    ids = spark.read.parquet(f"{scratch_dir}/ids").agg(
        F.count("*"), F.count_distinct("new_id"), F.min("new_id"), F.count_distinct("id")).first()
    assert tuple(ids) == (50_000, 50_000, 91, 50_000)


def test_apply_defaults_leaves_explicit_nulls(spark):
    films = spark.createDataFrame([(1, None, 90)], "film_id long, description string, length int")
    out = mutate.apply_defaults(films, mutate.FILM_DEFAULTS, "2024-01-01 00:00:00").first().asDict()
    assert out["description"] is None and out["rental_duration"] == 3
    assert out["rental_rate"] == Decimal("4.99") and out["replacement_cost"] == Decimal("19.99")
    assert out["last_update"] == T(2024, 1, 1)


def test_enrichment_touches_only_found_pending_cities(spark):
    cities = spark.createDataFrame([
        (1, "Alpha", 1, 1.0, 2.0, True, T(2020, 1, 1)),
        (2, "  beta", 1, 0.0, 0.0, False, T(2020, 1, 1)),
        (3, "Gamma", 1, 0.0, 0.0, False, T(2020, 1, 1)),
    ], "city_id long, city string, country_id long, latitude double, longitude double, is_set boolean, "
       "last_update timestamp_ntz")
    countries = spark.createDataFrame([(1, "Land ")], "country_id long, country string")
    gaz = spark.createDataFrame([
        (10, "BETA", "land", 5.0, 6.0, 0.5), (11, "beta ", " LAND", 7.0, 8.0, None),
        (12, "beta", "land", 95.0, 8.0, 0.9), (13, "alpha", "land", 9.0, 9.0, 1.0),
    ], "place_id long, place_name string, country_name string, latitude double, longitude double, "
       "importance double")
    once = enrich.enrich_coordinates(cities, countries, gaz, "2024-01-01 00:00:00")
    assert rows(once, "city_id") == [
        (1, "Alpha", 1, 1.0, 2.0, True, T(2020, 1, 1)),
        (2, "  beta", 1, 5.0, 6.0, True, T(2024, 1, 1)),
        (3, "Gamma", 1, 0.0, 0.0, False, T(2020, 1, 1))]
    assert rows(enrich.geocode_misses(cities, countries, gaz)) == [(3, "Gamma", "Land ")]
    twice = enrich.enrich_coordinates(once, countries, gaz, "2024-02-01 00:00:00")
    assert rows(twice, "city_id") == rows(once, "city_id")


def test_cascade_leaves_no_orphans(spark):
    from rentwise.sources.tables import TABLES
    empty = {n: spark.createDataFrame([], TABLES[n].schema) for n in TABLES}
    tables = dict(empty)
    tables["staff"] = spark.createDataFrame([(1, "a", "b", 1, None, 1, True, "u", None, None, T(2020, 1, 1)),
                                             (2, "c", "d", 1, None, 1, True, "v", None, None, T(2020, 1, 1))],
                                            TABLES["staff"].schema)
    tables["stores"] = spark.createDataFrame([(1, 1, 1, T(2020, 1, 1)), (2, 2, 1, T(2020, 1, 1))],
                                             TABLES["stores"].schema)
    tables["inventory"] = spark.createDataFrame([(10, 1, 1, T(2020, 1, 1)), (20, 1, 2, T(2020, 1, 1))],
                                                TABLES["inventory"].schema)
    tables["rentals"] = spark.createDataFrame([
        (100, T(2020, 1, 1), 10, 7, None, 2, T(2020, 1, 1)),
        (100, T(2020, 1, 1), 10, 7, T(2020, 1, 2), 2, T(2020, 1, 3)),
        (200, T(2020, 1, 1), 20, 7, None, 1, T(2020, 1, 1)),
        (300, T(2020, 1, 1), 20, 7, None, 2, T(2020, 1, 1)),
    ], TABLES["rentals"].schema)
    tables["payments"] = spark.createDataFrame([
        (1000, 7, 2, 100, Decimal("1.00"), T(2020, 1, 1)),
        (2000, 7, 2, 300, Decimal("1.00"), T(2020, 1, 1)),
        (3000, 7, 1, 300, Decimal("1.00"), T(2020, 1, 1)),
    ], TABLES["payments"].schema)
    ids = spark.createDataFrame([(1,)], "staff_id long")
    removed = quality.cascade_delete(tables, "staff", ids)
    got = sorted(tuple(r) for r in quality.removed_rows(removed).collect())
    assert got == [("inventory", 10), ("payments", 1000), ("payments", 3000), ("rentals", 100),
                   ("rentals", 200), ("staff", 1), ("stores", 1)]
    remaining = quality.remaining_tables(tables, removed)
    assert quality.check_foreign_key({n: remaining[n] for n in TABLES}).where(
        F.col("table").isin("stores", "inventory", "rentals", "payments")
        & ~F.col("column").isin("customer_id", "film_id", "address_id")).count() == 0


def test_dependency_order_and_cycle():
    assert quality.dependency_order(list(quality.TABLES))[:3] == ["countries", "cities", "addresses"]
    with pytest.raises(quality.DependencyError):
        quality.dependency_order(["a", "b"], (quality.ForeignKey("a", "x", "b", "y"),
                                              quality.ForeignKey("b", "y", "a", "x")))
    with pytest.raises(quality.DependencyError):
        quality.dependency_order(["a"], (quality.ForeignKey("a", "x", "zz", "y"),))


def test_payload_kinds_flatten_and_total(spark):
    body = ('{"storeId": 3, "source": "s", "ok": false, "none": null, "obj": {"a": 1}, "f": 2.5, '
            '"monthlyBreakdown": [{"month": "2024-01", "registered": 2}, {"month": "2024-02", "registered": 5}]}')
    df = spark.createDataFrame([(3, bytearray(body.encode("utf-8")))], "payload_id long, body binary")
    kinds = dict((r["key"], r["kind"]) for r in payloads.top_level_fields(df).collect())
    assert kinds == {"storeId": "number", "source": "string", "ok": "boolean", "none": "null",
                     "obj": "object", "f": "number", "monthlyBreakdown": "array"}
    assert rows(payloads.flatten_breakdown(df), "position") == [(3, 0, "2024-01", 2), (3, 1, "2024-02", 5)]
    assert rows(payloads.breakdown_total(df)) == [(3, 7)]


def test_staged_changes_conform_layout(spark):
    raw = spark.createDataFrame([(1.5, 2, 3.5)], "latitude double, city_id int, longitude double")
    staged = enrich.staged_changes(raw, "coordinate_changes")
    assert staged.columns == ["city_id", "longitude", "latitude"]
    assert spark.sql("SELECT city_id FROM coordinate_changes").first()[0] == 2


def test_favourites_of_busy_customers_are_counted_alike(spark, monkeypatch):
    # Made-up rentals: customer 1 is busy; film 3 has no cast, one rental has no known film.
    facts = spark.createDataFrame(
        [(1, i % 4 or None, f"store {i % 3}", f"category {i % 2}", f"title {i % 4}", 2000 + i % 3, T(2026, 1, 1 + i % 20)) for i in range(40)]
        + [(2, 2, "store 0", None, "title 2", 2001, T(2026, 2, 1)), (2, 3, "store 1", "category 1", "title 3", None, T(2026, 2, 2))],
        "customer_id long, film_id long, store string, category string, title string, release_year int, rental_date timestamp_ntz")
    cast = spark.createDataFrame([(1, "Ann", "A"), (2, "Ann", "A"), (2, "Bo", "B")], "film_id long, first_name string, last_name string")
    together = ranking.favourite_labels(facts, cast)
    assert rows(ranking.favourite_labels(facts, cast, busy_rows=10), "customer_id") == rows(together, "customer_id")
    copies = facts.where("film_id is not null").select(*ranking.COPY_VALUES).union(facts.select(*ranking.COPY_VALUES))
    looked_up = ranking.favourite_labels(facts, cast, copies=copies)
    assert rows(looked_up, "customer_id") == rows(together, "customer_id")
    with monkeypatch.context() as patch:  # a cast too large for every task
        patch.setattr(dimensions, "input_bytes", lambda df: 10**9)
        patch.setattr(ranking, "EXPANDED_PART_BYTES", 10**8)
        large_cast = ranking.favourite_labels(facts, cast, busy_rows=10, copies=copies)
        plan = large_cast._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"hashpartitioning\(customer_id#\d+L, kind#\d+, value#", plan)) == 1  # only busy customers' values move
        assert rows(large_cast, "customer_id") == rows(together, "customer_id")
    singly = ranking.favourite_store(facts)
    for one in (ranking.favourite_categories(facts), ranking.favourite_title(facts), ranking.favourite_actor(facts, cast), ranking.favourite_year(facts)):
        singly = singly.drop("rental_count").join(one.drop("rental_count"), "customer_id")
    assert rows(singly.select(*together.columns), "customer_id") == rows(together, "customer_id")


def test_favourites_are_expanded_in_more_tasks_for_larger_inputs(spark, scratch_dir, monkeypatch):
    # Made-up rentals of 500 customers.
    spark.range(5000).selectExpr(
        "id % 500 AS customer_id", "id % 7 AS film_id", "concat('store ', id % 3) AS store", "'Drama' AS category", "concat('title ', id % 7) AS title",
        "2000 AS release_year", "timestamp_ntz'2026-01-01 00:00:00' AS rental_date").write.parquet(f"{scratch_dir}/facts")
    facts = spark.read.parquet(f"{scratch_dir}/facts")
    cast = spark.createDataFrame([(1, "Ann", "A")], "film_id long, first_name string, last_name string")
    monkeypatch.setattr(ranking, "EXPANDED_PART_BYTES", dimensions.input_bytes(facts) // 20)
    for copies in (None, facts.select(*ranking.COPY_VALUES).distinct()):
        labels = ranking.favourite_labels(facts, cast, copies=copies)
        plan = labels._jdf.queryExecution().executedPlan().toString()
        parts = [int(n) for n in re.findall(r"hashpartitioning\(customer_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)]
        assert parts and min(parts) >= 20
        assert labels.count() == 500


def test_shared_facts_of_a_customer_lie_together(spark, scratch_dir):
    # Made-up rentals of 40 customers; every customer's are spread over all input partitions.
    current = spark.range(0, 4000, 1, 8).selectExpr(
        "id AS rental_id", "timestamp_ntz'2026-01-01 00:00:00' AS rental_date", "1L AS inventory_id", "id % 40 AS customer_id",
        "cast(null AS timestamp_ntz) AS return_date")
    payments = spark.createDataFrame([(1, 1, Decimal("2.50"))], "payment_id long, rental_id long, amount decimal(5,2)")
    tables = {
        "inventory": spark.createDataFrame([(1, 1, 1)], "inventory_id long, film_id long, store_id long"),
        "films": spark.sql("SELECT 1L film_id, 'A' title, 2000 release_year, 90 length, 'Drama' category, 3 rental_duration, 0.99BD rental_rate"),
        "stores": spark.sql("SELECT 1L store_id"), "labels": spark.sql("SELECT 1L store_id, 'Main St' label")}
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}")
    stored = {name: spark.read.parquet(f"{scratch_dir}/{name}") for name in tables}
    facts = rentals.rental_facts(current, payments, stored["inventory"], stored["films"], None, stored["labels"], stored["stores"],
                                 "2026-02-01 00:00:00", by_customer=True)
    tasks = facts.withColumn("part", F.spark_partition_id()).groupBy("customer_id").agg(
        F.count_distinct("part").alias("tasks"), F.count("*").alias("n"))
    assert {(r["tasks"], r["n"]) for r in tasks.collect()} == {(1, 100)}


def test_unique_keys_are_grouped_in_parts_of_bounded_size(spark, scratch_dir):
    spark.range(50_000).selectExpr("id % 49999 AS film_id").write.parquet(f"{scratch_dir}/films")
    films = spark.read.parquet(f"{scratch_dir}/films")
    size = dimensions.input_bytes(films)
    assert dimensions.in_bounded_parts(films, "film_id").rdd.getNumPartitions() == 1
    parts = dimensions.in_bounded_parts(films, "film_id", part_bytes=size // 10)
    assert parts.rdd.getNumPartitions() >= 10 and parts.count() == 50_000
    assert rows(quality.duplicate_keys("films", films)) == [("films", "primary", 0, None, 2)]
