"""Physical-plan checks: the views stay in the JVM, never pair rows, read only
the columns they need and cut per-customer top-k before shuffling."""

from __future__ import annotations

import re

import pytest

from rentwise.plans import checks, enrichment, golden, reports
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


VIEWS = [reports.customer_profile, reports.last_rentals, reports.customer_metrics, reports.rental_facts,
         reports.recency_rank, golden.golden_record_build, checks.check_foreign_key, checks.check_unique,
         enrichment.coordinate_enrichment]


@pytest.mark.parametrize("fn", VIEWS, ids=[f.__name__ for f in VIEWS])
def test_no_pairs_and_no_python(spark, fn):
    plan = plan_of(fn(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_top_ten_is_cut_before_the_shuffle(spark):
    plan = plan_of(reports.last_rentals(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("fn", [reports.last_rentals, reports.category_frequency, reports.favourite_store, reports.favourite_actor],
                         ids=lambda f: f.__name__)
def test_rentals_are_cut_or_counted_before_they_meet_their_customer(spark, fn):
    """With renters too many to broadcast, no shuffle by customer alone moves all rentals of a customer into one task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(fn(spark, data_dir("sf0.001"))).split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    by_customer = [i for i, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\(customer_id#\d+L?, \d+\)", line)]
    assert by_customer
    for i in by_customer:
        below = [line for j, line in enumerate(plan[i + 1:], i + 1) if all(depth(x) > depth(plan[i]) for x in plan[i + 1:j + 1])]
        if any("rentals.parquet" in line for line in below):
            assert any("WindowGroupLimit" in line or re.search(r"HashAggregate\(keys=\[customer_id", line) for line in below)


def test_current_rentals_uses_hash_aggregation(spark):
    plan = plan_of(reports.current_rentals(spark, data_dir("sf0.001")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_profile_prunes_renter_columns(spark):
    plan = plan_of(reports.customer_profile(spark, data_dir("sf0.001")))
    renter_scan = [line for line in plan.split("\n") if "renters.parquet" in line][0]
    assert "create_date" not in renter_scan and "activebool" not in renter_scan
    assert "PushedFilters: [IsNotNull(active), EqualTo(active,1)]" in renter_scan


def test_facts_join_fixed_lookups_by_broadcast(spark):
    plan = plan_of(reports.rental_facts(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
