"""Rental facts and customer views against independent DuckDB statements."""

from __future__ import annotations

import os

import pytest

from rentwise.plans import reports, reports_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    ("current_rentals", reports_sql.CURRENT_RENTALS_SQL),
    ("rental_amounts", reports_sql.RENTAL_AMOUNTS_SQL),
    ("rental_durations", reports_sql.RENTAL_DURATIONS_SQL),
    ("store_labels", reports_sql.STORE_LABELS_SQL),
    ("rental_facts", reports_sql.RENTAL_FACTS_SQL),
    ("customer_profile", reports_sql.CUSTOMER_PROFILE_SQL),
    ("customer_dimensions", reports_sql.CUSTOMER_DIMENSIONS_SQL),
    ("recency_rank", reports_sql.RECENCY_RANK_SQL),
    ("last_rentals", reports_sql.LAST_RENTALS_SQL),
    ("category_frequency", reports_sql.CATEGORY_FREQUENCY_SQL),
    ("favourite_store", reports_sql.FAVOURITE_STORE_SQL),
    ("favourite_categories", reports_sql.FAVOURITE_CATEGORIES_SQL),
    ("favourite_title", reports_sql.FAVOURITE_TITLE_SQL),
    ("favourite_year", reports_sql.FAVOURITE_YEAR_SQL),
    ("favourite_actor", reports_sql.FAVOURITE_ACTOR_SQL),
    ("rental_id_list", reports_sql.RENTAL_ID_LIST_SQL),
    ("overdue_open_rentals", reports_sql.OVERDUE_OPEN_RENTALS_SQL),
    ("customer_metrics", reports_sql.CUSTOMER_METRICS_SQL),
    ("customer_metrics_history", reports_sql.CUSTOMER_METRICS_HISTORY_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_view_matches_reference_sql(spark, folder, name, sql):
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} data")
    df = getattr(reports, name)(spark, root)
    assert_same(df, duck(root), sql)
