"""Intermediate data goes when the job that made it ends; results stay."""

from __future__ import annotations

import os

import pytest

from rentwise.plans import onboarding
from rentwise.sources.storage import intermediate_data, materialize, shared_root
from rentwise.sources.tables import Catalog
from tests.conftest import data_dir


def _folders(spark):
    root = shared_root(spark).removeprefix("file:")
    return {name for name in os.listdir(root) if name.startswith("rentwise-")}


def test_only_the_jobs_own_intermediate_data_is_deleted(spark):
    earlier = materialize(spark.range(3), "earlier")
    before = _folders(spark)
    with intermediate_data():
        materialize(spark.range(4), "outer")
        with intermediate_data():
            materialize(spark.range(5), "inner")
            kept = materialize(spark.range(6), "kept", lasting=True)
            assert len(_folders(spark) - before) == 3
        assert len(_folders(spark) - before) == 2
    assert kept.count() == 6 and earlier.count() == 3
    assert len(_folders(spark) - before) == 1


def test_intermediate_data_of_a_failed_job_is_deleted(spark):
    before = _folders(spark)
    with pytest.raises(ZeroDivisionError), intermediate_data():
        materialize(spark.range(4), "unfinished")
        1 / 0
    assert _folders(spark) == before


def test_migration_leaves_only_its_target(spark, scratch_dir):
    source, before = Catalog(spark, data_dir("sf0.001")), _folders(spark)
    tables = [("countries", []), ("cities", ["countries"])]
    report = onboarding.migrate_configured(source, f"{scratch_dir}/target", tables)
    assert report.count() == 2 and _folders(spark) == before
    changes = onboarding.update_migrated(source, f"{scratch_dir}/target", tables)
    assert changes.count() == 0 and all("-changed-" in name for name in _folders(spark) - before)
