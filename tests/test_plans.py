"""Physical plans of the core feature tables stay at one shuffle, with partial
aggregation before it, no join, no Python evaluation and pushed-down filters."""

import os
import re

import pytest

from repurchase.operators import features, profiles, weekly
from repurchase.sources.transactions import read_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def log(spark, data_root):
    # Plans are read without cached relations that other tests may have left.
    spark.catalog.clearCache()
    return read_log(spark, os.path.join(data_root, "sf0.01"))


@pytest.mark.parametrize(
    "build",
    [
        features.training_table,
        features.scoring_features,
        features.documented_training_table,
        features.documented_scoring_features,
        features.label_comparison,
        profiles.customer_profiles,
        profiles.latest_transaction_per_customer,
        weekly.weekly_sales,
    ],
    ids=lambda f: f.__name__,
)
def test_one_shuffle_with_partial_aggregation(log, build):
    plan = _plan(build(log))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "Join" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert re.search(r"Aggregate\(keys?=\[[^\]]*\], functions=\[partial_", plan), plan


def test_scoring_filter_reaches_the_scan(log):
    plan = _plan(features.scoring_features(log))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("LessThan(date_key" in p for p in pushed), pushed


def test_scan_reads_only_needed_columns(log):
    plan = _plan(features.training_table(log))
    schema = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schema == ["struct<contact_key:string,date_key:timestamp_ntz>"], schema
