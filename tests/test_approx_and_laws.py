"""Approximate summaries against exact ones, and the laws of the model reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from repurchase.operators import gap_series, weekly
from repurchase.operators.features import training_table
from repurchase.plans import models, retrain
from repurchase.sources.transactions import read_log


@pytest.fixture(scope="module")
def log(spark, data_root):
    cached = read_log(spark, os.path.join(data_root, "sf0.01")).cache()
    yield cached
    cached.unpersist()


def test_approx_weekly_active_customers_within_five_percent(log):
    exact = {r["week_start"]: (r["n_customers"], r["n_transactions"]) for r in weekly.weekly_active_customers(log).collect()}
    approx = {r["week_start"]: (r["n_customers_est"], r["n_transactions"]) for r in weekly.approx_weekly_active_customers(log).collect()}
    assert approx.keys() == exact.keys()
    for week, (n, rows) in exact.items():
        est, approx_rows = approx[week]
        assert approx_rows == rows
        assert abs(est - n) <= 0.05 * n


def _rank_ok(values, answer, q):
    n = len(values)
    at_most = sum(1 for v in values if v <= answer)
    below = sum(1 for v in values if v < answer)
    return answer in values and at_most >= (q - 0.01) * n and below <= (q + 0.01) * n + 1


def test_approx_gap_quantiles_are_close_in_rank(log):
    gaps = {r["contact_key"]: list(r["gaps"]) for r in gap_series.customer_gaps(log).collect() if r["gaps"]}
    got = gap_series.approx_gap_quantiles(log).collect()
    assert len(got) == len(gaps)
    for r in got:
        values = gaps[r["contact_key"]]
        assert r["n_gaps"] == len(values)
        assert _rank_ok(values, r["p50_gap"], 0.5) and _rank_ok(values, r["p90_gap"], 0.9)


def test_approx_revenue_percentiles_are_close_in_rank(log):
    dated = log.where(F.col("date_key").isNotNull() & F.col("total_revenue").isNotNull())
    per_week = {}
    for r in dated.select(F.trunc(F.to_date("date_key"), "week").alias("w"), "total_revenue").collect():
        per_week.setdefault(r["w"], []).append(r["total_revenue"])
    got = weekly.approx_revenue_percentiles(log).collect()
    assert {r["week_start"] for r in got} == set(per_week)
    for r in got:
        values = per_week[r["week_start"]]
        assert r["n_rows"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q), (r["week_start"], col)


def test_confusion_counts_agree_with_holdout_accuracy(log):
    table = training_table(log).cache()
    acc = models.holdout_accuracy(table, max_depth=5).collect()[0]
    cells = {(r["actual"], r["predicted"]): r["n"] for r in models.holdout_confusion(table, max_depth=5).collect()}
    assert set(cells) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    assert sum(cells.values()) == acc["n_validation"]
    assert acc["n_train"] + acc["n_validation"] == table.count()
    assert (cells[(0, 0)] + cells[(1, 1)]) / acc["n_validation"] == pytest.approx(acc["accuracy"])
    positives = models.with_split(table).where("split = 'validation' AND purchase_next_week = 1").count()
    assert cells[(1, 0)] + cells[(1, 1)] == positives
    table.unpersist()


def test_weekly_retrain_and_warm_start_on_a_short_schedule(spark, log, tmp_path):
    schedule = spark.createDataFrame(
        [(dt.date(2021, 12, 20), 7, dt.date(2021, 12, 27)), (dt.date(2021, 12, 27), 7, dt.date(2022, 1, 3))],
        "cutoff date, horizon_days int, scoring_date date",
    )
    result = retrain.weekly_retrain(log, schedule, str(tmp_path / "r"), max_depth=5).collect()
    assert [r["cutoff"] for r in sorted(result, key=lambda r: r["cutoff"])] == [dt.date(2021, 12, 20), dt.date(2021, 12, 27)]
    last = [r for r in result if r["cutoff"] == dt.date(2021, 12, 27)][0]
    table = training_table(log)
    assert last["n_customers"] == table.count()
    assert last["n_positive"] == table.where("purchase_next_week = 1").count()
    assert 0.0 <= last["accuracy"] <= 1.0
    # A rerun of one week replaces only its row.
    again = retrain.weekly_retrain(log, schedule.limit(1), str(tmp_path / "r"), max_depth=5)
    assert again.count() == 2
    mlp = retrain.warm_start_mlp(log, schedule, max_iter_cold=30, max_iter_warm=5).orderBy("cutoff").collect()
    assert [r["warm_started"] for r in mlp] == [False, True]
    assert mlp[1]["iterations"] <= 5
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in mlp)


def test_feature_drift_matches_exact_statistics(spark, data_root):
    import statistics

    from repurchase.operators import backtest
    from repurchase.sources.tables import read_table

    data_dir = os.path.join(data_root, "sf0.001")
    log = read_log(spark, data_dir)
    schedule = read_table(spark, data_dir, "retrain_weeks")
    snap = backtest.scoring_features_for_dates(log, schedule).collect()
    drift = {(r["scoring_date"], r["feature"]): r for r in backtest.feature_drift(log, schedule).collect()}
    dates = {r["scoring_date"] for r in snap}
    assert len(drift) == 5 * len(dates)
    for d in dates:
        values = sorted(float(r["day_difference"]) for r in snap if r["scoring_date"] == d)
        r = drift[(d, "day_difference")]
        assert r["n_customers"] == len(values)
        assert r["mean"] == pytest.approx(statistics.fmean(values))
        if len(values) > 1:
            assert r["std"] == pytest.approx(statistics.stdev(values))
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p90"], 0.9)


def test_prediction_backtest_counts_are_consistent(spark, log):
    from repurchase.operators import backtest

    schedule = spark.createDataFrame(
        [(dt.date(2021, 12, 13), 7, dt.date(2021, 12, 20)), (dt.date(2021, 12, 20), 7, dt.date(2021, 12, 27))],
        "cutoff date, horizon_days int, scoring_date date",
    )
    rows = retrain.prediction_backtest(log, schedule, max_depth=5).collect()
    outcomes = backtest.scoring_features_with_outcome(log, schedule)
    assert len(rows) == 2
    for r in rows:
        week = outcomes.where(F.col("scoring_date") == F.lit(r["scoring_date"]))
        assert r["n_scored"] == week.count()
        assert r["n_bought"] == week.where("bought_next_week = 1").count()
        assert r["n_hit"] <= min(r["n_predicted"], r["n_bought"])
        if r["n_predicted"]:
            assert r["precision"] == pytest.approx(r["n_hit"] / r["n_predicted"])
