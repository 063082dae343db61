"""Model plans: splits and folds, the logistic optimum, and learning a planted signal."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from repurchase import config
from repurchase.operators.features import documented_training_table, training_table
from repurchase.plans import models, predict
from repurchase.sources.sinks import read_predictions
from repurchase.sources.transactions import type_log

CUTOFF = config.CUTOFF


def planted_log(spark, n=2000):
    """Even ids buy every 2-6 days and again at the cutoff; odd ids every 20-40 days and never again."""
    ids = spark.range(n)
    period = F.when(F.col("id") % 2 == 0, 2 + F.col("id") % 5).otherwise(20 + F.col("id") % 21)
    steps = ids.select("id", period.alias("p"), F.explode(F.sequence(F.lit(1), F.lit(6))).alias("k"))
    back = steps.select("id", F.date_sub(F.lit(CUTOFF), (F.col("p") * F.col("k")).cast("int")).alias("d"))
    again = ids.where(F.col("id") % 2 == 0).select("id", F.lit(CUTOFF).alias("d"))
    days = back.unionByName(again)
    raw = days.select(
        F.format_string("%08x-0000-4000-8000-000000000000", F.col("id")).alias("contact_key"),
        F.lit("t").alias("transaction"),
        F.col("d").cast("timestamp_ntz").alias("date_key"),
        F.lit("N").alias("is_online"),
        F.lit(1).cast("bigint").alias("core_quantity"),
        F.lit(0).cast("bigint").alias("other_quantity"),
        F.lit(1).cast("decimal(18,2)").alias("core_revenue"),
        F.lit(0).cast("decimal(18,2)").alias("other_revenue"),
        F.lit(dt.datetime(2022, 1, 10)).cast("timestamp_ntz").alias("received_at"),
    )
    return type_log(raw)


@pytest.fixture(scope="module")
def planted(spark):
    cached = training_table(planted_log(spark)).cache()
    yield cached
    cached.unpersist()


def test_split_and_folds_are_disjoint_and_complete(planted):
    split = models.train_validation_split(planted)
    share = split.where(F.col("split") == "validation").count() / split.count()
    assert 0.15 < share < 0.25
    folds = models.kfold_assign(planted)
    train = split.where(F.col("split") == "train").select("contact_key")
    assert folds.count() == train.count() == folds.join(train, "contact_key").count()
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 3 and min(sizes) > 0.25 * sum(sizes)


def test_assignment_ignores_row_order(planted):
    a = models.train_validation_split(planted)
    b = models.train_validation_split(planted.repartition(7).orderBy(F.rand(1)))
    assert a.exceptAll(b).count() == 0


def newton_logistic(x, y, iters=100):
    """Brute-force optimum of 0.5 * |w|^2 + summed log loss, intercept unpenalised."""
    n, k = x.shape
    xb = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(k + 1)
    penalty = np.eye(k + 1)
    penalty[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(xb @ w)))
        grad = xb.T @ (p - y) + penalty @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_logistic_regression_reaches_the_optimum(spark, sf01):
    from repurchase.sources.transactions import read_log

    table = training_table(read_log(spark, sf01)).toPandas()
    x = table[list(config.COMPAT_FEATURES)].to_numpy(dtype=float)
    y = table["purchase_next_week"].to_numpy(dtype=float)
    want = newton_logistic(x, y)
    got = {r["term"]: r["coefficient"] for r in models.logistic_coefficients(spark.createDataFrame(table)).collect()}
    terms = ["intercept", *config.COMPAT_FEATURES]
    for term, value in zip(terms, want):
        assert got[term] == pytest.approx(value, rel=1e-3, abs=1e-6), term


@pytest.mark.parametrize("name", models.MODEL_ORDER)
def test_every_model_learns_the_planted_signal(planted, name):
    split = models.with_split(planted)
    model = models.fit(name, split.where("split = 'train'"), config.COMPAT_FEATURES)
    assert models.accuracy(model, split.where("split = 'validation'")) >= 0.95


def test_cross_validation_picks_exactly_one_best(planted):
    cv = models.cross_validate(planted, models=("naive_bayes", "random_forest"), max_depth=5).collect()
    assert len(cv) == 6
    assert len({r["model"] for r in cv if r["best"]}) == 1
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in cv)


def test_single_class_fails(spark, planted):
    with pytest.raises(models.SingleClassError):
        models.fit("random_forest", planted.where("purchase_next_week = 0"), config.COMPAT_FEATURES)


def test_predict_next_week_writes_one_prediction_per_customer(spark, tmp_path):
    tx = planted_log(spark, 400)
    run = predict.predict_next_week(tx, str(tmp_path), "compat", max_depth=5)
    got = read_predictions(spark, run.predictions_path)
    assert got.count() == tx.select("contact_key").distinct().count()
    assert {r[0] for r in got.select("prediction").distinct().collect()} <= {0, 1}
    assert run.validation_accuracy >= 0.95
    text = open(next(p for p in (tmp_path / "predictions").iterdir() if p.suffix == ".csv")).readline()
    assert text.strip() == "contact_key;prediction"


def test_documented_variant_runs(spark, tmp_path):
    tx = planted_log(spark, 400)
    assert documented_training_table(tx).count() == 400
    run = predict.predict_next_week(tx, str(tmp_path), "documented", max_depth=5)
    assert run.validation_accuracy >= 0.95


def test_reruns_with_the_same_seed_agree(planted):
    split = models.with_split(planted)
    train = split.where("split = 'train'")
    shuffled = train.repartition(5).orderBy(F.rand(11))
    a = models.predict(models.fit("random_forest", train, config.COMPAT_FEATURES, max_depth=5), planted)
    b = models.predict(models.fit("random_forest", shuffled, config.COMPAT_FEATURES, max_depth=5), planted)
    left = a.select("contact_key", F.col("predicted").alias("a"), F.col("probability").alias("pa"))
    right = b.select("contact_key", F.col("predicted").alias("b"), F.col("probability").alias("pb"))
    joined = left.join(right, "contact_key")
    assert joined.count() == planted.count()
    assert joined.where("a <> b").count() == 0
    assert all(r["pa"] == r["pb"] for r in joined.select("pa", "pb").collect())


def test_forest_keeps_the_node_that_each_row_has_reached(spark):
    assert models.estimator("random_forest").getCacheNodeIds()


def test_rows_of_each_partition_lie_by_features(spark):
    rows = spark.range(400).selectExpr("cast(id as string) contact_key", "cast(id * 7919 % 13 as int) gap")
    parts = models.balanced(rows, 4, order=["gap"]).rdd.glom().collect()
    assert len(parts) == 4 and sum(map(len, parts)) == 400
    for part in parts:
        assert [(r["gap"], r["contact_key"]) for r in part] == sorted((r["gap"], r["contact_key"]) for r in part)


def test_folds_fitted_at_once_score_as_one_by_one(planted):
    one, several = (models.cross_validate(planted, models=("naive_bayes", "random_forest"), max_depth=3, parallel_fits=n).collect() for n in (1, 4))
    assert one == several and len(one) == 6
