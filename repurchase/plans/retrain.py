"""Weekly retraining over the schedule of cutoffs.

Each week the old target week joins the history and the new week gives the
labels. The stacked training tables of all scheduled cutoffs come from one
pass over the log (see ``operators.backtest``) and are written to the shared
folder partitioned by cutoff, so every weekly fit reads only its own rows.

``weekly_retrain`` refits the forest from scratch for every cutoff; the fits
are independent, so several run at once as concurrent Spark jobs.
``warm_start_mlp`` instead tunes a multilayer perceptron on from the previous
week's weights, the cheaper path suggested for ten times more customers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import config
from repurchase.operators.backtest import (
    customer_day_series,
    schedule_rows,
    scoring_with_outcome_from_series,
    training_tables_for_cutoffs,
    training_tables_from_series,
)
from repurchase.plans.models import LABEL, SingleClassError, balanced, class_counts, fit, predict, with_split
from repurchase.session import materialized, run_dir
from repurchase.sources.tables import read_table
from repurchase.sources.transactions import read_log

RESULT_SCHEMA = "cutoff date, n_customers bigint, n_positive bigint, n_train bigint, accuracy double"


def _by_cutoff(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` partitioned by cutoff below the shared folder and read it back,
    so that each weekly fit reads only its own cutoff's partition."""
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/table"
    df.write.mode("overwrite").partitionBy("cutoff").parquet(path)
    return spark.read.parquet(path)


def _fitted_predictions(train: DataFrame, rows: DataFrame, features, model_kwargs) -> DataFrame:
    """``rows`` with ``predicted`` from a forest fitted on ``train``.

    Where all of ``train`` has one class, that class is the prediction; without any rows it is 0.
    """
    try:
        return predict(fit("random_forest", train, features, **model_kwargs), rows)
    except SingleClassError:
        only = next(iter(class_counts(train)), 0)
        return rows.withColumn("predicted", F.lit(int(only)))


def stacked_tables(tx: DataFrame, schedule: DataFrame) -> DataFrame:
    """Training tables of every cutoff with their split, materialised once by cutoff."""
    return _by_cutoff(with_split(training_tables_for_cutoffs(tx, schedule)), "stacked_training_tables")


def _retrain_one(stacked: DataFrame, cutoff, features, model_kwargs):
    rows = stacked.where(F.col("cutoff") == F.lit(cutoff))
    sizes = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(LABEL) == 1, 1)).alias("pos"),
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
    ).collect()[0]
    accuracy = None
    if 0 < sizes["pos"] < sizes["n"]:
        parts = [rows.where(F.col("split") == part) for part in ("train", "validation")]
        scored = _fitted_predictions(*parts, features, model_kwargs)
        accuracy = scored.agg(F.avg((F.col("predicted") == F.col(LABEL)).cast("double"))).collect()[0][0]
    return (cutoff, sizes["n"], sizes["pos"], sizes["n_train"], accuracy)


def weekly_retrain(
    tx: DataFrame,
    schedule: DataFrame,
    result_path: str,
    features=config.COMPAT_FEATURES,
    parallel_fits: int = 4,
    **model_kwargs,
) -> DataFrame:
    """Refit the forest for every scheduled cutoff and record size, positives and accuracy.

    Results are written partitioned by cutoff with dynamic overwrite, so a
    rerun of some weeks replaces exactly their rows.
    """
    spark = tx.sparkSession
    stacked = stacked_tables(tx, schedule)
    cutoffs = sorted({r["cutoff"] for r in schedule_rows(schedule)})
    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        results = list(pool.map(lambda c: _retrain_one(stacked, c, features, model_kwargs), cutoffs))
    out = spark.createDataFrame(results, RESULT_SCHEMA)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("cutoff").parquet(result_path)
    return spark.read.parquet(result_path).select("cutoff", "n_customers", "n_positive", "n_train", "accuracy")


BACKTEST_SCHEMA = (
    "cutoff date, scoring_date date, n_scored bigint, n_predicted bigint, n_bought bigint, "
    "n_hit bigint, precision double, recall double"
)


def _backtest_one(stacked: DataFrame, scoring: DataFrame, cutoff, scoring_date, features, model_kwargs):
    rows = stacked.where((F.col("cutoff") == F.lit(cutoff)) & (F.col("split") == "train"))
    week = scoring.where(F.col("cutoff") == F.lit(cutoff))
    scored = _fitted_predictions(rows, week, features, model_kwargs)
    s = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("predicted") == 1, 1)).alias("pred"),
        F.count(F.when(F.col("bought_next_week") == 1, 1)).alias("bought"),
        F.count(F.when((F.col("predicted") == 1) & (F.col("bought_next_week") == 1), 1)).alias("hit"),
    ).collect()[0]
    precision = s["hit"] / s["pred"] if s["pred"] else None
    recall = s["hit"] / s["bought"] if s["bought"] else None
    return (cutoff, scoring_date, s["n"], s["pred"], s["bought"], s["hit"], precision, recall)


def prediction_backtest(
    tx: DataFrame,
    schedule: DataFrame,
    features=config.COMPAT_FEATURES,
    parallel_fits: int = 4,
    **model_kwargs,
) -> DataFrame:
    """Realised quality of the weekly predictions.

    For every scheduled week the forest is fitted on that cutoff's training
    part, every customer seen before the scoring date is scored, and the
    predictions are compared with who actually bought in the following
    ``horizon_days``: counts, precision and recall per week. As in a run on the
    scoring date, no training label depends on purchases from that date on.
    """
    spark = tx.sparkSession
    series = materialized(customer_day_series(tx))
    stacked = _by_cutoff(with_split(training_tables_from_series(series, schedule, known_only=True)), "backtest_training_tables")
    scoring = _by_cutoff(scoring_with_outcome_from_series(series, schedule), "stacked_scoring_features")
    weeks = sorted({(r["cutoff"], r["scoring_date"]) for r in schedule_rows(schedule)})
    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        results = list(pool.map(lambda week: _backtest_one(stacked, scoring, *week, features, model_kwargs), weeks))
    return spark.createDataFrame(results, BACKTEST_SCHEMA)


def warm_start_mlp(
    tx: DataFrame,
    schedule: DataFrame,
    features=config.COMPAT_FEATURES,
    hidden: int = 8,
    max_iter_cold: int = 100,
    max_iter_warm: int = 20,
    seed: int = config.SEED,
) -> DataFrame:
    """Tune a perceptron week after week from the previous week's weights.

    The first week is fitted from scratch with ``max_iter_cold`` iterations;
    each later week starts from the weights of the week before and gets only
    ``max_iter_warm``, which is what makes tuning on cheaper than refitting.
    The scaler is fitted once, on the first week, so the weights keep their
    meaning from week to week. Returns, per cutoff, the train and validation
    sizes, the validation accuracy, whether the fit started from earlier
    weights and the optimiser iterations it used.
    """
    spark = tx.sparkSession
    stacked = stacked_tables(tx, schedule)
    cutoffs = sorted({r["cutoff"] for r in schedule_rows(schedule)})
    assembler = VectorAssembler(inputCols=list(features), outputCol="raw_features")
    scaler_model = None
    weights = None
    results = []
    for cutoff in cutoffs:
        rows = stacked.where(F.col("cutoff") == F.lit(cutoff)).withColumn(LABEL, F.col(LABEL).cast("double"))
        train = balanced(rows.where(F.col("split") == "train")).persist()
        validation = rows.where(F.col("split") == "validation")
        counts = class_counts(train)
        n_train = sum(counts.values())
        n_validation = validation.count()
        if len(counts) < 2:
            train.unpersist()
            results.append((cutoff, n_train, n_validation, None, weights is not None, 0))
            continue
        if scaler_model is None:
            scaler_model = Pipeline(
                stages=[assembler, StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)]
            ).fit(train)
        warm = weights is not None
        mlp = MultilayerPerceptronClassifier(
            labelCol=LABEL,
            layers=[len(features), hidden, 2],
            maxIter=max_iter_warm if warm else max_iter_cold,
            seed=seed,
        )
        if warm:
            mlp.setInitialWeights(weights)
        model = mlp.fit(scaler_model.transform(train))
        train.unpersist()
        weights = model.weights
        scored = model.transform(scaler_model.transform(validation))
        acc = scored.agg(F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))).collect()[0][0]
        results.append((cutoff, n_train, n_validation, acc, warm, int(model.summary().totalIterations)))
    return spark.createDataFrame(
        results,
        "cutoff date, n_train bigint, n_validation bigint, accuracy double, warm_started boolean, iterations int",
    )


def run_weekly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'weekly_retrain')}/results"
    return weekly_retrain(read_log(spark, data_dir), read_table(spark, data_dir, "retrain_weeks"), path)


def run_prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_backtest(read_log(spark, data_dir), read_table(spark, data_dir, "retrain_weeks"))


def run_warm_start_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    return warm_start_mlp(read_log(spark, data_dir), read_table(spark, data_dir, "retrain_weeks"))
