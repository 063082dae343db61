"""Next-week prediction, end to end, and training of the shipped forest.

Load the log, build the training table at the cutoff, hold out about a fifth
of the customers by key hash, fit the forest on the rest, report its accuracy
on the held-out part, rebuild the features at the scoring date for every
customer seen before it, predict and write ``contact_key;prediction``.

Two variants share the flow: ``compat`` uses the five gap features and the
label of the shipped model; ``documented`` uses recency, three consecutive
gaps with their mean and deviation, and the label "bought in the target week".

The weekly run adds newly delivered export files to the log, moves the dates on and
lets cross-validation choose the model.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import config
from repurchase.operators.features import (
    compat_tables_from_summary,
    documented_tables_from_summary,
    scoring_features,
    training_and_scoring_summary,
    training_table,
)
from repurchase.plans.models import LABEL, cross_validate, fit, forest_summary, predict, with_split
from repurchase.session import materialized, run_dir
from repurchase.sources.csv_exports import load_exports
from repurchase.sources.sinks import read_predictions, write_predictions
from repurchase.sources.tables import read_table
from repurchase.sources.transactions import read_log

log = logging.getLogger(__name__)


@dataclass
class PredictionRun:
    predictions_path: str
    model: PipelineModel
    n_train: int
    n_validation: int
    validation_accuracy: float | None
    model_name: str
    mean_accuracies: dict[str, float]  # by model, where cross-validation chose it


def predict_next_week(
    tx: DataFrame,
    output_dir: str,
    variant: str = "compat",
    model_name: str = "random_forest",
    cutoff: dt.date = config.CUTOFF,
    horizon_days: int = config.HORIZON_DAYS,
    scoring_date: dt.date = config.SCORING_DATE,
    **model_kwargs,
) -> PredictionRun:
    """Train on the cutoff's table, validate, score at the scoring date and write.

    With the model name ``auto``, the best by cross-validation on the training part is fitted.
    ``output_dir`` receives ``predictions/`` (the semicolon-separated file
    folder), ``model/`` (the fitted pipeline) and ``metrics.json``.
    """
    if variant not in ("compat", "documented"):
        raise ValueError(f"unknown variant {variant!r}")
    # One scan of the log serves training and scoring; the per-customer summary
    # is materialised in the shared folder and both tables are read from it.
    summary = materialized(training_and_scoring_summary(tx, cutoff, horizon_days, scoring_date))
    if variant == "compat":
        table, scoring = compat_tables_from_summary(summary, horizon_days)
        features = config.COMPAT_FEATURES
    else:
        table, scoring = documented_tables_from_summary(summary, cutoff, scoring_date)
        features = config.DOCUMENTED_FEATURES
    means: dict[str, float] = {}
    if model_name == "auto":
        folds = cross_validate(table, features).collect()  # a row for each model and fold
        means = {row["model"]: row["mean_accuracy"] for row in folds}
        model_name = next(row["model"] for row in folds if row["best"])
    split = with_split(table).cache()
    model = fit(model_name, split.where(F.col("split") == "train"), features, **model_kwargs)
    validation = predict(model, split.where(F.col("split") == "validation"))
    stats = validation.agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col(LABEL)).cast("double")).alias("acc")
    ).collect()[0]
    n_all = split.count()
    split.unpersist()
    scored = predict(model, scoring).select("contact_key", F.col("predicted").alias("prediction"))
    predictions_path = f"{output_dir}/predictions"
    write_predictions(scored, predictions_path)
    model.write().overwrite().save(f"{output_dir}/model")
    metrics = {
        "variant": variant,
        "model": model_name,
        "mean_accuracies": means,
        "n_train": n_all - stats["n"],
        "n_validation": stats["n"],
        "validation_accuracy": stats["acc"],
    }
    spark = tx.sparkSession
    spark.createDataFrame([(json.dumps(metrics),)], "value string").write.mode("overwrite").text(
        f"{output_dir}/metrics.json"
    )
    log.info("holdout accuracy %s", metrics)
    return PredictionRun(predictions_path, model, n_all - stats["n"], stats["n"], stats["acc"], model_name, means)


def weekly_production_run(
    tx: DataFrame, lines: DataFrame, output_dir: str, cutoff: dt.date, scoring_date: dt.date, horizon_days: int = config.HORIZON_DAYS
) -> DataFrame:
    """Add the rows of delivered files to the log ``tx``, choose a model and predict the week from ``scoring_date``.

    ``lines`` holds the files' text. A file with a bad line adds nothing; ``file_status`` in
    ``output_dir`` tells why. Returns ``contact_key``, the chosen ``model`` and ``prediction``;
    the folder also holds what ``predict_next_week`` writes.
    """
    delivered = load_exports(lines, f"{output_dir}/delivered", f"{output_dir}/file_status")
    joined = tx.select("contact_key", "date_key").union(delivered.select("contact_key", "date_key"))
    run = predict_next_week(joined, output_dir, "documented", "auto", cutoff, horizon_days, scoring_date)
    predictions = read_predictions(tx.sparkSession, run.predictions_path)
    return predictions.select("contact_key", F.lit(run.model_name).alias("model"), "prediction")


def train_forest(
    table: DataFrame, features: Sequence[str], model_path: str, **model_kwargs
) -> tuple[PipelineModel, DataFrame]:
    """Fit the shipped forest on the training part and save it for later scoring."""
    split = with_split(materialized(table))
    model = fit("random_forest", split.where(F.col("split") == "train"), features, **model_kwargs)
    model.write().overwrite().save(model_path)
    return model, forest_summary(table.sparkSession, model, features, model_path)


def score_with_saved_model(tx: DataFrame, model_path: str, predictions_path: str, as_of: dt.date) -> DataFrame:
    """Predict every customer with a purchase before ``as_of`` by the model stored at ``model_path``.

    The predictions are written like those of ``predict_next_week``, replacing earlier ones, and read back.
    """
    scored = predict(PipelineModel.load(model_path), scoring_features(tx, as_of))
    write_predictions(scored.select("contact_key", F.col("predicted").alias("prediction")), predictions_path)
    return read_predictions(tx.sparkSession, predictions_path)


def run_score_with_saved_model(
    spark: SparkSession, data_dir: str, scoring_date: dt.date = config.SCORING_DATE + dt.timedelta(days=7), model: str | None = None
) -> DataFrame:
    """Score customers at ``scoring_date`` by the model stored in the folder ``model``.

    Without one, the forest is first fitted at the standard cutoff and stored.
    """
    out, tx = run_dir(spark, "score_with_saved_model"), read_log(spark, data_dir)
    if model is None:
        model = f"{out}/model"
        train_forest(training_table(tx), config.COMPAT_FEATURES, model)
    return score_with_saved_model(tx, model, f"{out}/predictions", scoring_date)


def run_predict_next_week(
    spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF, scoring_date: dt.date = config.SCORING_DATE
) -> DataFrame:
    out = run_dir(spark, "predict_next_week")
    run = predict_next_week(read_log(spark, data_dir), out, "compat", cutoff=cutoff, scoring_date=scoring_date)
    return read_predictions(spark, run.predictions_path)


def run_predict_next_week_documented(
    spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF, scoring_date: dt.date = config.SCORING_DATE
) -> DataFrame:
    out = run_dir(spark, "predict_next_week_documented")
    run = predict_next_week(read_log(spark, data_dir), out, "documented", cutoff=cutoff, scoring_date=scoring_date)
    return read_predictions(spark, run.predictions_path)


def run_weekly_production_run(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = config.CUTOFF + dt.timedelta(days=7),
    scoring_date: dt.date = config.SCORING_DATE + dt.timedelta(days=7),
) -> DataFrame:
    """The run of one week, by default that after the standard scenario, with all export files as its delivery."""
    log_so_far, lines = read_log(spark, data_dir), read_table(spark, data_dir, "export_lines")
    return weekly_production_run(log_so_far, lines, run_dir(spark, "weekly_production_run"), cutoff, scoring_date)


def run_train_random_forest(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    out = run_dir(spark, "train_random_forest")
    table = training_table(read_log(spark, data_dir), cutoff)
    _, summary = train_forest(table, config.COMPAT_FEATURES, f"{out}/model")
    return summary
