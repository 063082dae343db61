"""Purchase probabilities that can be taken at their word.

A forest's scores rank customers well but aren't chances: of those with a score of 0.3, more or
fewer than three in ten may buy. Customers whom the forest wasn't fitted on give the scale: the
share of buyers among them, made to rise with the score. A third of these customers are kept
aside to report how well the result holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import config
from repurchase.operators.features import documented_tables_from_summary, training_and_scoring_summary
from repurchase.plans.models import LABEL, fit, with_split
from repurchase.session import materialized, run_dir
from repurchase.sources.transactions import read_log

SMOOTHING = 1  # customer with the overall share of buyers that each band of scores gets besides its own
BANDS = 50
_SCHEMA = "contact_key string, purchase_probability double"


def _scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("score", F.round(vector_to_array("probability")[1], 12))


def fit_scale(scored: DataFrame) -> IsotonicRegressionModel:
    """A curve from ``score`` to the share of buyers that never falls, over bands of equally many customers.

    Equal scores are in one band. Each band is drawn a little to the overall share, so that few customers say little.
    """
    edges = scored.approxQuantile("score", [n / BANDS for n in range(1, BANDS)], 0.001)
    share = scored.agg(F.avg(LABEL)).first()[0]
    if share is None:
        raise ValueError("no customers are left to find the scale with")
    band = F.size(F.filter(F.array(*map(F.lit, sorted(set(edges)))), lambda edge: edge <= F.col("score")))
    bands = scored.groupBy(band.alias("band")).agg(F.avg("score").alias("score"), F.sum(LABEL).alias("buyers"), F.count("*").alias("n"))
    rows = bands.select("score", ((F.col("buyers") + SMOOTHING * share) / (F.col("n") + SMOOTHING)).alias("share"), (F.col("n") + SMOOTHING).cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="purchase_probability").fit(rows)


def reliability(scored: DataFrame) -> DataFrame:
    """Per tenth of the scale: customers, their mean ``purchase_probability`` and the ``buyer_rate``."""
    tenth = F.least(F.floor(F.col("purchase_probability") * 10), F.lit(9)).cast("int")
    return scored.groupBy(tenth.alias("tenth")).agg(
        F.count("*").alias("n_customers"), F.avg("purchase_probability").alias("mean_probability"), F.avg(LABEL).alias("buyer_rate")
    )


def purchase_probabilities(
    tx: DataFrame, output_dir: str, cutoff: dt.date = config.CUTOFF, scoring_date: dt.date = config.SCORING_DATE, horizon_days: int = config.HORIZON_DAYS
) -> DataFrame:
    """Per customer seen before ``scoring_date`` the chance of a purchase in the ``horizon_days`` days from then.

    ``output_dir`` receives ``probabilities/``, semicolon-separated text with a header, and ``reliability/``, the
    buying rates by tenth of the scale of customers that neither the forest nor the scale has seen.
    """
    spark = tx.sparkSession
    known = tx.where(F.col("date_key") < F.lit(scoring_date).cast("timestamp_ntz"))
    summary = materialized(training_and_scoring_summary(known, cutoff, horizon_days, scoring_date))
    table, scoring = documented_tables_from_summary(summary, cutoff, scoring_date)
    split = materialized(with_split(table))
    model = fit("random_forest", split.where("split = 'train'"), config.DOCUMENTED_FEATURES)
    aside = _scores(model, split.where("split = 'validation'")).select("contact_key", "score", LABEL)
    aside = materialized(aside.withColumn("report", F.xxhash64("contact_key", F.lit("report")) % 3 == 0))
    scale = fit_scale(aside.where(~F.col("report")))
    reliability(scale.transform(aside.where("report"))).write.mode("overwrite").parquet(f"{output_dir}/reliability")
    chances = scale.transform(_scores(model, scoring)).select("contact_key", "purchase_probability")
    chances.write.mode("overwrite").option("sep", ";").option("header", True).csv(f"{output_dir}/probabilities")
    return spark.read.option("sep", ";").option("header", True).schema(_SCHEMA).csv(f"{output_dir}/probabilities")


def run_purchase_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to buy in the coming week, to weigh the worth of an offer against its cost."""
    return purchase_probabilities(read_log(spark, data_dir), run_dir(spark, "purchase_probabilities"))
