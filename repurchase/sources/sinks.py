"""Writers for prediction files and small result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREDICTION_SCHEMA = "contact_key string, prediction int"


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write ``contact_key;prediction`` as semicolon-separated text with a header,
    replacing earlier output. The result is a folder of part files written in
    parallel; nothing is funnelled through one task."""
    (
        predictions.select("contact_key", "prediction")
        .write.mode("overwrite")
        .option("sep", ";")
        .option("header", True)
        .csv(path)
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction folder back, binding columns by their header names."""
    return spark.read.option("sep", ";").option("header", True).option("enforceSchema", False).schema(
        PREDICTION_SCHEMA
    ).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
