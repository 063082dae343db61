"""The typed log in time order with a global position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.operators.ranking import global_positions
from repurchase.sources.transactions import read_log


def sort_transactions(log: DataFrame) -> DataFrame:
    """Rows numbered by date (missing dates last), customer, arrival and transaction id."""
    order = [
        F.asc_nulls_last("date_key"),
        F.asc("contact_key"),
        F.asc("received_at"),
        F.asc_nulls_last("transaction"),
    ]
    cols = log.select("contact_key", "transaction", "date_key", "total_quantity", "total_revenue", "received_at")
    return global_positions(cols, order).select(
        "position", "contact_key", "transaction", "date_key", "total_quantity", "total_revenue", "received_at"
    )


def run_sort_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_transactions(read_log(spark, data_dir))
