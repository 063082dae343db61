"""Per-customer summaries over the whole log (no cutoff).

These are the distributions analysts look at first, returned as
tables: transactions per customer, mean quantity per transaction, the span
from first to last purchase, lifetime totals, online share, the latest
transaction, recency-frequency-monetary values, rankings and top lists. Each
is one aggregate by customer; aggregates are partial before the shuffle, so a
shared card holding a large share of the rows costs no more than others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import config
from repurchase.functions.dates import midnight, purchase_day, whole_days
from repurchase.operators.ranking import competition_rank, top_k_with_ties
from repurchase.session import shared_dir
from repurchase.sources.transactions import read_log

def _rows():
    return F.count(F.lit(1))


def _span_days():
    return whole_days(F.min("date_key"), F.max("date_key"))


def transactions_per_customer(log: DataFrame) -> DataFrame:
    """Rows per customer, repeats and undated rows included."""
    return log.groupBy("contact_key").agg(_rows().alias("n_transactions"))


def avg_quantity_per_customer(log: DataFrame) -> DataFrame:
    """Mean total quantity over the customer's rows where it is not null."""
    return log.groupBy("contact_key").agg(F.avg("total_quantity").cast("double").alias("avg_quantity"))


def customer_span(log: DataFrame) -> DataFrame:
    """Whole days from first to last dated purchase, and the same in weeks."""
    return (
        log.groupBy("contact_key")
        .agg(_span_days().alias("span_days"))
        .withColumn("span_weeks", F.col("span_days") / F.lit(7.0))
    )


def customer_profiles(log: DataFrame) -> DataFrame:
    """Transaction count, mean quantity and purchase span in one row per customer."""
    return (
        log.groupBy("contact_key")
        .agg(
            _rows().alias("n_transactions"),
            F.avg("total_quantity").cast("double").alias("avg_quantity"),
            _span_days().alias("span_days"),
        )
        .withColumn("span_weeks", F.col("span_days") / F.lit(7.0))
    )


def customer_totals(log: DataFrame) -> DataFrame:
    """Lifetime counts, sums and first and last purchase per customer."""
    return log.groupBy("contact_key").agg(
        _rows().alias("n_transactions"),
        F.size(F.collect_set(purchase_day(F.col("date_key")))).cast("bigint").alias("n_purchase_days"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(29,2)").alias("total_revenue"),
        F.min("date_key").alias("first_purchase"),
        F.max("date_key").alias("last_purchase"),
    )


def online_share_per_customer(log: DataFrame) -> DataFrame:
    """Online transactions (strict flag) and their share of the customer's rows."""
    return (
        log.groupBy("contact_key")
        .agg(_rows().alias("n_transactions"), F.count(F.when(F.col("is_online"), 1)).alias("n_online"))
        .withColumn("online_share", F.col("n_online") / F.col("n_transactions"))
    )


def latest_transaction_per_customer(log: DataFrame) -> DataFrame:
    """Each customer's newest dated row.

    The maximum of a struct orders by its fields in turn: date_key, then the
    latest received_at, then the greatest transaction text (null last). It is
    an ordinary partial aggregate, so no window has to hold a customer's rows.
    """
    newest = F.max(
        F.struct(
            "date_key", "received_at", "transaction", "is_online", "total_quantity", "total_revenue"
        )
    ).alias("r")
    return (
        log.where(F.col("date_key").isNotNull())
        .groupBy("contact_key")
        .agg(newest)
        .select(
            "contact_key",
            "r.date_key",
            "r.transaction",
            "r.is_online",
            "r.total_quantity",
            "r.total_revenue",
            "r.received_at",
        )
    )


def rfm_table(log: DataFrame, as_of: dt.date = config.SCORING_DATE) -> DataFrame:
    """Recency, frequency and monetary value at ``as_of`` from rows dated before it."""
    day = purchase_day(F.col("date_key"))
    return (
        log.where(F.col("date_key") < midnight(as_of))
        .groupBy("contact_key")
        .agg(
            F.datediff(F.lit(as_of), F.max(day)).alias("recency_days"),
            F.size(F.collect_set(day)).cast("bigint").alias("frequency"),
            F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(29,2)").alias("monetary"),
            _rows().alias("n_transactions"),
        )
    )


def top_customers_by_revenue(log: DataFrame, k: int = 100) -> DataFrame:
    """Customers ranked at most ``k`` by lifetime revenue, boundary ties included."""
    totals = log.groupBy("contact_key").agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(29,2)").alias("total_revenue"),
        _rows().alias("n_transactions"),
    )
    return top_k_with_ties(totals, "total_revenue", k).select(
        "rank", "contact_key", "total_revenue", "n_transactions"
    )


def top_customers_by_transactions(log: DataFrame, k: int = 10) -> DataFrame:
    """Customers ranked at most ``k`` by row count, with their share of all rows."""
    shared_dir(log.sparkSession)
    counts = transactions_per_customer(log).checkpoint(eager=True)
    # The per-customer counts sum to the log's row count, so no second scan is needed.
    total = counts.agg(F.sum("n_transactions")).collect()[0][0] or 0
    top = top_k_with_ties(counts, "n_transactions", k, materialized=True)
    return top.select(
        "rank", "contact_key", "n_transactions", (F.col("n_transactions") / F.lit(float(total))).alias("share")
    )


def ranked_profiles(log: DataFrame) -> DataFrame:
    """Each customer's place on three distribution curves.

    Measures: n_transactions (larger is better), avg_quantity and span_weeks
    (smaller is better). rank = 1 + customers with a strictly better non-null
    value; nulls share the rank after all non-null values.
    """
    p = customer_profiles(log)
    long = p.select(
        "contact_key",
        F.explode(
            F.array(
                F.struct(F.lit("n_transactions").alias("measure"), F.col("n_transactions").cast("double").alias("value")),
                F.struct(F.lit("avg_quantity").alias("measure"), F.col("avg_quantity").alias("value")),
                F.struct(F.lit("span_weeks").alias("measure"), F.col("span_weeks").alias("value")),
            )
        ).alias("m"),
    ).select(F.col("m.measure").alias("measure"), "contact_key", F.col("m.value").alias("value"))
    order = F.when(F.col("measure") == "n_transactions", -F.col("value")).otherwise(F.col("value"))
    return competition_rank(long, ["measure"], order).select("measure", "contact_key", "value", "rank")


def run_transactions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_per_customer(read_log(spark, data_dir))


def run_avg_quantity_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_quantity_per_customer(read_log(spark, data_dir))


def run_customer_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_span(read_log(spark, data_dir))


def run_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_profiles(read_log(spark, data_dir))


def run_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_totals(read_log(spark, data_dir))


def run_online_share_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_share_per_customer(read_log(spark, data_dir))


def run_latest_transaction_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_transaction_per_customer(read_log(spark, data_dir))


def run_rfm_table(spark: SparkSession, data_dir: str, scoring_date: dt.date = config.SCORING_DATE) -> DataFrame:
    return rfm_table(read_log(spark, data_dir), scoring_date)


def run_top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_by_revenue(read_log(spark, data_dir))


def run_top_customers_by_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_by_transactions(read_log(spark, data_dir))


def run_ranked_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_profiles(read_log(spark, data_dir))
