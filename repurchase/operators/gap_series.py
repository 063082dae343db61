"""Purchase days as irregular time series, and the gaps between them.

A customer's purchase days are the distinct calendar dates of its dated rows.
Gaps are measured between consecutive purchase days, in days. The per-day
aggregate runs first, with map-side combining, so a heavy customer reaches the
per-customer step as at most one row per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repurchase import config
from repurchase.functions.dates import midnight, purchase_day
from repurchase.sources.transactions import read_log

def _rows():
    return F.count(F.lit(1))


def purchase_gap_series(log: DataFrame) -> DataFrame:
    """One row per customer and purchase day with the three previous purchase days."""
    days = (
        log.where(F.col("date_key").isNotNull())
        .groupBy("contact_key", purchase_day(F.col("date_key")).alias("purchase_day"))
        .agg(F.min("date_key").alias("first_time"), _rows().alias("n_rows"))
    )
    w = Window.partitionBy("contact_key").orderBy("purchase_day")
    return days.select(
        "contact_key",
        "purchase_day",
        "first_time",
        "n_rows",
        F.lag("purchase_day", 1).over(w).alias("prev_day_1"),
        F.lag("purchase_day", 2).over(w).alias("prev_day_2"),
        F.lag("purchase_day", 3).over(w).alias("prev_day_3"),
    ).withColumn("gap_days", F.datediff("purchase_day", "prev_day_1"))


def customer_gaps(log: DataFrame) -> DataFrame:
    """Per customer: sorted distinct purchase days and the gaps between neighbours."""
    days = (
        log.where(F.col("date_key").isNotNull())
        .groupBy("contact_key")
        .agg(F.array_sort(F.collect_set(purchase_day(F.col("date_key")))).alias("days"))
    )
    n = F.size("days")
    gaps = F.zip_with(F.slice("days", 2, n), F.slice("days", 1, n - 1), lambda later, earlier: F.datediff(later, earlier))
    return days.select("contact_key", "days", F.when(n > 1, gaps).otherwise(F.array().cast("array<int>")).alias("gaps"))


def gap_histogram(log: DataFrame) -> DataFrame:
    """How often each gap length occurs, and in how many customers."""
    per_customer = (
        customer_gaps(log)
        .select("contact_key", F.explode("gaps").alias("gap_days"))
        .groupBy("gap_days", "contact_key")
        .agg(_rows().alias("n"))
    )
    return per_customer.groupBy("gap_days").agg(
        F.sum("n").cast("bigint").alias("n_gaps"), _rows().alias("n_customers")
    )


def lifetime_gap_stats(log: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of all of a customer's gaps."""
    g = customer_gaps(log)
    n = F.size("gaps")
    total = F.aggregate("gaps", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    mean = total.cast("double") / F.greatest(n, F.lit(1))
    squares = F.aggregate("gaps", F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return g.select(
        "contact_key",
        F.size("days").cast("bigint").alias("n_days"),
        n.cast("bigint").alias("n_gaps"),
        F.when(n >= 1, mean).alias("mean_gap"),
        F.when(n >= 2, F.sqrt(squares / F.greatest(n - 1, F.lit(1)))).alias("std_gap"),
        F.array_min("gaps").alias("min_gap"),
        F.array_max("gaps").alias("max_gap"),
    )


def approx_gap_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each customer's gaps."""
    gaps = customer_gaps(log).where(F.size("gaps") > 0).select("contact_key", F.explode("gaps").alias("gap"))
    return (
        gaps.groupBy("contact_key")
        .agg(_rows().alias("n_gaps"), F.percentile_approx("gap", [0.5, 0.9], accuracy).alias("p"))
        .select(
            "contact_key",
            "n_gaps",
            F.get("p", 0).cast("int").alias("p50_gap"),
            F.get("p", 1).cast("int").alias("p90_gap"),
        )
    )


def return_curve(log: DataFrame, before: dt.date = config.SCORING_DATE) -> DataFrame:
    """Share of purchases followed by another within so many days, from the purchase days before ``before``.

    A customer who hasn't returned counts as waiting for as long as the log could tell, so recent purchases don't
    make returns look rarer than they are.
    """
    dated = log.where(F.col("date_key") < midnight(before))
    days = dated.groupBy("contact_key").agg(F.array_sort(F.collect_set(purchase_day(F.col("date_key")))).alias("days"))
    end = F.array(F.date_sub(F.lit(before), 1))
    waits = days.select(
        F.posexplode(F.zip_with("days", F.concat(F.slice("days", 2, F.size("days")), end), lambda a, b: F.datediff(b, a))),
        F.size("days").alias("n"),
    )
    lengths = waits.groupBy(F.col("col").alias("days")).agg(
        F.count("*").alias("waits"), F.count(F.when(F.col("pos") < F.col("n") - 1, 1)).alias("n_returned")
    )
    longer = Window.orderBy(F.desc("days"))  # over one row for each length
    share = 1 - F.product(1 - F.col("n_returned") / F.col("n_waiting")).over(Window.orderBy("days"))
    curve = lengths.withColumn("n_waiting", F.sum("waits").over(longer)).where("n_returned > 0")
    return curve.select("days", "n_waiting", "n_returned", share.alias("share_returned"))


def run_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_curve(read_log(spark, data_dir))


def run_purchase_gap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_gap_series(read_log(spark, data_dir))


def run_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_histogram(read_log(spark, data_dir))


def run_lifetime_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime_gap_stats(read_log(spark, data_dir))


def run_approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_gap_quantiles(read_log(spark, data_dir))
