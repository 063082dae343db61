"""Weekly series over Monday-to-Sunday weeks.

Sales totals, channel split, active and new customers, cohorts, repeat rate,
moving averages, year-over-year comparison and restatements by delivery. Rows
with a null date count in no week. Sums skip nulls and are 0 when every value
is null. Series that need an ordering over weeks (running totals, moving
averages) run their window over one row per week, whose count is bounded by
the calendar rather than by the data.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repurchase.functions.dates import week_start
from repurchase.session import materialized
from repurchase.sources.transactions import read_log

def _rows():
    return F.count(F.lit(1))


def _sum_quantity():
    return F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity")


def _sum_revenue():
    return F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(29,2)").alias("total_revenue")


def _dated(log: DataFrame) -> DataFrame:
    return log.where(F.col("date_key").isNotNull()).withColumn("week_start", week_start(F.col("date_key")))


def weekly_sales(log: DataFrame) -> DataFrame:
    """Total quantity and revenue per week."""
    return _dated(log).groupBy("week_start").agg(_sum_quantity(), _sum_revenue())


def weekly_sales_range(weekly: DataFrame) -> DataFrame:
    """Lowest and highest value over both weekly series, for a shared axis."""
    q = F.col("total_quantity").cast("decimal(38,2)")
    r = F.col("total_revenue").cast("decimal(38,2)")
    return weekly.agg(
        F.least(F.min(q), F.min(r)).cast("decimal(38,2)").alias("total_min"),
        F.greatest(F.max(q), F.max(r)).cast("decimal(38,2)").alias("total_max"),
    )


def customer_weekly_rollup(log: DataFrame) -> DataFrame:
    """Transactions, quantity and revenue per customer and week."""
    return (
        _dated(log)
        .groupBy("contact_key", "week_start")
        .agg(_rows().alias("n_transactions"), _sum_quantity(), _sum_revenue())
    )


def weekly_sales_by_channel(log: DataFrame) -> DataFrame:
    """Weekly transactions and totals, split by the strict online flag."""
    return (
        _dated(log)
        .groupBy("week_start", "is_online")
        .agg(_rows().alias("n_transactions"), _sum_quantity(), _sum_revenue())
    )


def weekly_active_customers(log: DataFrame) -> DataFrame:
    """Distinct buying customers and transactions per week."""
    return _dated(log).groupBy("week_start").agg(
        F.count_distinct("contact_key").alias("n_customers"), _rows().alias("n_transactions")
    )


def approx_weekly_active_customers(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Weekly distinct customers estimated with HyperLogLog++ (relative error ``rsd``)."""
    return _dated(log).groupBy("week_start").agg(
        F.approx_count_distinct("contact_key", rsd).cast("double").alias("n_customers_est"),
        _rows().alias("n_transactions"),
    )


def approx_revenue_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of transaction revenue per week."""
    p = F.percentile_approx("total_revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        _dated(log)
        .where(F.col("total_revenue").isNotNull())
        .groupBy("week_start")
        .agg(_rows().alias("n_rows"), p.alias("p"))
        .select(
            "week_start",
            "n_rows",
            F.get("p", 0).cast("decimal(19,2)").alias("p50"),
            F.get("p", 1).cast("decimal(19,2)").alias("p90"),
            F.get("p", 2).cast("decimal(19,2)").alias("p99"),
        )
    )


def customer_weeks(log: DataFrame) -> DataFrame:
    """Per customer, the sorted distinct weeks it bought in (bounded by the calendar)."""
    return (
        _dated(log)
        .groupBy("contact_key")
        .agg(F.array_sort(F.collect_set("week_start")).alias("weeks"))
    )


def first_week_cohorts(log: DataFrame) -> DataFrame:
    """Cohorts by week of first purchase, counted as active in each later week."""
    weeks = customer_weeks(log).select(
        F.get("weeks", 0).alias("cohort_week"), F.explode("weeks").alias("active_week")
    )
    activity = weeks.groupBy("cohort_week", "active_week").agg(_rows().alias("n_active"))
    # Every member is active in its first week, so the size is the count there;
    # the window holds one row per active week of one cohort.
    cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("cohort_week") == F.col("active_week"), F.col("n_active"))).over(cohort)
    return activity.select(
        "cohort_week",
        (F.datediff("active_week", "cohort_week") / 7).cast("int").alias("week_offset"),
        size.alias("cohort_size"),
        "n_active",
    )


def new_customers_per_week(log: DataFrame) -> DataFrame:
    """Customers first seen per week and the running total of customers so far."""
    first = _dated(log).groupBy("contact_key").agg(F.min("week_start").alias("week_start"))
    per_week = first.groupBy("week_start").agg(_rows().alias("n_new"))
    running = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_week.withColumn("cumulative_customers", F.sum("n_new").over(running).cast("bigint"))


def weekly_repeat_rate(log: DataFrame) -> DataFrame:
    """Share of each week's buyers who also buy in the following week."""
    weeks = customer_weeks(log)
    flagged = weeks.select(
        F.explode(
            F.transform("weeks", lambda w: F.struct(w.alias("week_start"), F.array_contains("weeks", F.date_add(w, 7)).alias("back")))
        ).alias("x")
    )
    return (
        flagged.groupBy(F.col("x.week_start").alias("week_start"))
        .agg(_rows().alias("n_active"), F.count(F.when(F.col("x.back"), 1)).alias("n_returning"))
        .withColumn("repeat_rate", F.col("n_returning") / F.col("n_active"))
    )


def weekly_sales_moving_average(weekly: DataFrame, weeks: int = 4) -> DataFrame:
    """Revenue per week over a gap-free series with a trailing ``weeks``-week mean."""
    weekly = materialized(weekly)  # a row for each week, read twice
    bounds = weekly.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    series = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = series.join(weekly.select("week_start", "total_revenue"), "week_start", "left").select(
        "week_start", F.coalesce("total_revenue", F.lit(0)).cast("decimal(29,2)").alias("total_revenue")
    )
    trailing = Window.orderBy("week_start").rowsBetween(-(weeks - 1), 0)
    return filled.withColumn("revenue_4w_avg", F.avg(F.col("total_revenue").cast("double")).over(trailing))


def weekly_sales_year_over_year(weekly: DataFrame) -> DataFrame:
    """Weekly revenue against the same week 52 weeks (364 days) earlier."""
    weekly = materialized(weekly)  # a row for each week, read twice
    prior = weekly.select(F.col("week_start").alias("prior_week"), F.col("total_revenue").alias("prior_revenue"))
    return (
        weekly.select("week_start", "total_revenue")
        .withColumn("prior_week", F.date_sub("week_start", 364))
        .join(prior, "prior_week", "left")
        .select(
            "week_start",
            "total_revenue",
            "prior_week",
            "prior_revenue",
            (F.col("total_revenue") - F.col("prior_revenue")).cast("decimal(30,2)").alias("revenue_change"),
        )
    )


def weekly_sales_restatements(log: DataFrame) -> DataFrame:
    """Each week's totals as known after each weekly delivery.

    Rows are grouped by sales week and delivery week (the Monday of
    received_at); a running sum over deliveries within each sales week shows
    how late rows restate it. The window holds one row per delivery week.
    """
    per_delivery = (
        _dated(log)
        .withColumn("known_week", week_start(F.col("received_at")))
        .groupBy("week_start", "known_week")
        .agg(
            _rows().alias("n"),
            F.coalesce(F.sum("total_quantity"), F.lit(0)).alias("q"),
            F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("r"),
        )
    )
    so_far = Window.partitionBy("week_start").orderBy("known_week").rowsBetween(Window.unboundedPreceding, 0)
    return per_delivery.select(
        "week_start",
        "known_week",
        F.sum("n").over(so_far).cast("bigint").alias("n_rows"),
        F.sum("q").over(so_far).cast("bigint").alias("total_quantity"),
        F.sum("r").over(so_far).cast("decimal(29,2)").alias("total_revenue"),
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir)


def run_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_sales(_log(spark, data_dir))


def run_weekly_sales_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_sales_range(weekly_sales(_log(spark, data_dir)))


def run_customer_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_weekly_rollup(_log(spark, data_dir))


def run_weekly_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_sales_by_channel(_log(spark, data_dir))


def run_weekly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_active_customers(_log(spark, data_dir))


def run_approx_weekly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_weekly_active_customers(_log(spark, data_dir))


def run_approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_revenue_percentiles(_log(spark, data_dir))


def run_first_week_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_week_cohorts(_log(spark, data_dir))


def run_new_customers_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_customers_per_week(_log(spark, data_dir))


def run_weekly_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_repeat_rate(_log(spark, data_dir))


def run_weekly_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_sales_moving_average(weekly_sales(_log(spark, data_dir)))


def run_weekly_sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_sales_year_over_year(weekly_sales(_log(spark, data_dir)))


def run_weekly_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_sales_restatements(_log(spark, data_dir))


