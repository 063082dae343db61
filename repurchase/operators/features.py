"""Point-in-time features and next-week labels per customer.

Every table here is one aggregate of the typed log by ``contact_key`` followed
by a projection. The aggregate keeps, per customer, the latest timestamp before
the cutoff, the earliest at or after it, whether a purchase fell in the target
week, and the set of distinct purchase days before the cutoff. The gap features
and both labels are projections of those values, so each table costs one scan
and one shuffle, with map-side partial aggregation that also tames a customer
holding a large share of the rows (a set of days is bounded by the calendar,
not by the row count).

Customers "with history" have at least one row dated before the cutoff; null
dates are in neither half of the split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import config
from repurchase.functions.dates import midnight, purchase_day, whole_days
from repurchase.functions.gaps import compat_gap_columns, documented_gap_columns, latest_days
from repurchase.sources.transactions import read_log


def purchase_summary(
    log: DataFrame,
    cutoff: dt.date = config.CUTOFF,
    horizon_days: int = config.HORIZON_DAYS,
    n_days: int = 4,
) -> DataFrame:
    """One row per customer with history before ``cutoff``.

    Columns: ``last_purchase_date`` (latest timestamp before the cutoff),
    ``first_purchase_date`` (earliest at or after it, no upper bound, or null),
    ``in_target_week`` (a row in ``[cutoff, cutoff + horizon_days)``) and
    ``recent_days`` (up to ``n_days`` distinct history days, newest first).
    """
    start = midnight(cutoff)
    end = midnight(cutoff + dt.timedelta(days=horizon_days))
    ts = F.col("date_key")
    history = ts < start
    outcome = ts >= start
    return (
        log.groupBy("contact_key")
        .agg(
            F.max(F.when(history, ts)).alias("last_purchase_date"),
            F.min(F.when(outcome, ts)).alias("first_purchase_date"),
            F.max(outcome & (ts < end)).alias("in_target_week"),
            F.collect_set(F.when(history, purchase_day(ts))).alias("history_days"),
        )
        .where(F.col("last_purchase_date").isNotNull())
        .select(
            "contact_key",
            "last_purchase_date",
            "first_purchase_date",
            F.coalesce("in_target_week", F.lit(False)).alias("in_target_week"),
            latest_days(F.col("history_days"), n_days).alias("recent_days"),
        )
    )


def recent_days_before(log: DataFrame, as_of: dt.date, n_days: int) -> DataFrame:
    """Per customer with a row dated before ``as_of``: its ``n_days`` latest distinct days."""
    return (
        log.where(F.col("date_key") < midnight(as_of))
        .groupBy("contact_key")
        .agg(F.collect_set(purchase_day(F.col("date_key"))).alias("days"))
        .select("contact_key", latest_days(F.col("days"), n_days).alias("recent_days"))
    )


def training_table(
    log: DataFrame,
    cutoff: dt.date = config.CUTOFF,
    horizon_days: int = config.HORIZON_DAYS,
    gap_fill: int = config.GAP_FILL,
    next_fill: int = config.NEXT_FILL,
) -> DataFrame:
    """The code-compatible training table: five gap features, days to the next
    purchase and the label ``next_purchase_day <= horizon_days`` (taken before
    the fill, so a fill value never becomes a positive)."""
    s = purchase_summary(log, cutoff, horizon_days, n_days=3)
    next_day = whole_days(F.col("last_purchase_date"), F.col("first_purchase_date"))
    return s.select(
        "contact_key",
        *compat_gap_columns(F.col("recent_days"), gap_fill),
        F.coalesce(next_day, F.lit(next_fill)).alias("next_purchase_day"),
        F.when(next_day <= horizon_days, 1).otherwise(0).alias("purchase_next_week"),
    )


def scoring_features(
    log: DataFrame, as_of: dt.date = config.SCORING_DATE, gap_fill: int = config.GAP_FILL
) -> DataFrame:
    """The five code-compatible features of every customer with a row before ``as_of``."""
    s = recent_days_before(log, as_of, 3)
    return s.select("contact_key", *compat_gap_columns(F.col("recent_days"), gap_fill))


def documented_training_table(
    log: DataFrame,
    cutoff: dt.date = config.CUTOFF,
    horizon_days: int = config.HORIZON_DAYS,
    gap_fill: int = config.GAP_FILL,
) -> DataFrame:
    """The documented features at the cutoff and the label "bought in the target week"."""
    s = purchase_summary(log, cutoff, horizon_days, n_days=4)
    last_day = F.get(F.col("recent_days"), 0)
    return s.select(
        "contact_key",
        last_day.alias("last_purchase_day"),
        F.datediff(F.lit(cutoff), last_day).alias("recency_days"),
        *documented_gap_columns(F.col("recent_days"), gap_fill),
        F.col("in_target_week").cast("int").alias("purchase_next_week"),
    )


def documented_scoring_features(
    log: DataFrame, as_of: dt.date = config.SCORING_DATE, gap_fill: int = config.GAP_FILL
) -> DataFrame:
    """The documented features of every customer with a row before ``as_of``."""
    s = recent_days_before(log, as_of, 4)
    last_day = F.get(F.col("recent_days"), 0)
    return s.select(
        "contact_key",
        last_day.alias("last_purchase_day"),
        F.datediff(F.lit(as_of), last_day).alias("recency_days"),
        *documented_gap_columns(F.col("recent_days"), gap_fill),
    )


def next_purchase_days(log: DataFrame, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    """Last purchase before the cutoff, first on or after it and whole days between."""
    s = purchase_summary(log, cutoff, 0, n_days=1)
    return s.select(
        "contact_key",
        "last_purchase_date",
        "first_purchase_date",
        whole_days(F.col("last_purchase_date"), F.col("first_purchase_date")).alias("next_purchase_day"),
    )


def label_comparison(
    log: DataFrame, cutoff: dt.date = config.CUTOFF, horizon_days: int = config.HORIZON_DAYS
) -> DataFrame:
    """Both label definitions side by side; ``disagree`` marks where they differ.

    The code's label counts whole days from the last purchase, so a customer
    returning in the target week after a long pause is 0 there and 1 under the
    documented "bought in the target week" label.
    """
    s = purchase_summary(log, cutoff, horizon_days, n_days=1)
    next_day = whole_days(F.col("last_purchase_date"), F.col("first_purchase_date"))
    compat = F.when(next_day <= horizon_days, 1).otherwise(0)
    documented = F.col("in_target_week").cast("int")
    return s.select(
        "contact_key",
        compat.alias("compat_label"),
        documented.alias("documented_label"),
        (compat != documented).alias("disagree"),
    )


def scored_not_trained(
    log: DataFrame, cutoff: dt.date = config.CUTOFF, as_of: dt.date = config.SCORING_DATE
) -> DataFrame:
    """Customers first seen in ``[cutoff, as_of)``: scored, but absent from training."""
    return (
        log.where(F.col("date_key") < midnight(as_of))
        .groupBy("contact_key")
        .agg(F.min("date_key").alias("first_purchase"), F.count(F.lit(1)).alias("n_transactions"))
        .where(F.col("first_purchase") >= midnight(cutoff))
    )


def training_and_scoring_summary(
    log: DataFrame,
    cutoff: dt.date = config.CUTOFF,
    horizon_days: int = config.HORIZON_DAYS,
    as_of: dt.date = config.SCORING_DATE,
    n_days: int = 4,
) -> DataFrame:
    """Everything both the training table and the scoring features need, in one aggregate.

    Per customer with any dated row: the ``purchase_summary`` values at the
    cutoff (``last_purchase_date`` null without history) and ``scoring_days``,
    the latest distinct days before ``as_of``. Training and scoring tables are
    projections of it, so an end-to-end run scans the log once.
    """
    start = midnight(cutoff)
    end = midnight(cutoff + dt.timedelta(days=horizon_days))
    scoring = midnight(as_of)
    ts = F.col("date_key")
    day = purchase_day(ts)
    return (
        log.groupBy("contact_key")  # undated rows too, so that their keys are checked
        .agg(
            F.max(F.when(ts < start, ts)).alias("last_purchase_date"),
            F.min(F.when(ts >= start, ts)).alias("first_purchase_date"),
            F.max((ts >= start) & (ts < end)).alias("in_target_week"),
            F.collect_set(F.when(ts < start, day)).alias("history_days"),
            F.collect_set(F.when(ts < scoring, day)).alias("all_scoring_days"),
        )
        .where("last_purchase_date is not null or first_purchase_date is not null")
        .select(
            "contact_key",
            "last_purchase_date",
            "first_purchase_date",
            F.coalesce("in_target_week", F.lit(False)).alias("in_target_week"),
            latest_days(F.col("history_days"), n_days).alias("recent_days"),
            latest_days(F.col("all_scoring_days"), n_days).alias("scoring_days"),
        )
    )


def compat_tables_from_summary(
    summary: DataFrame,
    horizon_days: int = config.HORIZON_DAYS,
    gap_fill: int = config.GAP_FILL,
    next_fill: int = config.NEXT_FILL,
) -> tuple[DataFrame, DataFrame]:
    """The code-compatible training table and scoring features from one summary."""
    next_day = whole_days(F.col("last_purchase_date"), F.col("first_purchase_date"))
    training = summary.where(F.col("last_purchase_date").isNotNull()).select(
        "contact_key",
        *compat_gap_columns(F.col("recent_days"), gap_fill),
        F.coalesce(next_day, F.lit(next_fill)).alias("next_purchase_day"),
        F.when(next_day <= horizon_days, 1).otherwise(0).alias("purchase_next_week"),
    )
    scoring = summary.where(F.size("scoring_days") > 0).select(
        "contact_key", *compat_gap_columns(F.col("scoring_days"), gap_fill)
    )
    return training, scoring


def documented_tables_from_summary(
    summary: DataFrame,
    cutoff: dt.date = config.CUTOFF,
    as_of: dt.date = config.SCORING_DATE,
    gap_fill: int = config.GAP_FILL,
) -> tuple[DataFrame, DataFrame]:
    """The documented training table and scoring features from one summary."""
    last_day = F.get(F.col("recent_days"), 0)
    training = summary.where(F.col("last_purchase_date").isNotNull()).select(
        "contact_key",
        last_day.alias("last_purchase_day"),
        F.datediff(F.lit(cutoff), last_day).alias("recency_days"),
        *documented_gap_columns(F.col("recent_days"), gap_fill),
        F.col("in_target_week").cast("int").alias("purchase_next_week"),
    )
    scoring_last = F.get(F.col("scoring_days"), 0)
    scoring = summary.where(F.size("scoring_days") > 0).select(
        "contact_key",
        scoring_last.alias("last_purchase_day"),
        F.datediff(F.lit(as_of), scoring_last).alias("recency_days"),
        *documented_gap_columns(F.col("scoring_days"), gap_fill),
    )
    return training, scoring


def run_training_table(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return training_table(read_log(spark, data_dir), cutoff)


def run_scoring_features(spark: SparkSession, data_dir: str, scoring_date: dt.date = config.SCORING_DATE) -> DataFrame:
    return scoring_features(read_log(spark, data_dir), scoring_date)


def run_documented_training_table(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return documented_training_table(read_log(spark, data_dir), cutoff)


def run_documented_scoring_features(
    spark: SparkSession, data_dir: str, scoring_date: dt.date = config.SCORING_DATE
) -> DataFrame:
    return documented_scoring_features(read_log(spark, data_dir), scoring_date)


def run_next_purchase_days(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return next_purchase_days(read_log(spark, data_dir), cutoff)


def run_label_comparison(spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF) -> DataFrame:
    return label_comparison(read_log(spark, data_dir), cutoff)


def run_scored_not_trained(
    spark: SparkSession, data_dir: str, cutoff: dt.date = config.CUTOFF, scoring_date: dt.date = config.SCORING_DATE
) -> DataFrame:
    return scored_not_trained(read_log(spark, data_dir), cutoff, scoring_date)
