"""Feature tables for every scheduled weekly cutoff in one pass over the log.

The weekly retraining schedule is a small table of cutoffs (one row per week,
so its size is bounded by the calendar). Rather than scanning the log once per
cutoff, each customer's purchase days are aggregated once into a sorted array
of ``(day, first_time, last_time)``; the schedule is then applied to that array
with higher-order functions. Because every cutoff is a midnight, "dated before
the cutoff" is the same as "on a day before it", so the array answers every
cutoff exactly as a fresh scan would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import config
from repurchase.functions.dates import purchase_day
from repurchase.functions.gaps import compat_gap_columns
from repurchase.session import run_dir
from repurchase.sources.tables import read_table
from repurchase.sources.transactions import read_log

_SCHEDULE = ("cutoff", "horizon_days", "scoring_date")


def schedule_rows(schedule: DataFrame) -> list[dict]:
    """The schedule's rows, for jobs that fit one model for each."""
    return [r.asDict() for r in schedule.select(*_SCHEDULE).collect()]


def _schedule_column(schedule: DataFrame) -> Column:
    """The whole schedule as one array, read by a scalar subquery."""
    row = F.struct("cutoff", F.col("horizon_days").cast("int").alias("horizon_days"), "scoring_date")
    return schedule.agg(F.collect_list(row)).scalar()


def customer_day_series(log: DataFrame) -> DataFrame:
    """Per customer, its purchase days sorted ascending with each day's first and last time."""
    per_day = (
        log.where(F.col("date_key").isNotNull())
        .groupBy("contact_key", purchase_day(F.col("date_key")).alias("day"))
        .agg(F.min("date_key").alias("first_time"), F.max("date_key").alias("last_time"))
    )
    return per_day.groupBy("contact_key").agg(
        F.array_sort(F.collect_list(F.struct("day", "first_time", "last_time"))).alias("days")
    )


def _at_dates(series: DataFrame, schedule: DataFrame, date_field: str, known_only: bool = False) -> DataFrame:
    """One row per customer and schedule row, with the days before that row's date and after it.

    With ``known_only`` days from the scoring date on are left out, as they lie ahead of a weekly run.
    """
    x = series.withColumn("schedule", _schedule_column(schedule)).select("contact_key", "days", F.explode("schedule").alias("s"))
    at = F.col(f"s.{date_field}")
    before = F.filter("days", lambda d: d["day"] < at)
    after = F.filter("days", lambda d: (d["day"] >= at) & ((d["day"] < F.col("s.scoring_date")) | F.lit(not known_only)))
    return (
        x.select(
            "contact_key",
            F.col("s.cutoff").alias("cutoff"),
            F.col("s.horizon_days").alias("horizon_days"),
            F.col("s.scoring_date").alias("scoring_date"),
            before.alias("before"),
            after.alias("after"),
        )
        .where(F.size("before") > 0)
        .withColumn("recent_days", F.reverse(F.transform("before", lambda d: d["day"])))
        .withColumn("last_time", F.get("before", F.size("before") - 1)["last_time"])
        .withColumn("first_after", F.get("after", 0)["first_time"])
        .withColumn("first_day_after", F.get("after", 0)["day"])
    )


def training_tables_for_cutoffs(
    log: DataFrame,
    schedule: DataFrame,
    gap_fill: int = config.GAP_FILL,
    next_fill: int = config.NEXT_FILL,
) -> DataFrame:
    """The code-compatible training table of every scheduled cutoff, stacked."""
    return training_tables_from_series(customer_day_series(log), schedule, gap_fill, next_fill)


def training_tables_from_series(
    series: DataFrame,
    schedule: DataFrame,
    gap_fill: int = config.GAP_FILL,
    next_fill: int = config.NEXT_FILL,
    known_only: bool = False,
) -> DataFrame:
    """The stacked training tables from each customer's purchase days.

    With ``known_only`` purchases from a row's scoring date on decide no label, as in a run on that date.
    """
    x = _at_dates(series, schedule, "cutoff", known_only)
    next_day = F.extract(F.lit("DAY"), F.col("first_after") - F.col("last_time")).cast("int")
    return x.select(
        "cutoff",
        "contact_key",
        *compat_gap_columns(F.col("recent_days"), gap_fill),
        F.coalesce(next_day, F.lit(next_fill)).alias("next_purchase_day"),
        F.when(next_day <= F.col("horizon_days"), 1).otherwise(0).alias("purchase_next_week"),
    )


def scoring_features_for_dates(log: DataFrame, schedule: DataFrame, gap_fill: int = config.GAP_FILL) -> DataFrame:
    """The code-compatible scoring features at every scheduled scoring date, stacked."""
    x = _at_dates(customer_day_series(log), schedule, "scoring_date")
    return x.select("scoring_date", "contact_key", *compat_gap_columns(F.col("recent_days"), gap_fill))


def scoring_features_with_outcome(
    log: DataFrame, schedule: DataFrame, gap_fill: int = config.GAP_FILL
) -> DataFrame:
    """Scoring features at every scheduled scoring date, with what happened next."""
    return scoring_with_outcome_from_series(customer_day_series(log), schedule, gap_fill)


def scoring_with_outcome_from_series(
    series: DataFrame, schedule: DataFrame, gap_fill: int = config.GAP_FILL
) -> DataFrame:
    """Scoring features at every scheduled scoring date, with what happened next.

    ``bought_next_week`` is 1 when the customer bought in
    ``[scoring_date, scoring_date + horizon_days)``, the week the prediction
    is about. ``series`` has each customer's purchase days.
    """
    x = _at_dates(series, schedule, "scoring_date")
    end = F.date_add(F.col("scoring_date"), F.col("horizon_days"))
    bought = F.coalesce(F.col("first_day_after") < end, F.lit(False))
    return x.select(
        "cutoff",
        "scoring_date",
        "contact_key",
        *compat_gap_columns(F.col("recent_days"), gap_fill),
        bought.cast("int").alias("bought_next_week"),
    )


def label_balance(log: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per cutoff: customers with history and positives under both label definitions."""
    x = _at_dates(customer_day_series(log), schedule, "cutoff")
    next_day = F.extract(F.lit("DAY"), F.col("first_after") - F.col("last_time"))
    compat = F.coalesce(next_day <= F.col("horizon_days"), F.lit(False))
    window_end = F.date_add(F.col("cutoff"), F.col("horizon_days"))
    documented = F.coalesce(F.col("first_day_after") < window_end, F.lit(False))
    counts = x.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count(F.when(compat, 1)).alias("compat_positive"),
        F.count(F.when(documented, 1)).alias("documented_positive"),
        F.count(F.when(compat != documented, 1)).alias("n_disagree"),
    )
    return schedule.select("cutoff").join(counts, "cutoff", "left").fillna(0)


def feature_drift(
    log: DataFrame,
    schedule: DataFrame,
    features: tuple[str, ...] = config.COMPAT_FEATURES,
    accuracy: int = 10000,
) -> DataFrame:
    """Distribution of each model feature at every scheduled scoring date.

    One row per scoring date and feature: customers scored, mean, sample
    deviation and approximate median and 90th percentile. A shift between
    consecutive dates shows the scoring population drifting away from what the
    model was trained on. The features of all dates come from one pass over
    the log; the statistics are ordinary aggregates by date and feature.
    """
    snapshots = scoring_features_for_dates(log, schedule)
    long = snapshots.select(
        "scoring_date",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
        ).alias("f"),
    ).select("scoring_date", "f.feature", "f.value")
    return long.groupBy("scoring_date", "feature").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.percentile_approx("value", 0.5, accuracy).alias("p50"),
        F.percentile_approx("value", 0.9, accuracy).alias("p90"),
    )


def write_snapshots(snapshots: DataFrame, path: str, date_col: str = "scoring_date") -> None:
    """Write one snapshot folder per date; a rerun replaces only the dates it writes."""
    (
        snapshots.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def read_snapshots(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def run_training_tables_all_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_tables_for_cutoffs(read_log(spark, data_dir), read_table(spark, data_dir, "retrain_weeks"))


def run_scoring_features_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = scoring_features_for_dates(read_log(spark, data_dir), read_table(spark, data_dir, "retrain_weeks"))
    path = f"{run_dir(spark, 'scoring_snapshots')}/snapshots"
    write_snapshots(snapshots, path)
    return read_snapshots(spark, path, snapshots.columns)


def run_feature_drift_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_drift(read_log(spark, data_dir), read_table(spark, data_dir, "retrain_weeks"))


def run_label_balance_per_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_balance(read_log(spark, data_dir), read_table(spark, data_dir, "retrain_weeks"))


