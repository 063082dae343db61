"""Customers reached in any range of weeks, from one small summary for each week.

A summary is a sketch of the week's customers. Sketches of several weeks merge into that of
their union, in which a customer counts once, so the log isn't needed again. They are kept as
a change log: a delivery adds new versions for the weeks that it has rows for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.functions.dates import week_start
from repurchase.session import run_dir
from repurchase.sources.change_log import append_changes, current_rows
from repurchase.sources.transactions import read_log

SKETCH_BITS = 14  # 16 KB a week; estimates are off by 0.8 % on average
WINDOWS = (4, 13, 52)
SUMMARIES = ["week_start"], ["customers"], "week_start date, customers binary"


def week_summaries(tx: DataFrame) -> DataFrame:
    """Per week with dated rows: ``week_start`` and the sketch ``customers``."""
    dated = tx.where(F.col("date_key").isNotNull())
    return dated.groupBy(week_start(F.col("date_key")).alias("week_start")).agg(F.hll_sketch_agg("contact_key", F.lit(SKETCH_BITS)).alias("customers"))


def add_to_summaries(spark: SparkSession, path: str, batch_id: int, delivery: DataFrame) -> None:
    """Merge ``delivery`` into the stored summaries of its weeks; others are left alone.

    Rows that come again, in this or another batch, change nothing.
    """
    fresh = week_summaries(delivery)
    stored = stored_summaries(spark, path, batch_id).join(fresh.select("week_start"), "week_start", "left_semi")
    merged = stored.unionByName(fresh).groupBy("week_start").agg(F.hll_union_agg("customers").alias("customers"))
    append_changes(merged, batch_id, path)


def stored_summaries(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    return current_rows(spark, path, *SUMMARIES, before_batch)


def customers_between(summaries: DataFrame, first_week: object, last_week: object) -> float:
    """The estimated number of customers who bought in the weeks from ``first_week`` to ``last_week``."""
    inside = summaries.where(F.col("week_start").between(F.lit(first_week), F.lit(last_week)))
    return float(inside.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0)


def trailing_active_customers(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Per summarised week and window: the estimated customers of that week and the ``window_weeks`` - 1 before it."""
    ends = summaries.select(F.col("week_start").alias("end"), F.explode(F.array(*map(F.lit, windows))).alias("window_weeks"))
    inside = (F.col("week_start") <= F.col("end")) & (F.col("week_start") > F.date_sub("end", F.col("window_weeks") * 7))
    merged = ends.join(summaries, inside).groupBy("end", "window_weeks").agg(F.hll_union_agg("customers").alias("customers"))  # a row for each week on either side
    return merged.select(F.col("end").alias("week_start"), "window_weeks", F.hll_sketch_estimate("customers").cast("double").alias("n_customers_est"))


def run_trailing_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers bought in the last 4, 13 and 52 weeks, to see whether the base grows or shrinks."""
    path = f"{run_dir(spark, 'trailing_active_customers')}/summaries"
    add_to_summaries(spark, path, 0, read_log(spark, data_dir))
    return trailing_active_customers(stored_summaries(spark, path))
