"""Audits of the raw log: key spellings, online-flag texts, data-quality
counts, repeated transactions and late deliveries.

These read the log as stored, before typing, because they measure what typing
cleans up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repurchase.functions.dates import week_start
from repurchase.functions.keys import canonical_key, checked_key, is_valid_key
from repurchase.sources.tables import read_table
from repurchase.sources.transactions import online_flag, read_log

def _rows():
    return F.count(F.lit(1))
_RAW_COLUMNS = (
    "contact_key",
    "transaction",
    "date_key",
    "is_online",
    "core_quantity",
    "other_quantity",
    "core_revenue",
    "other_revenue",
    "received_at",
)
_NULL_CHECKED = (
    "transaction",
    "date_key",
    "is_online",
    "core_quantity",
    "other_quantity",
    "core_revenue",
    "other_revenue",
)
_MEASURES = ("core_quantity", "other_quantity", "core_revenue", "other_revenue")


def customer_key_spellings(raw: DataFrame) -> DataFrame:
    """Each distinct raw key text, its canonical key, its rows and its sibling spellings."""
    spellings = raw.groupBy(F.col("contact_key").alias("raw_key")).agg(_rows().alias("n_rows"))
    keyed = spellings.withColumn("canonical_key", checked_key(F.col("raw_key")))
    siblings = Window.partitionBy("canonical_key")
    return keyed.select(
        "raw_key", "canonical_key", "n_rows", F.count(F.lit(1)).over(siblings).alias("n_spellings")
    )


def online_flag_values(raw: DataFrame) -> DataFrame:
    """Each distinct raw online-flag text, what the strict rule makes of it, and its rows."""
    return raw.groupBy(F.col("is_online").alias("raw_value")).agg(_rows().alias("n_rows")).select(
        "raw_value", online_flag(F.col("raw_value")).alias("is_online"), "n_rows"
    )


def log_quality_report(raw: DataFrame) -> DataFrame:
    """Fourteen data-quality counts over the raw log, one row per check.

    The log is first grouped by all its columns, which gives the distinct rows
    and their multiplicities in one shuffle (repeats collapse map-side); every
    count is then a weighted sum over the distinct rows.
    """
    distinct = raw.groupBy(*_RAW_COLUMNS).agg(_rows().alias("_m"))
    m = F.col("_m")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, m).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    key = F.col("contact_key")
    valid = is_valid_key(key)
    flag = F.col("is_online")
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in _MEASURES])
    checks = [
        ("rows", F.coalesce(F.sum(m), F.lit(0)).cast("bigint")),
        *[(f"null_{c}", weighted(F.col(c).isNull())) for c in _NULL_CHECKED],
        ("exact_repeat_rows", F.coalesce(F.sum(m - 1), F.lit(0)).cast("bigint")),
        ("invalid_key", weighted(~valid)),
        ("noncanonical_key", weighted(valid & (key != canonical_key(key)))),
        ("flag_not_y_or_n", weighted(flag.isNotNull() & ~flag.isin("Y", "N"))),
        ("negative_measure", weighted(negative)),
        ("date_after_received", weighted(F.col("date_key") > F.col("received_at"))),
    ]
    wide = distinct.agg(*[expr.alias(name) for name, expr in checks])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("n")) for name, _ in checks])
    ).alias("c")
    return wide.select(stacked).select("c.check_name", "c.n")


def duplicate_transactions(log: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows, with distinct versions and arrival times.

    Counted in two aggregates, first by id and version, then by id, so no
    buffer ever holds a list of versions, however many copies an id has.
    """
    version = ["contact_key", "date_key", "is_online", "core_quantity", "other_quantity", "core_revenue", "other_revenue"]
    per_version = (
        log.where(F.col("transaction").isNotNull())
        .groupBy("transaction", *version)
        .agg(_rows().alias("n"), F.min("received_at").alias("lo"), F.max("received_at").alias("hi"))
    )
    return (
        per_version.groupBy("transaction")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            _rows().alias("n_versions"),
            F.min("lo").alias("first_received"),
            F.max("hi").alias("last_received"),
        )
        .where(F.col("n_rows") >= 2)
    )


def late_rows_per_week(raw: DataFrame) -> DataFrame:
    """Per weekly delivery: rows, undated rows, rows for weeks before the previous
    one, and rows dated after their own arrival."""
    delivery = week_start(F.col("received_at"))
    sales = week_start(F.col("date_key"))
    late = F.col("date_key").isNotNull() & (F.datediff(delivery, sales) > 7)
    return raw.groupBy(delivery.alias("delivery_week")).agg(
        _rows().alias("n_rows"),
        F.count(F.when(F.col("date_key").isNull(), 1)).alias("n_null_date"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(F.col("date_key") > F.col("received_at"), 1)).alias("n_future"),
    )


def run_customer_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_key_spellings(read_table(spark, data_dir, "purchase_log"))


def run_online_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_flag_values(read_table(spark, data_dir, "purchase_log"))


def run_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_quality_report(read_table(spark, data_dir, "purchase_log"))


def run_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_transactions(read_log(spark, data_dir))


def run_late_rows_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows_per_week(read_table(spark, data_dir, "purchase_log"))
