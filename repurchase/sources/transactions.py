"""The typed transaction log.

The raw log lands as text-ish columns: customer keys in many spellings, a free
text online flag, and separate core and other measures. Typing it gives the one
shape every other job reads:

* ``contact_key``: the canonical key; an invalid key fails the job;
* ``date_key`` and ``received_at``: zone-free timestamps, null dates kept;
* ``is_online``: true only for the exact text ``Y``;
* ``total_quantity`` and ``total_revenue``: core plus other, null when either
  part is null.

Typing is a single projection with no shuffle, so it fuses into whatever scan
and aggregate follows it.
"""

from __future__ import annotations

from pyspark.errors import PySparkValueError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.functions.keys import is_valid_key, with_canonical_key
from repurchase.session import run_dir
from repurchase.sources.tables import read_table

TYPED_COLUMNS = (
    "contact_key",
    "transaction",
    "date_key",
    "is_online",
    "core_quantity",
    "other_quantity",
    "core_revenue",
    "other_revenue",
    "total_quantity",
    "total_revenue",
    "received_at",
)


def online_flag(raw: Column) -> Column:
    """True only for the exact text 'Y'; 'y', 'YES', 'Y ', empty and null are false."""
    return raw.eqNullSafe("Y")


def type_log(raw: DataFrame, validate_keys: bool = True) -> DataFrame:
    """Type a raw log; with ``validate_keys`` an invalid key fails the job when evaluated."""
    raw = with_canonical_key(raw, "contact_key", validate_keys)
    core_q = F.col("core_quantity").cast("bigint")
    other_q = F.col("other_quantity").cast("bigint")
    core_r = F.col("core_revenue").cast("decimal(18,2)")
    other_r = F.col("other_revenue").cast("decimal(18,2)")
    received = F.col("received_at").cast("timestamp_ntz") if "received_at" in raw.columns else F.lit(None).cast("timestamp_ntz")
    return raw.select(
        F.col("contact_key"),
        F.col("transaction").cast("string").alias("transaction"),
        F.col("date_key").cast("timestamp_ntz").alias("date_key"),
        online_flag(F.col("is_online")).alias("is_online"),
        core_q.alias("core_quantity"),
        other_q.alias("other_quantity"),
        core_r.alias("core_revenue"),
        other_r.alias("other_revenue"),
        (core_q + other_q).alias("total_quantity"),
        (core_r + other_r).alias("total_revenue"),
        received.alias("received_at"),
    )


def read_log(spark: SparkSession, data_dir: str, validate_keys: bool = True) -> DataFrame:
    """The typed ``purchase_log`` table of ``data_dir``."""
    return type_log(read_table(spark, data_dir, "purchase_log"), validate_keys)


def assert_valid_keys(raw: DataFrame) -> None:
    """Fail fast when any raw key is invalid; reads only the key column."""
    bad = raw.select("contact_key").where(~is_valid_key(F.col("contact_key"))).limit(1).collect()
    if bad:
        raise PySparkValueError(f"invalid customer key: {bad[0]['contact_key']!r}")


def write_typed_log(raw: DataFrame, path: str) -> None:
    """Validate every key, then write the typed log as a Parquet table at ``path``.

    Keys are checked first, as the write removes the table that it replaces: an
    invalid key leaves an earlier table as it is.
    """
    assert_valid_keys(raw)
    type_log(raw, validate_keys=True).write.mode("overwrite").parquet(path)


def load_transactions(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Type the ``purchase_log`` table of ``data_dir``, write it to ``table_path`` and read it back.

    One invalid key fails the job before anything is written.
    """
    write_typed_log(read_table(spark, data_dir, "purchase_log"), table_path)
    return spark.read.parquet(table_path).select(*TYPED_COLUMNS)


def corrected_transactions(tx: DataFrame) -> DataFrame:
    """Each transaction once, as the whole row that arrived last; rows without an id all stay.

    Of different rows that arrived together the greatest is kept, comparing columns in order.
    """
    version = F.struct("received_at", *[c for c in TYPED_COLUMNS if c != "received_at"])
    lone = F.when(F.col("transaction").isNull(), F.monotonically_increasing_id())  # a group of its own for each row without an id
    latest = tx.withColumn("lone", lone).groupBy("transaction", "lone").agg(F.max(version).alias("row"))
    return latest.select("row.*").select(*TYPED_COLUMNS)


def run_corrected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log without repeated, re-sent and superseded rows, so that they don't inflate sales."""
    path = f"{run_dir(spark, 'corrected_transactions')}/log"
    corrected_transactions(read_log(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def run_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_transactions(spark, data_dir, f"{run_dir(spark, 'load_transactions')}/typed_log")
