"""Reading a transaction log delivered as ``;``-separated text files with a header.

Columns are bound by their header names, never by position: every field is
read as text and then typed by name, so files with reordered or extra columns
load correctly and a missing ``transaction`` or ``received_at`` column gives
nulls. Dates may be ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS``,
``YYYY-MM-DDTHH:MM:SS`` or ``YYYYMMDD``; empty text is null. Any other date text
fails the job, as do an invalid customer key and a quantity that isn't a whole number.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.session import materialized
from repurchase.sources.csv_exports import clean_line, parse_date_text
from repurchase.sources.transactions import assert_valid_keys, type_log


def _checked_date(text):
    parsed = parse_date_text(text)
    bad = text.isNotNull() & (text != "") & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("invalid date: "), text))).otherwise(parsed)


def _checked_quantity(text: Column, name: str) -> Column:
    value = text.cast("decimal(38,18)")
    broken = F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), text))
    return F.when(value != F.floor(value), broken).otherwise(value.cast("bigint")).alias(name)


def read_transaction_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed log from ``;``-separated files with a header row at ``path``."""
    return type_log(read_raw_csv(spark, path), validate_keys=True)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The columns of the ``purchase_log`` table from ``;``-separated files with a header row at ``path``.

    Files are read in groups of one header, as Spark binds all files of a read to the first one's.
    A file without a ``contact_key`` column fails the job; files without any text are passed over.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    lines = lines.withColumn("row", F.monotonically_increasing_id()).where(F.trim(clean_line(F.col("value"))) != "")
    first = lines.groupBy("file").agg(F.min_by(clean_line(F.col("value")), F.struct("block", "row")).alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_set("file")).alias("files")).collect()
    if not groups:
        raise ValueError(f"no file with a contact_key column at {path}")
    lacking = [file for row in groups if "contact_key" not in next(csv.reader([row["header"]], delimiter=";")) for file in row["files"]]
    if lacking:
        raise ValueError(f"no contact_key column in {', '.join(sorted(lacking))}")
    return reduce(DataFrame.unionByName, [_read_group(spark, row["files"]) for row in groups])


def _read_group(spark: SparkSession, files: list[str]) -> DataFrame:
    raw = spark.read.option("sep", ";").option("header", True).option("inferSchema", False).csv(files)
    present = set(raw.columns)

    def text(name):
        col = F.col(f"`{name}`") if name in present else F.lit(None).cast("string")
        return F.when(col == "", F.lit(None).cast("string")).otherwise(col)

    return raw.select(
        text("contact_key").alias("contact_key"),
        text("transaction").alias("transaction"),
        _checked_date(text("date_key")).alias("date_key"),
        text("is_online").alias("is_online"),
        _checked_quantity(text("core_quantity"), "core_quantity"),
        _checked_quantity(text("other_quantity"), "other_quantity"),
        text("core_revenue").cast("decimal(18,2)").alias("core_revenue"),
        text("other_revenue").cast("decimal(18,2)").alias("other_revenue"),
        _checked_date(text("received_at")).alias("received_at"),
    )


def run_import_log(spark: SparkSession, files_dir: str) -> DataFrame:
    """The ``purchase_log`` table from the ``;``-separated files in ``files_dir``.

    All values and keys are checked before the table is returned, so that bad files
    never replace an earlier table.
    """
    raw = materialized(read_raw_csv(spark, files_dir))
    assert_valid_keys(raw)
    return raw
