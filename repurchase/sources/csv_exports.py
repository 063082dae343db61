"""Delivered semicolon-separated export files, stored one line per row.

A file is loaded whole or rejected whole. Lines are cleaned (a leading
byte-order mark and a trailing carriage return removed), split on ``;`` and
bound to columns by the names in the file's header line, whatever their order;
unknown columns are ignored and a missing ``transaction`` column gives nulls.

A data line is bad, for the first reason that applies, when it is

* ``blank``: empty after cleaning;
* ``field_count``: its field count differs from the header's;
* ``bad_key``: the customer key is empty or not a UUID spelling;
* ``bad_date``: a non-empty date not in one of the forms ``YYYY-MM-DD``,
  ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS`` or ``YYYYMMDD`` (or not a
  real calendar date);
* ``bad_number``: a non-empty measure that is not a decimal number, or too
  large for its column, or a quantity that isn't whole (``2.0`` is, ``2.5`` not).

The header row of each file is joined to its data lines on ``file_name``; a
very large file is a skewed key that adaptive execution splits. Per-file
status is an ordinary aggregate by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.functions.keys import canonical_key
from repurchase.session import run_dir, shared_dir
from repurchase.sources.tables import read_table
from repurchase.sources.transactions import online_flag

LOG_FIELDS = (
    "contact_key",
    "transaction",
    "date_key",
    "is_online",
    "core_quantity",
    "other_quantity",
    "core_revenue",
    "other_revenue",
)
MEASURES = ("core_quantity", "other_quantity", "core_revenue", "other_revenue")
REASONS = ("blank", "field_count", "bad_key", "bad_date", "bad_number")

# Accepted date_key texts: YYYY-MM-DD, YYYY-MM-DD HH:MM:SS, YYYY-MM-DDTHH:MM:SS, YYYYMMDD.
_DATE_FORMS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?|[0-9]{8})\z"
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
_WHOLE_NUMBER = r"^[+-]?([0-9]+([.]0*)?|[.]0+)\z"


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), r"\r\z", "")


def parse_date_text(text: Column) -> Column:
    """Zone-free timestamp of an accepted date text; null for any other text or
    for a date that does not exist. The digits of every accepted form read as
    year, month, day and optionally hour, minute and second."""
    digits = F.regexp_replace(text, "[^0-9]", "")

    def part(start: int, length: int) -> Column:
        return F.substring(digits, start, length).cast("int")

    def time_part(start: int) -> Column:
        return F.when(F.length(digits) > 8, part(start, 2)).otherwise(F.lit(0))

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), time_part(9), time_part(11), time_part(13))
    return F.when(text.rlike(_DATE_FORMS), ts)


def _measure(name: str) -> Column:
    """The typed value of a measure's text; null if it is no number that its column can hold.

    Quantities are whole numbers, with or without zeros after a point."""
    whole = name.endswith("quantity")
    value = F.col(name).try_cast("decimal(38,6)").try_cast("bigint" if whole else "decimal(18,2)")
    return F.when(F.col(name).rlike(_WHOLE_NUMBER if whole else _NUMBER), value)


def _empty_to_null(value: Column) -> Column:
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def bound_lines(lines: DataFrame) -> DataFrame:
    """All lines with their file's header, the raw field texts by name and a reason code.

    Columns: file_name, line_no, the eight log fields as text (null when empty
    or absent), ``reason`` (null for a good line and the header) and ``has_transaction``.
    """
    cleaned = lines.select("file_name", "line_no", clean_line(F.col("line")).alias("text"))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.split("text", ";", -1).alias("header")
    )
    data = cleaned.withColumn("fields", F.split("text", ";", -1))
    joined = data.join(headers, "file_name", "left")
    by_name = joined.select(
        "file_name",
        "line_no",
        "text",
        (F.col("header").isNull() | (F.size("fields") != F.size("header"))).alias("count_differs"),
        F.coalesce(F.array_contains("header", "transaction"), F.lit(False)).alias("has_transaction"),
        *[
            _empty_to_null(
                F.when(F.array_position("header", name) > 0, F.get("fields", (F.array_position("header", name) - 1).cast("int")))
            ).alias(name)
            for name in LOG_FIELDS
        ],
    )
    bad_number = F.lit(False)
    for m in MEASURES:
        bad_number = bad_number | (F.col(m).isNotNull() & _measure(m).isNull())
    checked = by_name.withColumns(
        {
            "key_ok": canonical_key(F.col("contact_key")).isNotNull(),
            "date_ok": F.col("date_key").isNull() | parse_date_text(F.col("date_key")).isNotNull(),
            "numbers_ok": ~bad_number,
        }
    )
    reason = (
        F.when(F.col("line_no") == 1, F.lit(None))
        .when(F.col("text") == "", "blank")
        .when(F.col("count_differs"), "field_count")
        .when(~F.col("key_ok"), "bad_key")
        .when(~F.col("date_ok"), "bad_date")
        .when(~F.col("numbers_ok"), "bad_number")
    )
    return checked.select(
        "file_name",
        "line_no",
        *LOG_FIELDS,
        reason.alias("reason"),
        "has_transaction",
    )


def export_rejects(lines: DataFrame) -> DataFrame:
    """Every bad data line with its reason."""
    return bound_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def _file_status(bound: DataFrame) -> DataFrame:
    """One aggregate by file; a file without a header line has a status too."""
    per_file = bound.groupBy("file_name").agg(
        F.count(F.when(F.col("line_no") > 1, 1)).alias("n_data_lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.struct("line_no", "reason"))).alias("first_bad"),
        F.max("has_transaction").alias("has_transaction"),
    )
    return per_file.select(
        "file_name",
        "n_data_lines",
        F.col("first_bad").isNull().alias("accepted"),
        F.col("first_bad.line_no").alias("first_bad_line"),
        F.col("first_bad.reason").alias("first_reason"),
        "has_transaction",
    )


def _accepted(bound: DataFrame, status: DataFrame) -> DataFrame:
    good = bound.where(F.col("line_no") > 1).join(status.where(F.col("accepted")).select("file_name"), "file_name", "left_semi")
    ts = parse_date_text(F.col("date_key"))
    cq, oq, cr, orv = map(_measure, MEASURES)
    return good.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        canonical_key(F.col("contact_key")).alias("contact_key"),
        F.col("transaction"),
        ts.alias("date_key"),
        online_flag(F.col("is_online")).alias("is_online"),
        cq.alias("core_quantity"),
        oq.alias("other_quantity"),
        cr.alias("core_revenue"),
        orv.alias("other_revenue"),
        F.try_add(cq, oq).alias("total_quantity"),
        (cr + orv).alias("total_revenue"),
    )


def export_file_status(lines: DataFrame) -> DataFrame:
    """One row per file: data lines, accepted or not, first bad line and reason, transaction column."""
    return _file_status(bound_lines(lines))


def accepted_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every file without a bad line, with file name and line number."""
    bound = bound_lines(lines)
    return _accepted(bound, _file_status(bound))


def load_exports(lines: DataFrame, table_path: str, status_path: str) -> DataFrame:
    """Validate every file, record each file's status, append accepted rows to the typed table.

    Lines are parsed and checked once: the checked lines are checkpointed to
    the shared folder, the status table is written from them, and the accepted
    rows are taken from them by a semi-join with the accepted files.
    """
    shared_dir(lines.sparkSession)
    bound = bound_lines(lines).checkpoint(eager=True)
    _file_status(bound).write.mode("overwrite").parquet(status_path)
    status = lines.sparkSession.read.parquet(status_path)
    _accepted(bound, status).write.mode("append").parquet(table_path)
    return lines.sparkSession.read.parquet(table_path)


def run_load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "load_csv_exports")
    return load_exports(read_table(spark, data_dir, "export_lines"), f"{out}/typed_log", f"{out}/file_status")


def run_csv_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "csv_export_rejects")
    export_rejects(read_table(spark, data_dir, "export_lines")).write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def run_export_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "export_file_status")
    export_file_status(read_table(spark, data_dir, "export_lines")).write.mode("overwrite").parquet(f"{out}/status")
    return spark.read.parquet(f"{out}/status")
