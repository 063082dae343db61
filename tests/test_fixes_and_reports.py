"""Bad input, stored state and reports, on rows made up for these tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from repurchase.operators.backtest import label_balance
from repurchase.operators.gap_series import return_curve
from repurchase.plans import models, predict
from repurchase.sources import csv_exports, csv_files, transactions

KEY = "00000000-0000-4000-8000-00000000000{}"
RAW = "contact_key string, transaction string, date_key timestamp_ntz, is_online string, core_quantity long, other_quantity long, core_revenue decimal(18,2), other_revenue decimal(18,2), received_at timestamp_ntz"


def raw_row(customer, day, transaction=None, quantity=1, received=dt.datetime(2021, 1, 4), key=None):
    when = dt.datetime.fromisoformat(day) if day else None
    return (key or KEY.format(customer), transaction, when, "Y", quantity, 0, None, None, received)


def typed(spark, rows):
    return transactions.type_log(spark.createDataFrame(rows, RAW))


def test_key_longer_than_any_limit_is_checked_to_its_end(spark):
    key = "urn:uuid:" + "{" * (1 << 20) + KEY.format(1) + "zz"
    with pytest.raises(Exception, match="invalid"):
        typed(spark, [raw_row(1, "2021-01-01", key=key)]).collect()


def test_failed_load_keeps_the_earlier_table(spark, tmp_path):
    good = spark.createDataFrame([raw_row(1, "2021-01-01")], RAW)
    transactions.write_typed_log(good, str(tmp_path / "log"))
    with pytest.raises(ValueError):
        transactions.write_typed_log(spark.createDataFrame([raw_row(1, "2021-01-01", key="xyz")], RAW), str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "log")).count() == 1


def test_one_bad_number_rejects_its_own_file_only(spark):
    header = "contact_key;date_key;core_quantity"
    lines = [("a", 1, header), ("a", 2, f"{KEY.format(1)};2021-12-01;3"), ("b", 1, header), ("b", 2, f"{KEY.format(1)};2021-12-01;{'9' * 20}"),
             ("c", 1, header), ("c", 2, f"{KEY.format(1)};2021-12-01;1 "), ("d", 2, "no header"), ("e", 1, header), ("e", 2, f"{KEY.format(1)};2021-12-01 ;1")]
    lines = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    status = {r["file_name"]: (r["accepted"], r["first_reason"]) for r in csv_exports.export_file_status(lines).collect()}
    assert status == {"a": (True, None), "b": (False, "bad_number"), "c": (False, "bad_number"), "d": (False, "field_count"), "e": (False, "bad_date")}
    assert [r["core_quantity"] for r in csv_exports.accepted_rows(lines).collect()] == [3]


def test_quantities_are_whole_numbers(spark, tmp_path):
    header, texts = "contact_key;date_key;core_quantity;core_revenue", ["2.0", "2.", "-3", "+.0", "", "2.5", "0.0000001", "1e3", "."]
    lines = [(text, n, line) for text in texts for n, line in ((1, header), (2, f"{KEY.format(1)};2021-12-01;{text};2.5"))]
    lines = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert {r["file_name"]: r["core_quantity"] for r in csv_exports.accepted_rows(lines).collect()} == {"2.0": 2, "2.": 2, "-3": -3, "+.0": 0, "": None}
    assert {r["file_name"] for r in csv_exports.export_rejects(lines).where("reason = 'bad_number'").collect()} == {"2.5", "0.0000001", "1e3", "."}

    (tmp_path / "good.csv").write_text(f"{header}\n{KEY.format(1)};2021-12-01;2.0;2.5\n")
    assert csv_files.run_import_log(spark, str(tmp_path)).first()["core_quantity"] == 2
    (tmp_path / "bad.csv").write_text(f"{header}\n{KEY.format(1)};2021-12-01;2.5;2.5\n")
    with pytest.raises(Exception, match="core_quantity is not a whole number: 2.5"):
        csv_files.run_import_log(spark, str(tmp_path))


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"contact_key;date_key;is_online;core_quantity;other_quantity\n{KEY.format(1)};2021-12-01;Y;1;9\n")
    (tmp_path / "b.csv").write_text(f"other_quantity;core_quantity;is_online;date_key;contact_key\n9;1;Y;2021-12-01;{KEY.format(1)}\n")
    rows = csv_files.read_transaction_csv(spark, str(tmp_path)).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0]["core_quantity"] == 1


def test_cutoff_without_customers_has_a_row_of_zeros(spark):
    schedule = spark.createDataFrame([(dt.date(2019, 1, 7), 7, dt.date(2019, 1, 14)), (dt.date(2021, 1, 11), 7, dt.date(2021, 1, 18))], "cutoff date, horizon_days int, scoring_date date")
    rows = label_balance(typed(spark, [raw_row(1, "2021-01-05"), raw_row(1, "2021-01-12")]), schedule).orderBy("cutoff").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0), (1, 1, 1, 0)]


def test_split_hash_runs_on_customers_not_on_log_rows(spark, sf001):
    from repurchase.operators.features import training_table

    folds = models.kfold_assign(training_table(transactions.read_log(spark, sf001)))
    plan = folds._jdf.queryExecution().executedPlan().toString()
    assert "md5" in plan.lower() and "parquet" not in plan.lower()


def test_forest_does_not_depend_on_the_number_of_cores(spark):
    rows = spark.range(400).select(F.format_string("%032x", "id").alias("contact_key"), (F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 3 == 0).cast("int").alias(models.LABEL))
    parts = [models.balanced(rows.repartition(n)).select("contact_key", F.spark_partition_id()).collect() for n in (1, 5)]
    assert parts[0] == parts[1]


def test_corrected_log_keeps_the_last_version_whole(spark):
    late = dt.datetime(2021, 2, 1)
    rows = [raw_row(1, "2021-01-01", "t1", 5), raw_row(1, "2021-01-01", "t1", None, late), raw_row(1, "2021-01-01", "t1", 5), raw_row(2, "2021-01-01"), raw_row(2, "2021-01-01")]
    kept = transactions.corrected_transactions(typed(spark, rows)).orderBy("contact_key").collect()
    assert [(r["transaction"], r["core_quantity"]) for r in kept] == [("t1", None), (None, 1), (None, 1)]


def test_return_curve_counts_open_waits(spark):
    # Customer 1 waits 2 and 3 days, then 5 open ones; customer 2 waits 4 open days.
    rows = [raw_row(1, "2021-01-01"), raw_row(1, "2021-01-03"), raw_row(1, "2021-01-06"), raw_row(2, "2021-01-07"), raw_row(2, None)]
    curve = return_curve(typed(spark, rows), before=dt.date(2021, 1, 12)).orderBy("days").collect()
    assert [tuple(r)[:3] for r in curve] == [(2, 4, 1), (3, 3, 1)]
    assert [r["share_returned"] for r in curve] == pytest.approx([0.25, 0.5])


def test_lift_groups_share_out_all_held_out_customers(spark):
    rows = spark.range(600).select(F.format_string("%032x", "id").alias("contact_key"), (F.col("id") % 10).cast("double").alias("x"), (F.col("id") % 10 > 6).cast("int").alias(models.LABEL))
    parts = models.targeting_lift(rows, features=("x",)).orderBy("group_no").collect()
    sizes = [r["n_customers"] for r in parts]
    assert len(parts) == 10 and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    assert sum(r["lift"] * r["n_customers"] for r in parts) == pytest.approx(sum(sizes))
    assert parts[0]["buyer_rate"] == 1 and parts[-1]["buyer_rate"] == 0


def test_weekly_run_takes_in_whole_files_only(spark, sf01, tmp_path):
    header = "date_key;contact_key"
    lines = [("good", 1, header), ("good", 2, f"2021-12-30;{KEY.format(1)}"), ("bad", 1, header), ("bad", 2, f"2021-12-30;{KEY.format(2)}"), ("bad", 3, "")]
    lines = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    log = transactions.read_log(spark, sf01)
    found = predict.weekly_production_run(log, lines, str(tmp_path), dt.date(2021, 12, 27), dt.date(2022, 1, 3))
    customers = log.where("date_key < timestamp_ntz'2022-01-03'").select("contact_key").distinct().count()
    assert found.count() == found.select("contact_key").distinct().count() == customers + 1
    assert found.where(F.col("contact_key") == KEY.format(1)).count() == 1
    metrics = json.loads(spark.read.text(str(tmp_path / "metrics.json")).first()[0])
    means = metrics["mean_accuracies"]
    assert set(means) == set(models.MODEL_ORDER) and means[metrics["model"]] == max(means.values())
    assert [r["model"] for r in found.select("model").distinct().collect()] == [metrics["model"]]
    assert {r["first_reason"] for r in spark.read.parquet(str(tmp_path / "file_status")).collect()} == {None, "blank"}
