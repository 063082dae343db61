"""The command line runs a job and writes its result."""

import datetime as dt
import os

import pytest

from repurchase.__main__ import main
from repurchase.jobs import JOBS
from repurchase.sources.csv_files import read_raw_csv


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert "training_table" in capsys.readouterr().out.split()


def test_runs_a_job(spark, data_root, tmp_path):
    out = str(tmp_path / "weekly")
    assert main(["weekly_sales", os.path.join(data_root, "sf0.001"), out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["week_start", "total_quantity", "total_revenue"]
    assert back.count() > 0


def test_jobs_run_from_text_files_at_chosen_dates(spark, tmp_path):
    # Purchases made up for this test, in files with different column orders.
    key = "00000000-0000-4000-8000-000000000001"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"contact_key;date_key;is_online\n{key};2021-11-01;Y\n{key};2021-11-05;N\n")
    (tmp_path / "in" / "b.csv").write_text(f"date_key;is_online;contact_key\n2021-11-09;N;{key}\n")
    tables = f"{tmp_path}/tables"
    assert main(["import_log", f"{tmp_path}/in", f"{tables}/purchase_log.parquet"]) == 0
    assert {r["is_online"] for r in spark.read.parquet(f"{tables}/purchase_log.parquet").collect()} == {"Y", "N"}
    assert main(["training_table", tables, f"{tmp_path}/out", "--cutoff", "2021-11-08"]) == 0
    row = spark.read.parquet(f"{tmp_path}/out").collect()[0]
    assert (row["day_difference"], row["next_purchase_day"], row["purchase_next_week"]) == (4, 4, 1)
    assert main(["next_purchase_days", tables, f"{tmp_path}/next", "--cutoff", "2021-11-02"]) == 0
    assert spark.read.parquet(f"{tmp_path}/next").collect()[0]["first_purchase_date"] == dt.datetime(2021, 11, 5)

    (tmp_path / "in" / "c.csv").write_text("contact_key;date_key\nno key;2021-11-09\n")
    with pytest.raises(ValueError, match="invalid customer key"):
        main(["import_log", f"{tmp_path}/in", f"{tables}/purchase_log.parquet"])
    assert spark.read.parquet(f"{tables}/purchase_log.parquet").count() == 3


def test_refuses_dates_that_a_job_does_not_take(tmp_path):
    with pytest.raises(SystemExit):
        main(["weekly_sales", str(tmp_path), str(tmp_path / "out"), "--cutoff", "2021-11-08"])


def test_every_job_has_a_function():
    assert all(callable(f) for f in JOBS.values())


def test_import_takes_quoted_headers_and_names_files_without_keys(spark, tmp_path):
    # Purchases made up for this test.
    key = "00000000-0000-4000-8000-000000000001"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"contact_key;date_key\n{key};2021-11-01\n")
    (tmp_path / "in" / "b.csv").write_text(f'"date_key";"contact_key"\n"2021-11-09";"{key}"\n')
    assert main(["import_log", f"{tmp_path}/in", f"{tmp_path}/log"]) == 0
    assert {r["date_key"].day for r in spark.read.parquet(f"{tmp_path}/log").collect()} == {1, 9}
    (tmp_path / "in" / "c.csv").write_text(f"customer;date_key\n{key};2021-11-10\n")
    with pytest.raises(ValueError, match="c.csv"):
        read_raw_csv(spark, f"{tmp_path}/in")
