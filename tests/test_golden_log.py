"""A 21-row log with known answers for both feature definitions.

The rows are made up for the test. They cover unsorted input, same-day
repeats, a lower-case online flag, null measures, a purchase exactly at the
cutoff after a long pause, elapsed versus calendar days, a customer first seen
after the cutoff, two spellings of one key, a true gap of 99 days and a
purchase exactly at the scoring date.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from repurchase.operators import features, profiles, weekly
from repurchase.sources.transactions import type_log

RAW = """aaaaaaaa-0000-0000-0000-000000000000;2021-12-28 00:00:00;Y;1;0;10.00;0.00
aaaaaaaa-0000-0000-0000-000000000000;2021-11-01 00:00:00;N;2;1;20.00;1.50
aaaaaaaa-0000-0000-0000-000000000000;2021-12-01 00:00:00;N;1;0;10.00;0.00
aaaaaaaa-0000-0000-0000-000000000000;2021-12-10 00:00:00;N;1;1;10.00;1.50
aaaaaaaa-0000-0000-0000-000000000000;2021-12-17 00:00:00;Y;3;0;30.00;0.00
aaaaaaaa-0000-0000-0000-000000000000;2021-12-22 09:00:00;Y;1;0;10.00;0.00
aaaaaaaa-0000-0000-0000-000000000000;2021-12-22 18:00:00;y;2;1;20.00;1.50
bbbbbbbb-0000-0000-0000-000000000000;2021-06-15 00:00:00;;1;;10.00;
cccccccc-0000-0000-0000-000000000000;2021-11-20 00:00:00;N;1;0;10.00;0.00
cccccccc-0000-0000-0000-000000000000;2021-12-01 00:00:00;N;2;0;20.00;0.00
cccccccc-0000-0000-0000-000000000000;2021-12-27 00:00:00;N;3;0;30.00;0.00
dddddddd-0000-0000-0000-000000000000;2021-12-05 00:00:00;Y;1;0;10.00;0.00
dddddddd-0000-0000-0000-000000000000;2021-12-12 00:00:00;Y;1;0;10.00;0.00
dddddddd-0000-0000-0000-000000000000;2021-12-19 18:00:00;Y;1;0;10.00;0.00
dddddddd-0000-0000-0000-000000000000;2021-12-27 09:00:00;Y;1;0;10.00;0.00
eeeeeeee-0000-0000-0000-000000000000;2021-12-30 00:00:00;N;4;1;40.00;1.50
ffffffff-0000-0000-0000-000000000000;2021-09-12 00:00:00;N;1;0;10.00;0.00
{FFFFFFFF000000000000000000000000};2021-12-20 00:00:00;N;5;;50.00;0.00
ffffffff-0000-0000-0000-000000000000;2021-12-28 00:00:00;N;2;1;20.00;1.50
99999999-0000-0000-0000-000000000000;2021-12-26 00:00:00;N;1;0;10.00;0.00
99999999-0000-0000-0000-000000000000;2022-01-03 00:00:00;N;1;0;10.00;0.00"""

SCHEMA = (
    "contact_key string, transaction string, date_key timestamp_ntz, is_online string, core_quantity bigint, "
    "other_quantity bigint, core_revenue decimal(18,2), other_revenue decimal(18,2), received_at timestamp_ntz"
)


def _value(text, kind):
    if text == "":
        return None
    return {"ts": lambda t: dt.datetime.fromisoformat(t), "int": int, "dec": Decimal, "str": str}[kind](text)


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for i, line in enumerate(RAW.splitlines()):
        k, d, flag, cq, oq, cr, orv = line.split(";")
        rows.append(
            (k, f"t{i}", _value(d, "ts"), _value(flag, "str"), _value(cq, "int"), _value(oq, "int"),
             _value(cr, "dec"), _value(orv, "dec"), dt.datetime(2022, 1, 10))
        )
    return type_log(spark.createDataFrame(rows, SCHEMA))


def _by_customer(df, cols):
    return {r["contact_key"][0]: tuple(r[c] for c in cols) for r in df.collect()}


def test_compat_training_table(log):
    cols = ["day_difference", "day_difference_2", "day_difference_3", "day_difference_mean",
            "day_difference_std", "next_purchase_day", "purchase_next_week"]
    got = _by_customer(features.training_table(log), cols)
    assert got == {
        "9": (99, 99, 99, 99.0, 99.0, 8, 0),
        "a": (5, 12, 12, 5.0, 99.0, 5, 1),
        "b": (99, 99, 99, 99.0, 99.0, 999, 0),
        "c": (11, 99, 99, 11.0, 99.0, 26, 0),
        "d": (7, 14, 14, 7.0, 99.0, 7, 1),
        "f": (99, 99, 99, 99.0, 99.0, 8, 0),
    }


def test_documented_training_table(log):
    cols = ["last_purchase_day", "gap_1", "gap_2", "gap_3", "gap_mean", "gap_std", "purchase_next_week"]
    got = _by_customer(features.documented_training_table(log), cols)
    assert got == {
        "9": (dt.date(2021, 12, 26), 99, 99, 99, 99.0, 99.0, 0),
        "a": (dt.date(2021, 12, 22), 5, 7, 9, 7.0, 2.0, 1),
        "b": (dt.date(2021, 6, 15), 99, 99, 99, 99.0, 99.0, 0),
        "c": (dt.date(2021, 12, 1), 11, 99, 99, 11.0, 99.0, 1),
        "d": (dt.date(2021, 12, 19), 7, 7, 99, 7.0, 0.0, 1),
        "f": (dt.date(2021, 12, 20), 99, 99, 99, 99.0, 99.0, 1),
    }


def test_compat_scoring_features(log):
    cols = ["day_difference", "day_difference_2", "day_difference_3", "day_difference_mean", "day_difference_std"]
    got = _by_customer(features.scoring_features(log), cols)
    assert got == {
        "9": (99, 99, 99, 99.0, 99.0),
        "a": (6, 11, 11, 6.0, 99.0),
        "b": (99, 99, 99, 99.0, 99.0),
        "c": (26, 37, 37, 26.0, 99.0),
        "d": (8, 15, 15, 8.0, 99.0),
        "e": (99, 99, 99, 99.0, 99.0),
        "f": (8, 107, 107, 8.0, 99.0),
    }


def test_profiles(log):
    got = _by_customer(profiles.customer_profiles(log), ["n_transactions", "avg_quantity", "span_days"])
    assert {k: (n, None if q is None else round(q, 6), s) for k, (n, q, s) in got.items()} == {
        "9": (2, 1.0, 8),
        "a": (7, 2.0, 57),
        "b": (1, None, 0),
        "c": (3, 2.0, 37),
        "d": (4, 1.0, 22),
        "e": (1, 5.0, 0),
        "f": (3, 2.0, 107),
    }


def test_weekly_sales_and_range(log):
    ws = weekly.weekly_sales(log)
    got = {r["week_start"]: (r["total_quantity"], r["total_revenue"]) for r in ws.collect()}
    assert got == {
        dt.date(2021, 6, 14): (0, Decimal("0.00")),
        dt.date(2021, 9, 6): (1, Decimal("10.00")),
        dt.date(2021, 11, 1): (3, Decimal("21.50")),
        dt.date(2021, 11, 15): (1, Decimal("10.00")),
        dt.date(2021, 11, 29): (4, Decimal("40.00")),
        dt.date(2021, 12, 6): (3, Decimal("21.50")),
        dt.date(2021, 12, 13): (4, Decimal("40.00")),
        dt.date(2021, 12, 20): (5, Decimal("91.50")),
        dt.date(2021, 12, 27): (13, Decimal("113.00")),
        dt.date(2022, 1, 3): (1, Decimal("10.00")),
    }
    lo, hi = weekly.weekly_sales_range(ws).collect()[0]
    assert (lo, hi) == (Decimal("0.00"), Decimal("113.00"))


def test_online_flag_is_strict(log):
    assert log.where(F.col("is_online")).count() == 7


def test_label_comparison_flags_long_pause(log):
    got = _by_customer(features.label_comparison(log), ["compat_label", "documented_label", "disagree"])
    assert got["c"] == (0, 1, True)
    assert got["a"] == (1, 1, False)


def test_scored_not_trained_is_first_seen_after_cutoff(log):
    got = [r["contact_key"][0] for r in features.scored_not_trained(log).collect()]
    assert got == ["e"]


def test_row_order_changes_nothing(log):
    shuffled = log.repartition(5).orderBy(F.rand(3))
    a = features.training_table(log)
    b = features.training_table(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


HEADER = "contact_key;date_key;is_online;core_quantity;other_quantity;core_revenue;other_revenue"


def test_csv_file_reads_by_header_name(spark, tmp_path, log):
    from repurchase.sources.csv_files import read_transaction_csv

    # Same rows, columns in another order, plus an unknown column.
    order = [6, 0, 3, 2, 1, 5, 4]
    names = HEADER.split(";")
    lines = [";".join([names[i] for i in order] + ["store"])]
    for line in RAW.splitlines():
        f = line.split(";")
        lines.append(";".join([f[i] for i in order] + ["S1"]))
    (tmp_path / "log.csv").write_text("\n".join(lines) + "\n")
    loaded = read_transaction_csv(spark, str(tmp_path / "log.csv"))
    a = features.training_table(loaded)
    b = features.training_table(log)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert loaded.where("is_online").count() == 7


@pytest.mark.parametrize("bad", ["xyz;2021-12-01;N;1;0;1;0", "aaaaaaaa-0000-0000-0000-000000000000;junk;N;1;0;1;0"])
def test_csv_file_with_a_bad_row_fails(spark, tmp_path, bad):
    from pyspark.errors import PySparkException

    from repurchase.sources.csv_files import read_transaction_csv

    (tmp_path / "bad.csv").write_text(HEADER + "\n" + RAW.splitlines()[0] + "\n" + bad + "\n")
    with pytest.raises(PySparkException):
        read_transaction_csv(spark, str(tmp_path / "bad.csv")).collect()


def test_empty_date_loads_as_null(spark, tmp_path):
    from repurchase.sources.csv_files import read_transaction_csv

    (tmp_path / "e.csv").write_text(HEADER + "\naaaaaaaa-0000-0000-0000-000000000000;;N;1;0;1;0\n")
    rows = read_transaction_csv(spark, str(tmp_path / "e.csv")).collect()
    assert len(rows) == 1 and rows[0]["date_key"] is None


def test_tables_from_one_summary_equal_standalone_tables(spark, data_root):
    import os

    from repurchase.sources.transactions import read_log

    tx = read_log(spark, os.path.join(data_root, "odd"))
    summary = features.training_and_scoring_summary(tx)
    pairs = list(zip(features.compat_tables_from_summary(summary), (features.training_table(tx), features.scoring_features(tx))))
    pairs += list(zip(
        features.documented_tables_from_summary(summary),
        (features.documented_training_table(tx), features.documented_scoring_features(tx)),
    ))
    for got, want in pairs:
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
