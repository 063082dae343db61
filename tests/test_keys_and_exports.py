"""Key cleaning, load validation and the rules for delivered export files.

Keys, transactions and file lines below are made up for the test, including
the deliberately broken ones.
"""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from repurchase.functions.keys import canonical_key
from repurchase.sources import csv_exports
from repurchase.sources.transactions import type_log, write_typed_log

CANON = "fc3b06e1-3aea-43ea-bb68-713a2b9ba2aa"
SPELLINGS = [
    CANON,
    CANON.upper(),
    CANON.replace("-", ""),
    "{" + CANON.upper() + "}",
    "urn:uuid:" + CANON,
    "URN:UUID:" + CANON,
    "  " + CANON + " ",
    "\t" + CANON,
]
INVALID = ["", "xyz", CANON.replace("-", "")[:31], CANON + "0", "g" * 32, None]


def test_every_spelling_gives_one_key(spark):
    df = spark.createDataFrame([(s,) for s in SPELLINGS], "k string")
    got = {r[0] for r in df.select(canonical_key(F.col("k"))).collect()}
    assert got == {CANON}


def test_invalid_spellings_have_no_key(spark):
    df = spark.createDataFrame([(s,) for s in INVALID], "k string")
    assert [r[0] for r in df.select(canonical_key(F.col("k"))).collect()] == [None] * len(INVALID)


def _raw(spark, keys):
    rows = [(k, "t", None, "Y", 1, 0, None, None, None) for k in keys]
    schema = (
        "contact_key string, transaction string, date_key timestamp_ntz, is_online string, core_quantity bigint, "
        "other_quantity bigint, core_revenue decimal(18,2), other_revenue decimal(18,2), received_at timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("bad", ["xyz", "", CANON.replace("-", "")[:31]])
def test_load_fails_on_any_invalid_key(spark, tmp_path, bad):
    with pytest.raises(PySparkException):
        write_typed_log(_raw(spark, [CANON, bad]), str(tmp_path / "typed"))
    assert not (tmp_path / "typed" / "_SUCCESS").exists()


def test_load_keeps_valid_log(spark, tmp_path):
    write_typed_log(_raw(spark, SPELLINGS), str(tmp_path / "typed"))
    back = spark.read.parquet(str(tmp_path / "typed"))
    assert back.count() == len(SPELLINGS)
    assert {r[0] for r in back.select("contact_key").distinct().collect()} == {CANON}
    assert type_log(_raw(spark, SPELLINGS)).where("is_online").count() == len(SPELLINGS)


HEADER = "contact_key;transaction;date_key;is_online;core_quantity;other_quantity;core_revenue;other_revenue"
FILES = {
    "good.csv": [
        "﻿" + HEADER,
        f"{CANON};t1;2021-12-01;Y;1;0;10.00;0.00",
        f"{{{CANON.upper()}}};t2;2021-12-02 10:11:12;N;2;;20.50;\r",
        f"{CANON};t3;20211203;y;-1;3;1.5;2",
        f"{CANON};t4;2021-12-04T01:02:03;;0;0;0;0",
        f"{CANON};t5;;Y;1;1;1;1",
    ],
    "reordered.csv": [
        "core_quantity;date_key;contact_key;core_revenue;other_quantity;other_revenue;is_online;store_code",
        f"4;2021-11-30;{CANON};9.99;1;0.01;Y;S1",
    ],
    "blank.csv": [HEADER, f"{CANON};t1;2021-12-01;Y;1;0;10.00;0.00", ""],
    "fields.csv": [HEADER, f"{CANON};t1;2021-12-01;Y;1;0;10.00;0.00;junk;more", "xyz;t;2021-12-01;Y;1;0;1;1"],
    "key.csv": [HEADER, "xyz;t1;2021-12-01;Y;1;0;10.00;0.00", f"{CANON};t2;junk;Y;1;0;1;1"],
    "date.csv": [HEADER, f"{CANON};t1;31/12/2021;Y;1;0;10.00;0.00", f"{CANON};t2;2021-02-30;Y;1;0;1;1"],
    "number.csv": [HEADER, f"{CANON};t1;2021-12-01;Y;one;0;10.00;0.00"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    line_id = 0
    for name, content in FILES.items():
        for no, text in enumerate(content, start=1):
            line_id += 1
            rows.append((line_id, name, no, text))
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_reject_reasons_in_order(lines):
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in csv_exports.export_rejects(lines).collect()}
    assert got == {
        ("blank.csv", 3): "blank",
        ("fields.csv", 2): "field_count",
        ("fields.csv", 3): "bad_key",
        ("key.csv", 2): "bad_key",
        ("key.csv", 3): "bad_date",
        ("date.csv", 2): "bad_date",
        ("date.csv", 3): "bad_date",
        ("number.csv", 2): "bad_number",
    }


def test_file_status(lines):
    got = {r["file_name"]: (r["n_data_lines"], r["accepted"], r["first_bad_line"], r["first_reason"], r["has_transaction"])
           for r in csv_exports.export_file_status(lines).collect()}
    assert got["good.csv"] == (5, True, None, None, True)
    assert got["reordered.csv"] == (1, True, None, None, False)
    assert got["fields.csv"] == (2, False, 2, "field_count", True)
    assert got["date.csv"] == (2, False, 2, "bad_date", True)


def test_accepted_rows_are_typed_by_header_name(lines):
    rows = {(r["file_name"], r["line_no"]): r for r in csv_exports.accepted_rows(lines).collect()}
    assert set(f for f, _ in rows) == {"good.csv", "reordered.csv"}
    r = rows[("reordered.csv", 2)]
    assert (r["contact_key"], r["transaction"], r["core_quantity"], r["is_online"]) == (CANON, None, 4, True)
    assert str(r["total_revenue"]) == "10.00"
    r = rows[("good.csv", 3)]
    assert (r["other_quantity"], r["total_quantity"], r["is_online"], str(r["date_key"])) == (None, None, False, "2021-12-02 10:11:12")
    assert rows[("good.csv", 4)]["is_online"] is False
    assert rows[("good.csv", 6)]["date_key"] is None
