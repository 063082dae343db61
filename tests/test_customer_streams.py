"""Corrected totals and overdue alerts of a stream equal a plain computation over all rows, however batches are cut.

All purchases are made up for these tests.
"""

import datetime as dt
import random

import pytest

from repurchase.sources.transactions import corrected_transactions, type_log
from repurchase.streaming import alerts

RAW = "contact_key string, transaction string, date_key timestamp_ntz, is_online string, core_quantity long, other_quantity long, core_revenue decimal(18,2), other_revenue decimal(18,2), received_at timestamp_ntz"
KEY = "00000000-0000-4000-8000-{:012d}"
START = dt.datetime(2021, 1, 4)  # a Monday


@pytest.fixture(scope="module")
def deliveries():
    draw, rows = random.Random(3), []
    for week in range(30):
        for _ in range(8):
            day = START + dt.timedelta(days=7 * week - draw.choice([1, 2, 3, 5, 9, 40, -2]), hours=draw.randrange(24))
            rows.append((KEY.format(draw.randrange(5)), draw.choice([None, *(f"t{n}" for n in range(90))]), draw.choice([day, day, day, None]), "Y",
                         draw.choice([None, 1, 2]), 0, None, None, START + dt.timedelta(days=7 * week, hours=2)))
        if week % 9 == 4:
            rows += rows[-3:]  # loaded twice
    return rows


def _batches(rows, cuts):
    return [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]


def _plain_alerts(rows, last_monday):
    found = {}
    for week in range(60):
        monday = START.date() + dt.timedelta(days=7 * week)
        if monday > last_monday:
            return {(key, day, *alert) for (key, day), alert in found.items()}
        days = {}
        for row in rows:
            if row[2] and row[2] <= row[8] and row[8].date() <= monday:
                days.setdefault(row[0], set()).add(row[2].date())
        for key, seen in days.items():
            latest = sorted(seen, reverse=True)[:4]
            if len(latest) == 4:
                longest = max((a - b).days for a, b in zip(latest, latest[1:]))
                if (monday - latest[0]).days > longest:
                    found.setdefault((key, latest[0]), (monday, longest))


def test_each_alert_is_raised_once_and_stays(spark, deliveries, tmp_path):
    last_monday = dt.date(2021, 9, 27)
    wanted = _plain_alerts(deliveries, last_monday)
    whole = alerts.overdue_alerts(alerts.known_days(type_log(spark.createDataFrame(deliveries, RAW))), last_monday)
    assert {tuple(r) for r in whole.collect()} == wanted and len(wanted) > 10

    landing, out = tmp_path / "in", str(tmp_path / "alerts")
    for n, rows in enumerate(_batches(deliveries, [95, 96])):
        spark.createDataFrame(rows, RAW).coalesce(1).write.parquet(f"{landing}/{n}")
        stream = spark.readStream.schema(RAW).parquet(f"{landing}/*")
        alerts.start_overdue_alerts(stream, out, str(tmp_path / "checkpoint"), last_monday, compact_every=2).awaitTermination()
    alerts.finish_alerts(spark, out, last_monday)
    alerts.finish_alerts(spark, out, last_monday)
    assert sorted(map(tuple, alerts.current_alerts(spark, out).collect())) == sorted(wanted)
