"""The coming period's sales with a range, from what is known on the day.

Sales of the latest weeks are never complete: rows arrive for months. The log is therefore
summed up once by purchase day and delivery day, a table as small as the calendar, which tells
for any day what was known of any earlier period. Periods of the horizon's length are counted
back from the scoring date. A forecast is the mean of the latest periods, each raised by what
periods of its age were still lacking. Its range comes from how forecasts made the same way at
earlier periods turned out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.functions.dates import purchase_day
from repurchase.session import materialized
from repurchase.sources.tables import read_table
from repurchase.sources.transactions import read_log

PERIODS = 60  # looked back on
RECENT = 8  # periods that a forecast is the mean of
TESTED = 30  # earlier forecasts that the range is taken from
_COLUMNS = "cutoff date, scoring_date date, revenue_forecast double, revenue_low double, revenue_high double"


def daily_revenue(tx: DataFrame) -> DataFrame:
    """``revenue`` by ``day`` of purchase and ``received`` day."""
    dated = tx.where(F.col("date_key").isNotNull())
    return dated.groupBy(purchase_day(F.col("date_key")).alias("day"), purchase_day(F.col("received_at")).alias("received")).agg(F.sum("total_revenue").alias("revenue"))


def forecast_from(known: np.ndarray) -> tuple[float, float, float]:
    """The next period's forecast with its lowest and highest likely value.

    ``known[i, j]`` is what was known of the period ``i`` before the next one's predecessor when that was
    ``j`` periods ago; for instance ``known[0, 0]`` is what is known now of the latest period.
    """
    count = len(known)
    settled = range(min(count // 2, 16), count)
    whole = sum(known[i, 0] for i in settled)
    # The share of a period's sales that is known when the period is ``age`` periods old.
    share = [sum(known[i, i - age] for i in settled) / whole if whole > 0 and age < settled.start else 1.0 for age in range(RECENT)]
    share = [min(max(x, 0.2), 1.0) for x in share]
    at = lambda back: float(np.mean([known[back + age, back] / share[age] for age in range(RECENT) if back + age < count]))
    now = at(0)
    final = [known[i, 0] / (share[i] if i < RECENT else 1.0) for i in range(count)]
    misses = np.array([final[back - 1] - at(back) for back in range(1, min(TESTED, count - RECENT) + 1)])
    if not len(misses):
        return now, min(0.0, now), max(2 * now, 0.0)
    # Eight in ten of equally likely misses; the outer ones of so few are pulled in by quantiles, hence the factor.
    reach = 1.1 * np.quantile(np.abs(misses), 0.8)
    return now, now - float(reach), now + float(reach)


def sales_forecast(tx: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per row of ``schedule``: forecast, range and actual revenue of the ``horizon_days`` days from ``scoring_date``.

    Forecast and range use rows dated before that day and received by its end; the actual revenue has all rows dated
    in the period, whenever received. Without any known sales the forecast is 0.
    """
    daily = materialized(daily_revenue(tx))
    weeks = schedule.select("cutoff", "scoring_date", "horizon_days")
    ago = F.floor((F.datediff("scoring_date", "day") - 1) / F.col("horizon_days")).cast("int")
    since = F.greatest(F.lit(0), F.floor(F.datediff("scoring_date", "received") / F.col("horizon_days"))).cast("int")
    seen = weeks.join(daily, (F.col("day") < F.col("scoring_date")) & (F.col("received") <= F.col("scoring_date")), "left")  # both as small as the calendar
    seen = seen.select("cutoff", "scoring_date", ago.alias("ago"), since.alias("since"), F.col("revenue").cast("double").alias("revenue"))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows, first = rows[rows["ago"] < PERIODS], rows.iloc[0]
        count = int(rows["ago"].max()) + 1 if len(rows) else 1
        sums = np.zeros((count, count + 1))
        np.add.at(sums, (rows["ago"].astype(int), np.minimum(rows["since"].astype(int), count)), rows["revenue"].fillna(0))
        known = np.cumsum(sums[:, ::-1], axis=1)[:, ::-1]  # received at least so many periods ago
        return pd.DataFrame([(first["cutoff"], first["scoring_date"], *forecast_from(known))], columns=[c.split()[0] for c in _COLUMNS.split(", ")])

    found = seen.groupBy("cutoff").applyInPandas(forecast, _COLUMNS)
    inside = (F.col("day") >= F.col("scoring_date")) & (F.col("day") < F.expr("date_add(scoring_date, horizon_days)"))
    actual = weeks.join(daily, inside, "left").groupBy("cutoff").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(29,2)").alias("actual_revenue"))
    return found.join(actual, "cutoff")


def run_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sales were expected of each scheduled week, and what they came to."""
    return sales_forecast(read_log(spark, data_dir), read_table(spark, data_dir, "retrain_weeks"))
