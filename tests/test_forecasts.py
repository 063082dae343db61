"""Forecasts against independent computations, on customers and sales made up for these tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from repurchase.__main__ import main
from repurchase.operators import reach, sales_forecast
from repurchase.plans import buying, predict, probabilities
from repurchase.plans.models import LABEL
from repurchase.sources.transactions import read_log, type_log

RAW = "contact_key string, transaction string, date_key timestamp_ntz, is_online string, core_quantity long, other_quantity long, core_revenue double, other_revenue double, received_at timestamp_ntz"
KEY = "00000000-0000-4000-8000-{:012d}"


def typed(spark, rows):
    """Rows of customer, day, revenue and days until received."""
    full = [(KEY.format(c), None, day, "Y", 1, 0, revenue, 0.0, day + dt.timedelta(days=late)) for c, day, revenue, late in rows]
    return type_log(spark.createDataFrame(full, RAW))


def test_buying_parameters_have_the_highest_likelihood(spark):
    draw, rows = np.random.default_rng(1), []
    for customer in range(1500):  # customers who behave as the model says
        rate, stop, at, last, n = draw.gamma(0.8, 1 / 20), draw.beta(2, 8), 0.0, 0.0, 0
        age = draw.integers(100, 700)
        while (at := at + draw.exponential(1 / rate)) < age:
            last, n = at, n + 1
            if draw.random() < stop:
                break
        rows.append((KEY.format(customer), n, int(last), int(age)))
    model = buying.fit_buying(spark.createDataFrame(rows, "contact_key string, n_repeats long, last_age_days int, age_days int"))
    n, last, age = (np.array([row[i] for row in rows]) for i in (1, 2, 3))
    value = lambda logs: buying.log_likelihood(buying.Buying(*np.exp(logs)), n, last, age).sum()
    best = value(np.log(model))
    nearby = [value(np.log(model) + draw.normal(size=4) * size) for size in (0.5, 0.1, 0.01) for _ in range(300)]
    assert max(nearby) <= best + 1e-6 * abs(best) and best >= value(np.log([0.8, 20, 2, 8]))

    counts = np.array([0.0, 3, 40])
    rates, stops = draw.gamma(model.r + counts, 1 / (model.alpha + 90), (300_000, 3)), draw.beta(model.a, model.b + counts, (300_000, 3))
    simulated = (-np.expm1(-rates * stops * 7) / stops).mean(axis=0)
    assert buying.purchases_if_active(model, counts, np.full(3, 90.0), 7) == pytest.approx(simulated, rel=0.01)


def test_histories_count_days_before_the_date(spark):
    day = lambda n: dt.datetime(2021, 1, n, 9)
    rows = [(1, day(1), 1.0, 0), (1, day(1), 1.0, 0), (1, day(5), 1.0, 0), (1, day(20), 1.0, 0), (2, day(19), 1.0, 0), (3, day(20), 1.0, 0)]
    got = buying.purchase_histories(typed(spark, rows), dt.date(2021, 1, 20)).collect()
    assert {tuple(r) for r in got} == {(KEY.format(1), 1, 4, 19), (KEY.format(2), 0, 0, 1)}


def test_sales_forecast_uses_only_what_was_known(spark):
    draw, start, rows = np.random.default_rng(2), dt.datetime(2020, 1, 6), []
    for week in range(70):
        for _ in range(30):
            late = int(draw.choice([1, 1, 1, 15, 40]))
            rows.append((1, start + dt.timedelta(days=7 * week + int(draw.integers(7))), round(float(draw.normal(100, 10)), 2), late))
    weeks = [start.date() + dt.timedelta(days=7 * n) for n in range(40, 60)]
    schedule = spark.createDataFrame([(w - dt.timedelta(days=7), 7, w) for w in weeks], "cutoff date, horizon_days int, scoring_date date")
    log = typed(spark, rows)
    found = {r["scoring_date"]: r for r in sales_forecast.sales_forecast(log, schedule).collect()}
    for week, row in found.items():
        inside = [revenue for _, day, revenue, _ in rows if 0 <= (day.date() - week).days < 7]
        assert float(row["actual_revenue"]) == pytest.approx(sum(inside))
    misses = [abs(float(r["actual_revenue"]) - r["revenue_forecast"]) for r in found.values()]
    assert np.mean(misses) < 0.1 * 3000  # although two in five rows arrive weeks late
    assert 0.5 <= np.mean([r["revenue_low"] <= r["actual_revenue"] <= r["revenue_high"] for r in found.values()]) <= 1

    known = log.where((F.col("date_key") < F.lit(weeks[5])) & (F.to_date("received_at") <= F.lit(weeks[5])))
    again = sales_forecast.sales_forecast(known, schedule.where(F.col("scoring_date") == F.lit(weeks[5]))).first()
    assert again[:5] == found[weeks[5]][:5] and again["actual_revenue"] == 0


def test_summaries_answer_ranges_of_weeks_and_take_repeats(spark, tmp_path):
    draw, path = np.random.default_rng(3), str(tmp_path / "weeks")
    rows = [(int(draw.integers(4000)), dt.datetime(2021, 1, 4) + dt.timedelta(days=int(day)), 1.0, 1) for day in draw.integers(0, 140, 9000) if not 60 <= day < 70]
    for batch, part in enumerate((rows[:6000], rows[5000:], rows[:10])):
        reach.add_to_summaries(spark, path, batch, typed(spark, part))
    stored, week_of = reach.stored_summaries(spark, path), lambda day: day.date() - dt.timedelta(days=day.weekday())
    got = reach.trailing_active_customers(stored, (1, 4, 13)).collect()
    assert {(r[0], r[1]) for r in got} == {(week_of(day), n) for _, day, _, _ in rows for n in (1, 4, 13)}
    for week, window, estimate in got:
        exact = len({c for c, day, _, _ in rows if 0 <= (week - week_of(day)).days < 7 * window})
        assert estimate == pytest.approx(exact, rel=0.05)
    exact = len({c for c, day, _, _ in rows if dt.date(2021, 1, 18) <= week_of(day) <= dt.date(2021, 2, 8)})
    assert reach.customers_between(stored, dt.date(2021, 1, 18), dt.date(2021, 2, 8)) == pytest.approx(exact, rel=0.05)


def test_scale_turns_scores_into_buying_rates(spark):
    # Scores that rank customers rightly but say twice the chance.
    people = spark.range(20_000).withColumn("score", (F.xxhash64("id") % 1000 + 1000) / 2000.0)
    people = people.withColumn(LABEL, ((F.xxhash64("id", F.lit("buys")) % 10_000 + 10_000) / 20_000 < F.col("score") / 2).cast("int"))
    scale = probabilities.fit_scale(people.where("id % 2 = 0"))
    report = probabilities.reliability(scale.transform(people.where("id % 2 = 1"))).collect()
    assert len(report) >= 5
    for row in report:
        assert abs(row["mean_probability"] - row["buyer_rate"]) <= 0.02 + 2 / row["n_customers"] ** 0.5


def test_a_stored_model_scores_from_the_command_line(spark, sf001, tmp_path):
    run = predict.predict_next_week(read_log(spark, sf001), str(tmp_path / "run"), max_depth=2)
    assert main(["score_with_saved_model", sf001, str(tmp_path / "out"), "--model", f"{tmp_path}/run/model", "--scoring-date", "2022-01-03"]) == 0
    same = spark.read.parquet(str(tmp_path / "out"))
    assert same.exceptAll(predict.read_predictions(spark, run.predictions_path)).count() == 0 < same.count()
