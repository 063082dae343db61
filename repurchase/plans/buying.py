"""How customers buy and drop out, and what to expect of each in the coming days.

An active customer buys at random at a constant rate and, after each repeat purchase, stops
for good with a constant chance. Rates follow a gamma distribution among customers (shape
``r``, rate ``alpha``), chances a beta distribution (``a``, ``b``). The four parameters are
those of the highest likelihood. Customers with equal counts are one row with a weight, and
executors add up the likelihood for many parameter sets in one pass, so only sums reach the
driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import config
from repurchase.functions.dates import midnight, purchase_day
from repurchase.session import materialized
from repurchase.sources.transactions import read_log

HISTORY = ("n_repeats", "last_age_days", "age_days")


class Buying(NamedTuple):
    """Parameters of how customers differ: buying rates ``r``, ``alpha`` and dropout chances ``a``, ``b``."""

    r: float
    alpha: float
    a: float
    b: float


def purchase_histories(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with a purchase before ``as_of``: repeat purchase days, and days from the first to the last and to ``as_of``."""
    days = tx.where(F.col("date_key") < midnight(as_of)).select("contact_key", purchase_day(F.col("date_key")).alias("day"))
    per = days.groupBy("contact_key").agg(F.count_distinct("day").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"))
    return per.select(
        "contact_key", (F.col("n") - 1).alias("n_repeats"), F.datediff("last", "first").alias("last_age_days"), F.datediff(F.lit(as_of), "first").alias("age_days")
    )


def _rising(start: float, most: int) -> np.ndarray:
    """Logarithms of start * (start + 1) * ... with 0 to ``most`` factors."""
    return np.r_[0.0, np.cumsum(np.log(start + np.arange(most)))]


def log_likelihood(model: Buying, n: np.ndarray, last: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Logarithm of the likelihood of each history under ``model``."""
    r, alpha, a, b = model
    most = int(n.max(initial=0))
    common = _rising(r, most)[n] + r * np.log(alpha) + _rising(b, most)[n] - _rising(a + b, most)[n]
    active = -(r + n) * np.log(alpha + age)
    with np.errstate(divide="ignore"):
        stopped = np.where(n > 0, np.log(a) - np.log(b + np.maximum(n, 1) - 1) - (r + n) * np.log(alpha + last), -np.inf)
    return common + np.logaddexp(active, stopped)


def _likelihoods(histories: DataFrame, points: np.ndarray) -> np.ndarray:
    """The log-likelihood of all ``histories`` (with ``customers``) at each of ``points``, logarithms of parameters."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(points))
        for batch in batches:
            n, last, age, customers = (batch[name].to_numpy() for name in (*HISTORY, "customers"))
            sums += [np.dot(customers, log_likelihood(Buying(*np.exp(point)), n, last, age)) for point in points]
        yield pa.record_batch([pa.array(range(len(points)), pa.int32()), pa.array(sums)], names=["point", "value"])

    sums = histories.select(*HISTORY, "customers").mapInArrow(add_up, "point int, value double")
    return np.array([row[1] for row in sums.groupBy("point").agg(F.sum("value")).orderBy("point").collect()])


def fit_buying(histories: DataFrame, tolerance: float = 1e-8, most_steps: int = 60) -> Buying:
    """Parameters of the highest likelihood over ``histories``, by damped Newton steps on their logarithms.

    Ends when a step gains less than ``tolerance`` of the likelihood. Parameters stay between e^-12 and e^12, as the
    likelihood may have no highest point, for instance if nobody seems to stop.
    """
    grouped = materialized(histories.groupBy(*HISTORY).agg(F.count("*").alias("customers")))
    total = grouped.agg(F.sum("customers")).first()[0]
    if not total:
        raise ValueError("no customers to fit on")
    mean_rate = grouped.agg(F.sum(F.col("customers") * F.col("n_repeats")) / F.sum(F.col("customers") * F.col("age_days"))).first()[0]
    at, step = np.array([0.0, -np.log(max(mean_rate or 0, 1e-4)), 0.0, 1.0]), 1e-3
    moves = np.eye(4) * step
    pairs = [(i, j) for i in range(4) for j in range(i)]
    best, damping = -np.inf, 1e-3
    for _ in range(most_steps):
        around = [0 * at, *moves, *-moves, *(s * moves[i] + t * moves[j] for i, j in pairs for s in (1, -1) for t in (1, -1))]
        values = _likelihoods(grouped, at + np.array(around))
        here, up, down = values[0], values[1:5], values[5:9]
        slope, bend = (up - down) / (2 * step), np.diag((up - 2 * here + down) / step**2)
        for number, (i, j) in enumerate(pairs):
            pp, pm, mp, mm = values[9 + 4 * number : 13 + 4 * number]
            bend[i, j] = bend[j, i] = (pp - pm - mp + mm) / (4 * step**2)
        curves, axes = np.linalg.eigh(-bend)
        curves = np.maximum(np.abs(curves), 1e-9 * total)
        dampings = damping * 10.0 ** np.arange(-3, 7)
        steps = [axes @ ((axes.T @ slope) / (curves + d * total)) for d in dampings]
        reached = np.clip(at + np.clip(steps, -2, 2), -12, 12)
        values = _likelihoods(grouped, reached)
        chosen = int(np.nanargmax(values))
        if not values[chosen] > here:
            break
        at, damping, best = reached[chosen], dampings[chosen], values[chosen]
        if best - here < tolerance * abs(best):
            break
    return Buying(*np.exp(at).tolist())


def chance_active(model: Buying, n: np.ndarray, last: np.ndarray, age: np.ndarray) -> np.ndarray:
    """The probability that each customer still buys."""
    r, alpha, a, b = model
    stopped = np.log(a) - np.log(b + np.maximum(n, 1) - 1) + (r + n) * (np.log(alpha + age) - np.log(alpha + last))
    return np.where(n > 0, 1 / (1 + np.exp(np.minimum(stopped, 700))), 1.0)


def _hypergeometric(a: float, b: float, c: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Gauss's series for 0 <= z < 1."""
    total = term = np.ones(np.broadcast(c, z).shape)
    for k in range(100_000):
        term = term * (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total = total + term
        if np.all(np.abs(term) <= 1e-14 * np.abs(total)):
            break
    return total


def purchases_if_active(model: Buying, n: np.ndarray, age: np.ndarray, horizon_days: float) -> np.ndarray:
    """The mean number of purchases in the next ``horizon_days`` of customers who are active at ``age``.

    Integrates over time the mean rate at which customers buy who may stop on the way.
    """
    r, alpha, a, b = model
    places, weights = np.polynomial.legendre.leggauss(16)
    later = horizon_days * (places + 1) / 2 / (alpha + age)[:, None]
    rates = (1 + later) ** -a * _hypergeometric(a + b - r - 1, a, (a + b + n)[:, None], later / (1 + later))
    return (r + n) / (alpha + age) * (rates @ weights) * horizon_days / 2


def purchase_forecast(tx: DataFrame, as_of: dt.date = config.SCORING_DATE, horizon_days: int = config.HORIZON_DAYS) -> DataFrame:
    """Per customer: purchase history, the fitted parameters, ``p_active`` and ``expected_purchases``.

    Several purchases on one day are one, and customers without a dated row before ``as_of`` are left out.
    """
    histories = materialized(purchase_histories(tx, as_of))
    model = fit_buying(histories)

    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, last, age = (batch[name].to_numpy().astype(float) for name in HISTORY)
            active = chance_active(model, n, last, age)
            found = {**{name: np.full(len(n), value) for name, value in model._asdict().items()}, "p_active": active}
            found["expected_purchases"] = active * purchases_if_active(model, n, age, horizon_days)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.values())], names=[*batch.schema.names, *found])

    numbers = ", ".join(f"{name} double" for name in (*Buying._fields, "p_active", "expected_purchases"))
    return histories.mapInArrow(expect, f"contact_key string, n_repeats long, last_age_days int, age_days int, {numbers}")


def run_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is still a customer at the scoring date, and how many purchases to expect of each in the coming week."""
    return purchase_forecast(read_log(spark, data_dir))
