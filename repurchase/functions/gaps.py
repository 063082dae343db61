"""Gap features from a customer's latest purchase days.

Both variants read an array of distinct purchase days sorted newest first,
``d0 > d1 > d2 > d3``, and index it with ``get`` so a short array gives nulls.

* compat: the definition the shipped model is trained on. The first gap is ``d0 - d1``;
  the second and third both measure back to ``d1``'s predecessor, ``d0 - d2``.
  Because the statistics are taken over one row per customer after the fill,
  the mean equals the first gap and the deviation is always the fill value.
* documented: what the project describes. Three consecutive gaps
  ``d0 - d1``, ``d1 - d2``, ``d2 - d3``, their mean over the gaps that exist and
  their sample standard deviation, with the fill where a value is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repurchase import config


def _day(days: Column, i: int) -> Column:
    return F.get(days, i)


def compat_gap_columns(days: Column, gap_fill: int = config.GAP_FILL) -> list[Column]:
    """The five code-compatible features, named as the model expects."""
    d0, d1, d2 = _day(days, 0), _day(days, 1), _day(days, 2)
    first = F.coalesce(F.datediff(d0, d1), F.lit(gap_fill))
    second = F.coalesce(F.datediff(d0, d2), F.lit(gap_fill))
    return [
        first.alias("day_difference"),
        second.alias("day_difference_2"),
        second.alias("day_difference_3"),
        first.cast("double").alias("day_difference_mean"),
        F.lit(float(gap_fill)).alias("day_difference_std"),
    ]


def documented_gap_columns(days: Column, gap_fill: int = config.GAP_FILL) -> list[Column]:
    """Three consecutive gaps, their mean and sample deviation, filled where missing."""
    d = [_day(days, i) for i in range(4)]
    raw = [F.datediff(d[i], d[i + 1]) for i in range(3)]
    n = F.least(F.greatest(F.size(days) - 1, F.lit(0)), F.lit(3))
    total = sum((F.coalesce(g, F.lit(0)) for g in raw), F.lit(0))
    # Guarded denominators: the fill replaces these values when n is too small.
    mean = total.cast("double") / F.greatest(n, F.lit(1))
    squares = sum((F.coalesce(F.pow(g - mean, 2), F.lit(0.0)) for g in raw), F.lit(0.0))
    std = F.sqrt(squares / F.greatest(n - 1, F.lit(1)))
    fill = F.lit(gap_fill)
    return [
        F.coalesce(raw[0], fill).alias("gap_1"),
        F.coalesce(raw[1], fill).alias("gap_2"),
        F.coalesce(raw[2], fill).alias("gap_3"),
        F.when(n >= 1, mean).otherwise(fill.cast("double")).alias("gap_mean"),
        F.when(n >= 2, std).otherwise(fill.cast("double")).alias("gap_std"),
    ]


def latest_days(days: Column, n: int) -> Column:
    """The ``n`` newest days of an array of distinct days."""
    return F.slice(F.sort_array(days, asc=False), 1, n)
