"""Distributed ordering primitives: top-k with ties, competition ranks and
global row positions.

None of them sorts all rows in one task. Top-k keeps ``k`` rows per partition
before merging; ranks and positions come from a range-partitioned sort plus a
small table of per-partition offsets (one row per partition), which is the
only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repurchase.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def top_k_with_ties(
    df: DataFrame, value: str, k: int, rank_col: str = "rank", materialized: bool = False
) -> DataFrame:
    """Rows whose competition rank by descending ``value`` is at most ``k``.

    rank = 1 + number of rows with a strictly larger value. The k-th largest
    value is found with a per-partition top-k merge; every row at or above it
    is kept, so ties at the boundary are included. Only members of the result
    can be larger than another member, so ranks come from the result's
    distinct values, of which there are at most ``k``. Pass ``materialized``
    when ``df`` is already a checkpointed or written table.
    """
    if not materialized:
        shared_dir(df.sparkSession)
        # The candidates are read twice (boundary, then rows above it); materialise them once.
        df = df.checkpoint(eager=True)
    kth = df.select(value).where(F.col(value).isNotNull()).orderBy(F.desc(value)).limit(k)
    threshold = kth.agg(F.min(value).alias("t")).collect()[0]["t"]
    if threshold is None:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("bigint"))
    top = df.where(F.col(value) >= F.lit(threshold))
    ordered = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        top.groupBy(value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(value, (F.lit(1) + F.coalesce(F.sum("_n").over(ordered), F.lit(0))).cast("bigint").alias(rank_col))
    )
    return top.join(F.broadcast(ranks), value)


def _offsets(per_partition: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows before each (partition, group): exclusive running sum over partitions."""
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select(
        "_pid", *group_cols, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )


def competition_rank(df: DataFrame, group_cols: list[str], order: Column, rank_col: str = "rank") -> DataFrame:
    """Competition rank of each row within ``group_cols`` by ascending ``order``.

    rank = 1 + rows of the group with a strictly smaller ``order``; rows with a
    null ``order`` share 1 + the group's non-null count. Equal values are first
    counted per value, so a value shared by a third of all rows is one row in
    the sort; the ranks are joined back to the rows by value.
    """
    shared_dir(df.sparkSession)
    # The rows are read twice (value counts, then the join back); materialise them once.
    keyed = df.withColumn("_order", order).checkpoint(eager=True)
    counts = keyed.where(F.col("_order").isNotNull()).groupBy(*group_cols, "_order").agg(F.count(F.lit(1)).alias("_n"))
    ranged = (
        counts.repartitionByRange(*group_cols, "_order")
        .sortWithinPartitions(*group_cols, "_order")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_pid", *group_cols).agg(F.sum("_n").alias("_n"))
    within = Window.partitionBy("_pid", *group_cols).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    value_ranks = (
        ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
        .join(F.broadcast(_offsets(totals, group_cols)), ["_pid", *group_cols])
        .select(*group_cols, "_order", (F.lit(1) + F.col("_offset") + F.col("_before")).cast("bigint").alias(rank_col))
    )
    null_rank = counts.groupBy(*group_cols).agg((F.lit(1) + F.sum("_n")).cast("bigint").alias("_null_rank"))
    ranked = keyed.join(value_ranks, [*group_cols, "_order"], "left").join(F.broadcast(null_rank), group_cols, "left")
    rank = F.when(F.col("_order").isNull(), F.coalesce("_null_rank", F.lit(1).cast("bigint"))).otherwise(F.col(rank_col))
    return ranked.withColumn(rank_col, rank).drop("_order", "_null_rank")


def global_positions(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Number the rows 1..N in ``order``.

    A range-partitioned sort numbers rows inside each partition; the sorted
    rows are checkpointed so partition contents stay fixed, and each row adds
    the count of rows in earlier partitions (a table of one row per partition).
    """
    shared_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumn("_pid", F.shiftright("_row_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    per_partition = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(per_partition, [])
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(position_col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
        .drop("_row_id", "_pid", "_local", "_offset")
    )
