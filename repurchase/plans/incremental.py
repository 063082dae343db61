"""Per-customer purchase-day state, kept current by merging new deliveries.

The state of a customer is its latest four distinct purchase days before an
as-of date. Merging a delivery is a union of day sets followed by keeping the
newest four, which is order-free and idempotent: any split of the rows into
batches, in any order, and replaying a batch, give the state a full recompute
gives. Late rows with old dates and repeated rows are therefore absorbed
without special cases, and no watermark is needed.

The stored state is a change log of ``(contact_key, last_days, n_days)`` rows
(see ``sources.change_log``): a merge reads the current state of the customers
present in the delivery (a semi-join), and writes only their new rows as the
delivery's batch; every other customer's row is left untouched. Rerunning a
delivery rewrites its own batch from the state before it, so it changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import config
from repurchase.functions.dates import midnight, purchase_day
from repurchase.functions.gaps import documented_gap_columns, latest_days
from repurchase.session import run_dir
from repurchase.sources.change_log import append_changes, changes_of_batch, compact, current_rows
from repurchase.sources.transactions import read_log

STATE_DAYS = 4
STATE_COLUMNS = ("contact_key", "last_days", "n_days")
STATE_SCHEMA = "contact_key string, last_days array<date>, n_days int"
STATE_LOG = ["contact_key"], ["last_days", "n_days"], STATE_SCHEMA  # keys, values and types of its change log


def _as_state(days: DataFrame) -> DataFrame:
    return days.select(
        "contact_key",
        latest_days(F.col("days"), STATE_DAYS).alias("last_days"),
    ).withColumn("n_days", F.size("last_days"))


def day_state(rows: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """State computed from scratch: the latest four distinct days per customer.

    With ``as_of`` only rows dated before it count.
    """
    dated = rows.where(F.col("date_key").isNotNull())
    if as_of is not None:
        dated = dated.where(F.col("date_key") < midnight(as_of))
    days = dated.groupBy("contact_key").agg(F.collect_set(purchase_day(F.col("date_key"))).alias("days"))
    return _as_state(days)


def merged_customers(state: DataFrame, delivery: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """New state rows of the customers with dated rows in ``delivery``."""
    fresh = day_state(delivery, as_of)
    touched = state.join(fresh.select("contact_key"), "contact_key", "left_semi")
    merged = (
        touched.select("contact_key", F.explode("last_days").alias("day"))
        .unionByName(fresh.select("contact_key", F.explode("last_days").alias("day")))
        .groupBy("contact_key")
        .agg(F.collect_set("day").alias("days"))
    )
    return _as_state(merged).select(*STATE_COLUMNS)


def merge_day_state(state: DataFrame, delivery: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The whole state after folding ``delivery`` rows into ``state``.

    Customers without new dated rows keep their stored row unchanged; the
    others get the newest four days of old and new days together.
    """
    changed = merged_customers(state, delivery, as_of)
    untouched = state.join(changed.select("contact_key"), "contact_key", "left_anti")
    return untouched.select(*STATE_COLUMNS).unionByName(changed)


def documented_features_from_state(state: DataFrame, gap_fill: int = config.GAP_FILL) -> DataFrame:
    """The documented gap features of each customer from its stored days."""
    return state.select(
        "contact_key",
        F.get("last_days", 0).alias("last_purchase_day"),
        *[c for c in documented_gap_columns(F.col("last_days"), gap_fill)],
    )


def stored_state(spark: SparkSession, state_path: str, before_batch: int | None = None) -> DataFrame:
    """The stored state, as it was before ``before_batch`` when given."""
    return current_rows(spark, state_path, *STATE_LOG, before_batch)


def upsert_state(
    spark: SparkSession, state_path: str, batch_id: int, delivery: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """Merge ``delivery`` as batch ``batch_id``: only its customers get new rows.

    Returns the customers' new rows as written.
    """
    changed = merged_customers(stored_state(spark, state_path, batch_id), delivery, as_of)
    append_changes(changed, batch_id, state_path)
    return changes_of_batch(spark, state_path, batch_id, STATE_SCHEMA)


def feature_state_upsert(
    spark: SparkSession,
    tx: DataFrame,
    state_path: str,
    split_at: dt.date = config.SCORING_DATE,
    as_of: dt.date = dt.date(2022, 1, 10),
) -> DataFrame:
    """Build the state from rows received before ``split_at``, then merge the
    rows received on or after it as one delivery; the state is as of ``as_of``."""
    boundary = midnight(split_at)
    append_changes(day_state(tx.where(F.col("received_at") < boundary), as_of), 0, state_path)
    upsert_state(spark, state_path, 1, tx.where(F.col("received_at") >= boundary), as_of)
    return stored_state(spark, state_path).select(*STATE_COLUMNS)


def state_from_deliveries(
    spark: SparkSession, tx: DataFrame, state_path: str, cuts: list[dt.date], compact_after: set[int]
) -> DataFrame:
    """The state after merging ``tx`` in deliveries cut at ``cuts`` by arrival, compacting after some of them."""
    edges = [None, *cuts, None]
    for batch, (start, end) in enumerate(zip(edges, edges[1:])):
        delivery = tx
        if start is not None:
            delivery = delivery.where(F.col("received_at") >= midnight(start))
        if end is not None:
            delivery = delivery.where(F.col("received_at") < midnight(end))
        upsert_state(spark, state_path, batch, delivery)
        if batch in compact_after:
            compact(spark, state_path, *STATE_LOG)
    return stored_state(spark, state_path).select(*STATE_COLUMNS)


def run_customer_state_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer states after half-yearly deliveries, compacted midway and at the end."""
    path = f"{run_dir(spark, 'compacted_state')}/state"
    cuts = [dt.date(2020, 7, 1), dt.date(2021, 1, 1), dt.date(2021, 7, 1)]
    return state_from_deliveries(spark, read_log(spark, data_dir), path, cuts, compact_after={1, 3})


def run_feature_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'feature_state')}/state"
    return feature_state_upsert(spark, read_log(spark, data_dir), path)
