"""One alert for each regular customer who stays away longer than usual.

Customers are checked at the end of every Monday, on the rows received by then. Their state is the
purchase days with the Monday from which each was known; it tells what any check saw, so alerts
follow from it whenever they are made out, and later rows change none. A batch raises the alerts
of the Mondays that are over since the batch before, also for customers without new rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repurchase.functions.dates import purchase_day
from repurchase.sources.change_log import append_changes, compact, current_rows, last_batch
from repurchase.sources.transactions import type_log
from repurchase.streaming.jobs import COMPACT_EVERY

GAPS = 3  # between the latest purchase days that a regular customer has
DAYS = ["contact_key", "day"], ["known_from"], "contact_key string, day date, known_from date"
ALERTS = ["contact_key", "last_purchase_day"], ["alert_day", "longest_gap"], "contact_key string, last_purchase_day date, alert_day date, longest_gap int"
CHECKED = ["name"], ["monday"], "name string, monday date"
BEFORE_ALL = dt.date(1900, 1, 1)
TABLES = {"days": DAYS, "alerts": ALERTS, "checked": CHECKED}


def _monday_from(day: Column) -> Column:
    """``day`` if it is a Monday, or else the next one."""
    return F.next_day(F.date_sub(day, 1), "Mon")


def known_days(tx: DataFrame) -> DataFrame:
    """Per customer and purchase ``day``: the first Monday at whose end it was known. Rows dated after they were received don't count."""
    rows = tx.where(F.col("date_key") <= F.col("received_at"))
    known = _monday_from(purchase_day(F.col("received_at")))
    return rows.groupBy("contact_key", purchase_day(F.col("date_key")).alias("day")).agg(F.min(known).alias("known_from"))


def overdue_alerts(days: DataFrame, until: dt.date) -> DataFrame:
    """All alerts up to the Monday ``until``: ``contact_key``, ``last_purchase_day``, ``alert_day`` and ``longest_gap``.

    A customer's days are one array, which the calendar bounds. Between two Mondays on which something new was known
    its latest days are the same, so only the first Monday when it is overdue has to be worked out.
    """
    per = days.where(F.col("known_from") <= F.lit(until)).groupBy("contact_key").agg(
        F.sort_array(F.collect_list(F.struct("day", "known_from")), asc=False).alias("days"), F.sort_array(F.collect_set("known_from")).alias("changes")
    )
    spans = per.select("contact_key", "days", F.posexplode("changes").alias("n", "start"), F.coalesce(F.try_element_at("changes", F.col("n") + 2), F.lit(dt.date.max)).alias("end"))
    latest = F.slice(F.transform(F.filter("days", lambda x: x["known_from"] <= F.col("start")), lambda x: x["day"]), 1, GAPS + 1)
    spans = spans.withColumn("latest", latest).where(F.size("latest") > GAPS)
    gaps = F.array(*[F.datediff(F.get("latest", n), F.get("latest", n + 1)) for n in range(GAPS)])
    due = spans.select("contact_key", "start", "end", F.get("latest", 0).alias("last_purchase_day"), F.array_max(gaps).alias("longest_gap"))
    due = due.withColumn("alert_day", F.greatest("start", F.next_day(F.date_add("last_purchase_day", F.col("longest_gap")), "Mon")))
    due = due.where((F.col("alert_day") < F.col("end")) & (F.col("alert_day") <= F.lit(until)))
    first = due.groupBy("contact_key", "last_purchase_day").agg(F.min(F.struct("alert_day", "longest_gap")).alias("first"))
    return first.select("contact_key", "last_purchase_day", "first.*")


def _checked(spark: SparkSession, path: str, before_batch: int | None = None) -> dt.date:
    """The last Monday whose alerts are written, or a day before all purchases."""
    row = current_rows(spark, f"{path}/checked", *CHECKED, before_batch).first()
    return row["monday"] if row else BEFORE_ALL


def raise_alerts(spark: SparkSession, path: str, batch_id: int, until: dt.date) -> None:
    """Write the alerts of all Mondays after those already checked up to ``until``, whose rows must all be there."""
    checked = _checked(spark, path, batch_id)
    if until <= checked:
        return
    days = current_rows(spark, f"{path}/days", *DAYS)
    append_changes(overdue_alerts(days, until).where(F.col("alert_day") > F.lit(checked)), batch_id, f"{path}/alerts")
    append_changes(spark.createDataFrame([("alerts", until)], CHECKED[2]), batch_id, f"{path}/checked")


def start_overdue_alerts(
    raw_stream: DataFrame, path: str, checkpoint: str, last_monday: dt.date | None = None, trigger_once: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Alerts for customers who are overdue, from deliveries that arrive in the order of ``received_at``.

    A Monday is checked when a row received after it has come. ``last_monday`` ends the checks; ``finish_alerts``
    makes those up to it that no later row will set off.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, typed = batch.sparkSession, type_log(batch)
        if batch_id % compact_every == 0:
            for name, columns in TABLES.items():
                compact(spark, f"{path}/{name}", *columns, before_batch=batch_id)
        fresh = known_days(typed)
        stored = current_rows(spark, f"{path}/days", *DAYS, batch_id).join(fresh, DAYS[0], "left_semi")
        append_changes(stored.union(fresh).groupBy(*DAYS[0]).agg(F.min("known_from").alias("known_from")), batch_id, f"{path}/days")
        newest = typed.agg(F.max(purchase_day(F.col("received_at")))).first()[0]
        if newest is not None:
            over = newest - dt.timedelta(days=newest.weekday() or 7)  # the last Monday before that day
            raise_alerts(spark, path, batch_id, min(over, last_monday or over))

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")).start()


def finish_alerts(spark: SparkSession, path: str, last_monday: dt.date) -> None:
    """Check the Mondays up to ``last_monday`` that are over without a later delivery.

    Alerts are written in the place of the next batch. If that comes, it finds the same ones for these Mondays.
    """
    last = max(last_batch(spark, f"{path}/{name}", columns[2]) for name, columns in TABLES.items())
    raise_alerts(spark, path, last + 1, last_monday)


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    return current_rows(spark, f"{path}/alerts", *ALERTS)
