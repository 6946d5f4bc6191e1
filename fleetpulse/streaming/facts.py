"""Streaming taxi-day facts, hourly fleet demand, sessions and alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import MONEY_SCALE, clock_hour, event_date, to_fixed
from fleetpulse.plans import daily, sessions
from fleetpulse.plans.cleaning import CLEAN_TRIPS_SQL
from fleetpulse.plans.sqltext import fixed
from fleetpulse.plans.builds import Warehouse, month_of, taxi_group
from fleetpulse.plans.incremental import refresh_work_sessions
from fleetpulse.sources.store import part_values

# Each clean row is expanded into tagged items; de-duplicating the items
# across batches turns distinct counts into plain counts, which streaming
# aggregation supports: item 0 is the row itself (keyed by its digest, so
# every distinct row adds to sums once), item 1 its trip key, item 2 its taxi.
ROW, KEY, TAXI = 0, 1, 2


def _items(clean_rows: DataFrame, group: list[str], kinds: list[int]) -> DataFrame:
    ids = {ROW: F.col("_fp"), KEY: F.col("unique_key"), TAXI: F.col("taxi_id")}
    kind = F.explode(F.array(*[F.lit(k) for k in kinds])).alias("_kind")
    x = clean_rows.select("*", kind)
    ident = F.when(F.col("_kind") == ROW, ids[ROW])
    for k in kinds:
        if k != ROW:
            ident = ident.when(F.col("_kind") == k, ids[k])
    return x.withColumn("_id", ident).dropDuplicates([*group, "_kind", "_id"])


def daily_stream_totals(clean_rows: DataFrame) -> DataFrame:
    """Running taxi-day totals from a stream of clean rows carrying `_fp`.

    The output has the columns of `daily.daily_totals`; in update mode each
    batch emits the complete current totals of the taxi-days it touched.
    """
    dated = clean_rows.withColumn("trip_date", event_date("trip_start_timestamp"))
    items = _items(dated, ["taxi_id", "trip_date"], [ROW, KEY])
    row = F.col("_kind") == ROW

    def on_row(c):
        return F.when(row, c)

    fare, tips, tolls, extras = (to_fixed(c) for c in ["fare", "tips", "tolls", "extras"])
    return items.groupBy("taxi_id", "trip_date").agg(
        F.count_if(F.col("_kind") == KEY).alias("total_trips"),
        F.sum(on_row(to_fixed("trip_miles"))).alias("_miles"),
        F.max(on_row(F.col("trip_miles"))).alias("max_trip_miles"),
        F.sum(on_row(F.col("trip_seconds"))).alias("total_seconds"),
        F.max(on_row(F.col("trip_seconds"))).alias("max_trip_seconds"),
        F.min(on_row(F.col("trip_start_timestamp"))).alias("first_trip_start_datetime"),
        F.max(on_row(F.col("trip_end_timestamp"))).alias("last_trip_end_datetime"),
        F.sum(on_row(fare + tips + tolls + extras)).alias("_revenue"),
        F.sum(on_row(fare + tips)).alias("_earnings"),
        F.sum(on_row(fare)).alias("_fare"),
        F.sum(on_row(tips)).alias("_tips"),
        F.sum(on_row(tolls)).alias("_tolls"),
        F.sum(on_row(extras)).alias("_extras"),
        F.min(on_row(F.col("taxi_company"))).alias("taxi_company"),
    )


HOURLY_COLUMNS = ["window_start", "window_end", "trips", "active_taxis", "total_revenue"]


def hourly_stream_totals(clean_rows: DataFrame) -> DataFrame:
    """Running per-hour trips, active taxis and revenue from clean rows."""
    hour = clock_hour("trip_start_timestamp")
    items = _items(clean_rows.withColumn("window_start", hour), ["window_start"], [ROW, KEY, TAXI])
    revenue = to_fixed("fare") + to_fixed("tips") + to_fixed("tolls") + to_fixed("extras")
    return items.groupBy("window_start").agg(
        F.count_if(F.col("_kind") == KEY).cast("long").alias("trips"),
        F.count_if(F.col("_kind") == TAXI).cast("long").alias("active_taxis"),
        F.sum(F.when(F.col("_kind") == ROW, revenue)).alias("_revenue"),
    )


def finish_hourly(totals: DataFrame) -> DataFrame:
    return totals.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "trips",
        "active_taxis",
        (F.col("_revenue").cast("double") / F.lit(float(MONEY_SCALE))).alias("total_revenue"),
    )


def upsert(wh: Warehouse, layer: str, name: str, updates: DataFrame, keys: list[str], part: Column) -> None:
    """Replace the rows of `keys` found in `updates` and commit the changed parts.

    Re-applying the same updates gives the same table, so replaying a batch
    after a restart is harmless.
    """
    updates = updates.persist()
    try:
        parts = part_values(updates, part)
        rows = updates
        if wh.store.exists(layer, name):
            kept = wh.store.read(layer, name, parts).join(updates.select(*keys), keys, "left_anti")
            rows = kept.select(*updates.columns).unionByName(updates)
        wh.store.commit(layer, name, wh.store.write_parts(rows, layer, name, part, parts))
    finally:
        updates.unpersist()


def daily_batch_writer(wh: Warehouse, calendar: DataFrame) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: finish updated taxi-day totals and upsert them."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(wh, "intermediate", "taxi_daily_metrics", daily.finish_daily(batch, calendar),
               ["taxi_id", "trip_date"], month_of("trip_date"))

    return write


def hourly_batch_writer(wh: Warehouse) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(wh, "mart", "hourly_fleet_demand", finish_hourly(batch), ["window_start"],
               month_of("window_start"))

    return write


ALERT_COLUMNS = [
    "taxi_id",
    "session_id",
    "session_start_timestamp",
    "session_duration_hours",
    "break_before_session_hours",
    "long_shift",
    "short_break",
]


def overwork_alerts(work_sessions: DataFrame) -> DataFrame:
    """Sessions running past the long-shift limit or after a short break."""
    flagged = work_sessions.filter((F.col("is_long_shift") == 1) | (F.col("is_short_break") == 1))
    return flagged.select(
        "taxi_id",
        "session_id",
        "session_start_timestamp",
        "session_duration_hours",
        "break_before_session_hours",
        F.col("is_long_shift").alias("long_shift"),
        F.col("is_short_break").alias("short_break"),
    )


def session_batch_writer(
    wh: Warehouse, read_clean: Callable[[list[int]], DataFrame], **session_options
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function over newly arrived clean rows.

    The taxis in the batch are touched: their sessions are rebuilt from all
    of their clean trips so far (late trips can split, join or renumber
    sessions), and the alerts follow from the sessions. Groups of taxis that
    the batch does not touch keep their stored files. Only the taxi folders of the batch
    are read back (at most a fixed number of folder ids reach the driver).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("taxi_id").distinct()
        buckets = [r[0] for r in batch.select("taxi_bucket").distinct().collect()]
        if not buckets:
            return
        clean = read_clean(buckets)
        groups = part_values(touched, taxi_group())
        if wh.store.exists("intermediate", "work_sessions"):
            stored = wh.store.read("intermediate", "work_sessions", groups)
            refreshed = refresh_work_sessions(stored, clean, touched, **session_options)
        else:
            refreshed = sessions.work_sessions(clean.join(touched, "taxi_id", "left_semi"), **session_options)
        wh.store_parts("work_sessions", refreshed, groups)
        alerts = overwork_alerts(wh.store.read("intermediate", "work_sessions", groups))
        folders = wh.store.write_parts(alerts, "mart", "overwork_alerts", taxi_group(), groups)
        wh.store.commit("mart", "overwork_alerts", folders)

    return write


def _stream_sql():
    revenue = f"{fixed('fare')} + {fixed('tips')} + {fixed('tolls')} + {fixed('extras')}"
    hourly = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT date_trunc('hour', trip_start_timestamp) AS window_start,
    date_trunc('hour', trip_start_timestamp) + INTERVAL 1 HOUR AS window_end,
    CAST(count(DISTINCT unique_key) AS BIGINT) AS trips,
    CAST(count(DISTINCT taxi_id) AS BIGINT) AS active_taxis,
    CAST(sum({revenue}) AS DOUBLE) / 10000 AS total_revenue
FROM clean_trips GROUP BY 1, 2
"""
    alerts = f"""
SELECT taxi_id, session_id, session_start_timestamp, session_duration_hours,
    break_before_session_hours, is_long_shift AS long_shift, is_short_break AS short_break
FROM ({sessions.WORK_SESSIONS_SQL}) WHERE is_long_shift = 1 OR is_short_break = 1
"""
    return hourly, alerts


# The final tables of the hourly-demand and alert streams, as plain SQL.
STREAM_HOURLY_FLEET_DEMAND_SQL, STREAM_OVERWORK_ALERTS_SQL = _stream_sql()
