"""Sessionization: each trip's previous trip and its session.

Sessions are defined over the order of one taxi's trips (start, then end
with nulls last, then trip key). The obvious plan, a window partitioned by
taxi, sorts every taxi's whole history in one task; a shared placeholder
vehicle can hold a large share of all trips, so that task would not scale.

The plan here works in two levels, the same way for every taxi:

* Inside each taxi-day a window finds each trip's previous trip and numbers
  the sessions opened there. A taxi's days follow its trip order.
* One summary row per taxi-day (first start, last end, sessions opened) is
  windowed per taxi, to find what precedes each day and how many sessions were
  opened before it. A taxi has at most one such row per date, however many
  trips it reports.
* The summaries join back on taxi and day, which the trips are already
  partitioned by, and settle the first trip of each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import elapsed_hours, event_date

START, END, KEY, TAXI = "trip_start_timestamp", "trip_end_timestamp", "unique_key", "taxi_id"


def trip_order(keyed: bool = True) -> list[Column]:
    """The order of a taxi's trips: start, end (nulls last), trip key."""
    return [F.col(START).asc(), F.col(END).asc_nulls_last(), *([F.col(KEY).asc()] if keyed else [])]


def sessionize(trips: DataFrame, gap_hours: float = 4.0, ties: tuple[Column, ...] = ()) -> DataFrame:
    """Add previous_trip_end_timestamp, break_hours, is_session_start, session_id.

    A trip opens a session when it is its taxi's first, when the previous
    trip's end is null, or when the whole-minute gap in hours exceeds
    `gap_hours`. session_id counts a taxi's sessions from 1. `ties` orders rows
    that agree in start, end and trip key. Trips that come with their `trip_date`
    and lie together by taxi and date are not shuffled again.

    Trips may come without their key. Those that agree in start and end then change
    places at will, which is the same for whoever does not ask which trip is which.
    """
    columns = trips.columns

    def opens(previous_end: str, start: str) -> Column:
        gap = elapsed_hours(previous_end, start)
        return F.when(F.col(previous_end).isNull() | (gap > gap_hours), 1).otherwise(0)

    # Inside each taxi-day.
    day = Window.partitionBy(TAXI, "_day").orderBy(*trip_order(KEY in columns), *ties)
    # Both halves of the plan drop rows without a day here, so they can share one scan.
    date = F.col("trip_date") if "trip_date" in columns else event_date(START)
    rows = trips.withColumn("_day", date).filter(F.col("_day").isNotNull() & F.col(TAXI).isNotNull())
    rows = rows.withColumns(
        {"_before": F.lag(END).over(day), "_first": F.row_number().over(day) == 1}
    )
    rows = rows.withColumn("_opens", F.when(F.col("_first"), 0).otherwise(opens("_before", START)))
    rows = rows.withColumn(
        "_opened", F.sum("_opens").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    # Between the days of a taxi.
    days = rows.groupBy(TAXI, "_day").agg(
        F.min(START).alias("_day_start"),
        # The end of the day's last trip; among equal starts, a null end comes last.
        F.max_by(F.col(END), F.struct(F.col(START), F.col(END).isNull(), F.col(END))).alias("_day_end"),
        F.max("_opened").alias("_day_opened"),
    )
    history = Window.partitionBy(TAXI).orderBy("_day")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_day_before", F.lag("_day_end").over(history))
    days = days.withColumn("_day_opens", opens("_day_before", "_day_start"))
    days = days.withColumn(
        "_sessions_before", F.coalesce(F.sum(F.col("_day_opens") + F.col("_day_opened")).over(earlier), F.lit(0))
    ).select(TAXI, "_day", "_day_before", "_day_opens", "_sessions_before")

    previous_end = F.when(F.col("_first"), F.col("_day_before")).otherwise(F.col("_before"))
    return rows.join(days, [TAXI, "_day"]).select(
        *columns,
        previous_end.alias("previous_trip_end_timestamp"),
        elapsed_hours(previous_end, F.col(START)).alias("break_hours"),
        (F.when(F.col("_first"), F.col("_day_opens")).otherwise(F.col("_opens")) == 1).alias("is_session_start"),
        (F.col("_sessions_before") + F.col("_day_opens") + F.col("_opened")).cast("long").alias("session_id"),
    )
