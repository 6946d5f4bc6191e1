"""Intermediate: one row per taxi and active day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    event_date,
    fixed_to_double,
    ratio,
    to_fixed,
    trim_text,
    weekday_name,
)
from fleetpulse.operators.marked_keys import key_if_marked
from fleetpulse.plans.cleaning import CLEAN_TRIPS_SQL
from fleetpulse.plans.sqltext import div, fixed, fixed_sum
from fleetpulse.plans.sqltext import trim as sql_trim

DAILY_COLUMNS = [
    "taxi_id",
    "trip_date",
    "day_of_week",
    "is_holiday",
    "holiday_name",
    "taxi_company",
    "total_trips",
    "total_miles",
    "max_trip_miles",
    "total_seconds",
    "max_trip_seconds",
    "first_trip_start_datetime",
    "last_trip_end_datetime",
    "total_revenue",
    "total_driver_earnings",
    "total_fare",
    "total_tips",
    "total_tolls",
    "total_extras",
    "revenue_per_trip",
    "driver_earnings_per_trip",
    "fare_per_trip",
    "tips_per_trip",
    "tolls_per_trip",
    "extras_per_trip",
    "seconds_per_trip",
    "miles_per_trip",
]


def first_company() -> Column:
    """The smallest non-null clean company of a taxi-day (byte order), as an aggregate."""
    return F.min("taxi_company")


def daily_totals(trips: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Per taxi and start date: trip count, distance, time, money and company.

    A trip belongs to the date it starts. Every clean row adds to the sums,
    while total_trips counts distinct keys. If `repeated` marks the keys that rows
    may share, only those are compared, and all other rows are summed up before the
    shuffle.
    """
    count = F.count_distinct("unique_key")
    if repeated is not None:
        trips = key_if_marked(trips, "unique_key", repeated, "_shared_key")
        single = F.col("unique_key").isNotNull() & F.col("_shared_key").isNull()
        count = F.count_if(single) + F.count_distinct("_shared_key")
    fare, tips, tolls, extras = (to_fixed(c) for c in ["fare", "tips", "tolls", "extras"])
    if "trip_date" not in trips.columns:
        trips = trips.withColumn("trip_date", event_date("trip_start_timestamp"))
    return trips.groupBy("taxi_id", "trip_date").agg(
        count.alias("total_trips"),
        F.sum(to_fixed("trip_miles")).alias("_miles"),
        F.max("trip_miles").alias("max_trip_miles"),
        F.sum("trip_seconds").alias("total_seconds"),
        F.max("trip_seconds").alias("max_trip_seconds"),
        F.min("trip_start_timestamp").alias("first_trip_start_datetime"),
        F.max("trip_end_timestamp").alias("last_trip_end_datetime"),
        F.sum(fare + tips + tolls + extras).alias("_revenue"),
        F.sum(fare + tips).alias("_earnings"),
        F.sum(fare).alias("_fare"),
        F.sum(tips).alias("_tips"),
        F.sum(tolls).alias("_tolls"),
        F.sum(extras).alias("_extras"),
        first_company().alias("taxi_company"),
    )


def holiday_names(calendar: DataFrame) -> DataFrame:
    """Calendar dates with trimmed, upper-cased names."""
    return calendar.select(
        F.col("holiday_date"), trim_text(F.upper("holiday_name")).alias("_holiday_name")
    )


def tag_holidays(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `_holiday_name` (trimmed, upper-cased calendar name, else null).

    The calendar has at most one row per date and does not grow with the
    trip data, so it is broadcast into a left join; a repeated date would
    multiply rows, which the calendar loader refuses.
    """
    names = holiday_names(calendar)
    return days.join(F.broadcast(names), days["trip_date"] == names["holiday_date"], "left").drop(
        "holiday_date"
    )


def finish_daily(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Taxi-day rows from fixed-point totals: weekday, holiday tag and ratios.

    `totals` has the columns of `daily_totals`.
    """
    tagged = tag_holidays(totals, calendar)
    money = {
        "total_miles": fixed_to_double("_miles"),
        "total_revenue": fixed_to_double("_revenue"),
        "total_driver_earnings": fixed_to_double("_earnings"),
        "total_fare": fixed_to_double("_fare"),
        "total_tips": fixed_to_double("_tips"),
        "total_tolls": fixed_to_double("_tolls"),
        "total_extras": fixed_to_double("_extras"),
    }
    out = tagged.select(
        "*",
        weekday_name("trip_date").alias("day_of_week"),
        F.when(F.col("_holiday_name").isNotNull(), 1).otherwise(0).alias("is_holiday"),
        F.col("_holiday_name").alias("holiday_name"),
        *[v.alias(k) for k, v in money.items()],
    )
    n = F.col("total_trips")
    out = out.select(
        *[c for c in DAILY_COLUMNS if not c.endswith("_per_trip")],
        ratio("total_revenue", n).alias("revenue_per_trip"),
        ratio("total_driver_earnings", n).alias("driver_earnings_per_trip"),
        ratio("total_fare", n).alias("fare_per_trip"),
        ratio("total_tips", n).alias("tips_per_trip"),
        ratio("total_tolls", n).alias("tolls_per_trip"),
        ratio("total_extras", n).alias("extras_per_trip"),
        ratio("total_seconds", n).alias("seconds_per_trip"),
        ratio("total_miles", n).alias("miles_per_trip"),
    )
    return out.withColumns(
        {"is_holiday": F.col("is_holiday").cast("int"), "total_trips": n.cast("long")}
    ).select(*DAILY_COLUMNS)


def taxi_daily_metrics(trips: DataFrame, calendar: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Taxi-day facts tagged with weekday and holiday, with per-trip ratios."""
    return finish_daily(daily_totals(trips, repeated), calendar)


def _daily_sql(clean_sql: str) -> str:
    trim = sql_trim
    charges = f"{fixed('fare')} + {fixed('tips')}"
    return f"""
WITH clean_trips AS ({clean_sql}),
days AS (
    SELECT taxi_id, CAST(trip_start_timestamp AS DATE) AS trip_date,
        CAST(count(DISTINCT unique_key) AS BIGINT) AS total_trips,
        {fixed_sum('trip_miles')} AS total_miles,
        max(trip_miles) AS max_trip_miles,
        CAST(sum(trip_seconds) AS BIGINT) AS total_seconds,
        max(trip_seconds) AS max_trip_seconds,
        min(trip_start_timestamp) AS first_trip_start_datetime,
        max(trip_end_timestamp) AS last_trip_end_datetime,
        CAST(sum({charges} + {fixed('tolls')} + {fixed('extras')}) AS DOUBLE) / 10000 AS total_revenue,
        CAST(sum({charges}) AS DOUBLE) / 10000 AS total_driver_earnings,
        {fixed_sum('fare')} AS total_fare, {fixed_sum('tips')} AS total_tips,
        {fixed_sum('tolls')} AS total_tolls, {fixed_sum('extras')} AS total_extras,
        min(taxi_company) AS taxi_company
    FROM clean_trips GROUP BY 1, 2
),
cal AS (SELECT holiday_date, {trim('upper(holiday_name)')} AS holiday_name FROM holiday_calendar)
SELECT d.taxi_id, d.trip_date, dayname(d.trip_date) AS day_of_week,
    CAST(CASE WHEN cal.holiday_name IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
    cal.holiday_name, d.taxi_company, d.total_trips, d.total_miles, d.max_trip_miles,
    d.total_seconds, d.max_trip_seconds, d.first_trip_start_datetime, d.last_trip_end_datetime,
    d.total_revenue, d.total_driver_earnings, d.total_fare, d.total_tips, d.total_tolls, d.total_extras,
    {div('d.total_revenue', 'd.total_trips')} AS revenue_per_trip,
    {div('d.total_driver_earnings', 'd.total_trips')} AS driver_earnings_per_trip,
    {div('d.total_fare', 'd.total_trips')} AS fare_per_trip,
    {div('d.total_tips', 'd.total_trips')} AS tips_per_trip,
    {div('d.total_tolls', 'd.total_trips')} AS tolls_per_trip,
    {div('d.total_extras', 'd.total_trips')} AS extras_per_trip,
    {div('d.total_seconds', 'd.total_trips')} AS seconds_per_trip,
    {div('d.total_miles', 'd.total_trips')} AS miles_per_trip
FROM days d LEFT JOIN cal ON d.trip_date = cal.holiday_date
"""


# Taxi-day facts, as plain SQL over the raw trips and the calendar.
TAXI_DAILY_METRICS_SQL = _daily_sql(CLEAN_TRIPS_SQL)
