"""Marts: fleet-wide daily activity and each holiday against its baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    MONEY_SCALE,
    pct_change,
    ratio,
    to_fixed,
)
from fleetpulse.plans.daily import TAXI_DAILY_METRICS_SQL
from fleetpulse.plans.sqltext import div, fixed_sum

FLEET_COLUMNS = [
    "trip_date",
    "is_holiday",
    "holiday_name",
    "active_taxi_count",
    "total_trips",
    "total_driver_earnings",
    "total_revenue",
    "total_miles",
    "total_trip_hours",
    "revenue_per_trip",
    "driver_earnings_per_trip",
    "trips_per_taxi",
]

# Daily metric name -> the name its baseline and change columns use.
BASELINE_METRICS = [
    ("active_taxi_count", "active_taxi_count"),
    ("total_trips", "trips"),
    ("total_driver_earnings", "driver_earnings"),
    ("total_revenue", "revenue"),
    ("total_miles", "miles"),
    ("total_trip_hours", "trip_hours"),
    ("driver_earnings_per_trip", "driver_earnings_per_trip"),
    ("revenue_per_trip", "revenue_per_trip"),
    ("trips_per_taxi", "trips_per_taxi"),
]


def fleet_daily_metrics(daily: DataFrame) -> DataFrame:
    """One row per date with trips: fleet totals and per-trip/per-taxi ratios.

    Taxi-day rows are unique per taxi and date, so counting rows counts
    distinct active taxis without a distinct aggregate.
    """
    scale = F.lit(float(MONEY_SCALE))
    agg = daily.groupBy("trip_date").agg(
        F.max("is_holiday").cast("int").alias("is_holiday"),
        F.max("holiday_name").alias("holiday_name"),
        F.count(F.lit(1)).cast("long").alias("active_taxi_count"),
        F.sum("total_trips").cast("long").alias("total_trips"),
        (F.sum(to_fixed("total_driver_earnings")).cast("double") / scale).alias("total_driver_earnings"),
        (F.sum(to_fixed("total_revenue")).cast("double") / scale).alias("total_revenue"),
        (F.sum(to_fixed("total_miles")).cast("double") / scale).alias("total_miles"),
        (F.sum("total_seconds").cast("double") / F.lit(3600.0)).alias("total_trip_hours"),
    )
    return agg.withColumns(
        {
            "revenue_per_trip": ratio("total_revenue", "total_trips"),
            "driver_earnings_per_trip": ratio("total_driver_earnings", "total_trips"),
            "trips_per_taxi": ratio("total_trips", "active_taxi_count"),
        }
    ).select(*FLEET_COLUMNS)


def fleet_daily(daily: DataFrame) -> DataFrame:
    """The fleet's daily series (the same as `fleet_daily_metrics`)."""
    return fleet_daily_metrics(daily)


def observed_holidays(fleet: DataFrame) -> DataFrame:
    """Date and name of the holidays that had trips (fleet days are unique by date)."""
    return fleet.filter(F.col("is_holiday") == 1).select("trip_date", "holiday_name")


def non_holiday_days(fleet: DataFrame, holidays: DataFrame) -> DataFrame:
    """Fleet days that are not observed holidays (an anti-join on the date)."""
    return fleet.join(holidays.select("trip_date"), "trip_date", "left_anti")


def lookback_join(holidays: DataFrame, days: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Each holiday paired with the days in [holiday - lookback, holiday - 1].

    Rather than a range join, each holiday is expanded to its lookback dates
    (a fixed number per holiday) and joined to the days on the date. A
    holiday with no such day keeps one row with nulls.
    """
    dates = holidays.select(
        F.col("trip_date").alias("_holiday"),
        F.explode(
            F.sequence(F.date_sub("trip_date", lookback_days), F.date_sub("trip_date", 1))
        ).alias("_day"),
    )
    paired = dates.join(days, dates["_day"] == days["trip_date"], "inner").drop("_day", "trip_date")
    return holidays.select(F.col("trip_date").alias("_holiday")).join(paired, "_holiday", "left")


def holiday_baseline(joined: DataFrame) -> DataFrame:
    """Per holiday: the unweighted mean of each daily metric over its baseline days."""
    return joined.groupBy("_holiday").agg(
        *[F.avg(m).alias(f"baseline_4w_avg_daily_{name}") for m, name in BASELINE_METRICS]
    )


def holiday_metrics(holidays: DataFrame, fleet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each observed holiday with its day's fleet metrics and its baseline."""
    metrics = fleet.select("trip_date", *[m for m, _ in BASELINE_METRICS])
    with_day = holidays.join(metrics, "trip_date", "left")
    return with_day.join(baseline, with_day["trip_date"] == baseline["_holiday"], "left").drop("_holiday")


def holiday_timeline(impact: DataFrame) -> DataFrame:
    """Holidays in date order."""
    return impact.orderBy("trip_date")


def holiday_impact_rows(fleet: DataFrame, lookback_days: int = 28) -> DataFrame:
    """The holiday impact rows in no particular order (for further processing).

    Baseline days are dates in the lookback window that have trips and are
    not holidays; a holiday with none keeps its row with null baselines.
    `fleet` holds one row per date: its size grows with the time span, not
    with the trip volume. It is read several times, so store it first where
    it is costly to compute.
    """
    holidays = observed_holidays(fleet)
    ordinary = non_holiday_days(fleet, holidays)
    baseline = holiday_baseline(lookback_join(holidays, ordinary, lookback_days))
    joined = holiday_metrics(holidays, fleet, baseline)
    return joined.select(
        "trip_date",
        "holiday_name",
        F.date_sub("trip_date", lookback_days).alias("baseline_period_start"),
        F.date_sub("trip_date", 1).alias("baseline_period_end"),
        *[m for m, _ in BASELINE_METRICS],
        *[f"baseline_4w_avg_daily_{name}" for _, name in BASELINE_METRICS],
        *[
            pct_change(m, f"baseline_4w_avg_daily_{name}").alias(f"pct_change_{name}")
            for m, name in BASELINE_METRICS
        ],
    )


def holiday_impact(daily: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Each holiday with trips against the mean of its preceding ordinary days,
    in date order."""
    return holiday_timeline(holiday_impact_rows(fleet_daily(daily), lookback_days))


def holiday_impact_by_name(impact: DataFrame) -> DataFrame:
    """Per holiday name: occurrences and mean changes (nulls left out)."""
    return impact.groupBy("holiday_name").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"),
        F.avg("pct_change_trips").alias("avg_pct_change_trips"),
        F.avg("pct_change_active_taxi_count").alias("avg_pct_change_active_taxi_count"),
        F.avg("pct_change_driver_earnings").alias("avg_pct_change_driver_earnings"),
        F.avg("pct_change_revenue").alias("avg_pct_change_revenue"),
    )


def _fleet_sql(daily_sql: str) -> str:
    return f"""
WITH taxi_daily_metrics AS ({daily_sql}),
sums AS (
    SELECT trip_date, CAST(max(is_holiday) AS INTEGER) AS is_holiday, max(holiday_name) AS holiday_name,
        CAST(count(DISTINCT taxi_id) AS BIGINT) AS active_taxi_count,
        CAST(sum(total_trips) AS BIGINT) AS total_trips,
        {fixed_sum('total_driver_earnings')} AS total_driver_earnings,
        {fixed_sum('total_revenue')} AS total_revenue,
        {fixed_sum('total_miles')} AS total_miles,
        CAST(sum(total_seconds) AS DOUBLE) / 3600 AS total_trip_hours
    FROM taxi_daily_metrics GROUP BY trip_date
)
SELECT *, {div('total_revenue', 'total_trips')} AS revenue_per_trip,
    {div('total_driver_earnings', 'total_trips')} AS driver_earnings_per_trip,
    {div('total_trips', 'active_taxi_count')} AS trips_per_taxi
FROM sums
"""


def _impact_sql(daily_sql: str) -> str:
    means = ",\n        ".join(
        f"avg(o.{m}) AS baseline_4w_avg_daily_{name}" for m, name in BASELINE_METRICS
    )
    changes = ",\n    ".join(
        f"(CAST(h.{m} AS DOUBLE) - b.baseline_4w_avg_daily_{name}) "
        f"/ NULLIF(b.baseline_4w_avg_daily_{name}, 0) AS pct_change_{name}"
        for m, name in BASELINE_METRICS
    )
    metrics = ", ".join(f"h.{m}" for m, _ in BASELINE_METRICS)
    baselines = ", ".join(f"b.baseline_4w_avg_daily_{name}" for _, name in BASELINE_METRICS)
    return f"""
WITH fleet AS ({_fleet_sql(daily_sql)}),
holidays AS (SELECT * FROM fleet WHERE is_holiday = 1),
baseline AS (
    SELECT h.trip_date,
        {means}
    FROM holidays h
    JOIN fleet o ON o.is_holiday = 0 AND o.trip_date >= h.trip_date - 28 AND o.trip_date < h.trip_date
    GROUP BY h.trip_date
)
SELECT h.trip_date, h.holiday_name, h.trip_date - 28 AS baseline_period_start,
    h.trip_date - 1 AS baseline_period_end, {metrics}, {baselines},
    {changes}
FROM holidays h LEFT JOIN baseline b ON h.trip_date = b.trip_date
ORDER BY h.trip_date
"""


# Fleet days, holiday impact and its per-name summary, as plain SQL.
FLEET_DAILY_METRICS_SQL = f"""
SELECT {", ".join(FLEET_COLUMNS)} FROM ({_fleet_sql(TAXI_DAILY_METRICS_SQL)})
"""
HOLIDAY_IMPACT_SQL = _impact_sql(TAXI_DAILY_METRICS_SQL)
HOLIDAY_IMPACT_BY_NAME_SQL = f"""
SELECT holiday_name, CAST(count(*) AS BIGINT) AS occurrences,
    avg(pct_change_trips) AS avg_pct_change_trips,
    avg(pct_change_active_taxi_count) AS avg_pct_change_active_taxi_count,
    avg(pct_change_driver_earnings) AS avg_pct_change_driver_earnings,
    avg(pct_change_revenue) AS avg_pct_change_revenue
FROM ({HOLIDAY_IMPACT_SQL}) GROUP BY holiday_name
"""
