"""Demand and supply forecasts from the fleet's daily history.

Both work on the daily fleet series (one row per date with trips), whose
size grows with the time span and not with the trip volume.

* Daily demand: a seasonal profile. Each coming day is forecast as the
  mean of the same weekday over the trailing `history_weeks` weeks of
  ordinary (non-holiday) days; a coming holiday is scaled by the mean
  change its past occurrences showed against their baselines (the same
  holiday name when it has history, all holidays otherwise).
* Holiday supply: each coming calendar holiday is forecast as the mean of
  the last `lookback_days` ordinary days of history, scaled the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import trim_text, weekday_name


def _holiday_effects(impact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean past change per holiday name, and over all holidays (one row)."""
    metrics = {
        "trips": "pct_change_trips",
        "revenue": "pct_change_revenue",
        "active_taxis": "pct_change_active_taxi_count",
    }
    by_name = impact.groupBy("holiday_name").agg(
        F.count(F.lit(1)).cast("long").alias("past_occurrences"),
        *[F.avg(c).alias(f"_name_{m}") for m, c in metrics.items()],
    )
    overall = impact.agg(*[F.avg(c).alias(f"_all_{m}") for m, c in metrics.items()])
    return by_name, overall


def _upcoming_calendar(calendar: DataFrame) -> DataFrame:
    return calendar.select(
        F.col("holiday_date"), trim_text(F.upper("holiday_name")).alias("holiday_name")
    )


def daily_demand_forecast(
    fleet: DataFrame,
    impact: DataFrame,
    calendar: DataFrame,
    horizon_days: int = 14,
    history_weeks: int = 8,
) -> DataFrame:
    """Expected trips, revenue and active taxis for the next `horizon_days`."""
    last = fleet.agg(F.max("trip_date").alias("_last"))
    recent = (
        fleet.crossJoin(F.broadcast(last))
        .filter(
            (F.col("trip_date") > F.date_sub("_last", 7 * history_weeks)) & (F.col("is_holiday") == 0)
        )
        .groupBy(weekday_name("trip_date").alias("day_of_week"))
        .agg(
            F.avg("total_trips").alias("_trips"),
            F.avg("total_revenue").alias("_revenue"),
            F.avg("active_taxi_count").alias("_taxis"),
            F.count(F.lit(1)).cast("long").alias("basis_days"),
        )
    )
    days = last.select(
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias(
            "forecast_date"
        )
    ).withColumn("day_of_week", weekday_name("forecast_date"))
    by_name, overall = _holiday_effects(impact)
    cal = _upcoming_calendar(calendar)
    out = (
        days.join(recent, "day_of_week", "left")
        .join(F.broadcast(cal), days["forecast_date"] == cal["holiday_date"], "left")
        .join(by_name, "holiday_name", "left")
        .crossJoin(F.broadcast(overall))
    )

    def scale(m: str) -> F.Column:
        effect = F.coalesce(F.col(f"_name_{m}"), F.col(f"_all_{m}"), F.lit(0.0))
        return F.when(F.col("holiday_name").isNull(), F.lit(1.0)).otherwise(F.lit(1.0) + effect)

    return out.select(
        "forecast_date",
        "day_of_week",
        F.when(F.col("holiday_name").isNotNull(), 1).otherwise(0).cast("int").alias("is_holiday"),
        "holiday_name",
        (F.col("_trips") * scale("trips")).alias("expected_trips"),
        (F.col("_revenue") * scale("revenue")).alias("expected_revenue"),
        (F.col("_taxis") * scale("active_taxis")).alias("expected_active_taxis"),
        F.coalesce("basis_days", F.lit(0)).cast("long").alias("basis_days"),
    ).orderBy("forecast_date")


def holiday_supply_forecast(
    fleet: DataFrame,
    impact: DataFrame,
    calendar: DataFrame,
    lookback_days: int = 28,
) -> DataFrame:
    """Expected active taxis and trips on each calendar holiday after the data."""
    last = fleet.agg(F.max("trip_date").alias("_last"))
    ordinary = (
        fleet.crossJoin(F.broadcast(last))
        .filter((F.col("trip_date") > F.date_sub("_last", lookback_days)) & (F.col("is_holiday") == 0))
        .agg(
            F.avg("active_taxi_count").alias("baseline_active_taxis"),
            F.avg("total_trips").alias("baseline_trips"),
            F.count(F.lit(1)).cast("long").alias("baseline_days"),
        )
    )
    upcoming = (
        _upcoming_calendar(calendar)
        .crossJoin(F.broadcast(last))
        .filter(F.col("holiday_date") > F.col("_last"))
        .drop("_last")
    )
    by_name, overall = _holiday_effects(impact)
    out = (
        upcoming.join(by_name, "holiday_name", "left")
        .crossJoin(F.broadcast(overall))
        .crossJoin(F.broadcast(ordinary))
    )
    # A holiday seen before may still lack a baseline to compare it with.
    same = F.col("past_occurrences").isNotNull() & F.col("_name_trips").isNotNull()
    taxis_effect = F.when(same, F.col("_name_active_taxis")).otherwise(F.col("_all_active_taxis"))
    trips_effect = F.when(same, F.col("_name_trips")).otherwise(F.col("_all_trips"))
    return out.select(
        "holiday_date",
        "holiday_name",
        "baseline_days",
        "baseline_active_taxis",
        "baseline_trips",
        taxis_effect.alias("expected_pct_change_active_taxis"),
        trips_effect.alias("expected_pct_change_trips"),
        (F.col("baseline_active_taxis") * (1 + F.coalesce(taxis_effect, F.lit(0.0)))).alias(
            "forecast_active_taxis"
        ),
        (F.col("baseline_trips") * (1 + F.coalesce(trips_effect, F.lit(0.0)))).alias("forecast_trips"),
        F.coalesce("past_occurrences", F.lit(0)).cast("long").alias("past_occurrences"),
        F.when(same, F.lit("same_holiday")).otherwise(F.lit("all_holidays")).alias("basis"),
    ).orderBy("holiday_date")


def holdout_split(fleet: DataFrame, holdout_days: int) -> tuple[DataFrame, DataFrame]:
    """Split the daily series into history and the last `holdout_days` days."""
    cut = fleet.agg(F.date_sub(F.max("trip_date"), holdout_days).alias("_cut"))
    tagged = fleet.crossJoin(F.broadcast(cut))
    history = tagged.filter(F.col("trip_date") <= F.col("_cut")).drop("_cut")
    held = tagged.filter(F.col("trip_date") > F.col("_cut")).drop("_cut")
    return history, held


def forecast_error(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Mean absolute error of expected trips over the days both cover."""
    joined = forecast.join(actual, forecast["forecast_date"] == actual["trip_date"])
    return joined.agg(
        F.avg(F.abs(F.col("expected_trips") - F.col("total_trips"))).alias("mae_trips"),
        F.count(F.lit(1)).alias("days"),
    )
