"""Plan checks: the trip-level jobs stay in the JVM and never funnel trip
rows through one partition."""

import contextlib
import io

import pytest

from fleetpulse import jobs

TRIP_LEVEL = [
    "clean_trips",
    "taxi_daily_metrics",
    "work_sessions",
    "trip_gaps",
    "trip_sessions",
    "trip_revenue",
    "hourly_demand_curve",
    "hourly_demand_by_area",
    "conflicting_trip_keys",
    "approx_daily_active_taxis",
]


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", TRIP_LEVEL)
def test_trip_level_plans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_clean_scan_pushes_filters(spark, data_dir):
    plan = _plan(jobs.TripTables(spark, f"{data_dir}/sf0.001").clean)
    assert "GreaterThan(trip_seconds,30)" in plan and "IsNotNull(trip_start_timestamp)" in plan


def test_taxi_days_read_the_trips_once(spark, data_dir):
    plan = _plan(jobs.TripTables(spark, f"{data_dir}/sf0.001").daily)
    assert plan.count("taxi_trips.parquet") == 1


def test_earners_read_only_trips_of_the_period(spark, data_dir):
    plan = _plan(jobs.TripTables(spark, f"{data_dir}/sf0.001").recent_days(), "formatted")
    assert plan.count("taxi_trips.parquet") == 1
    assert "GreaterThanOrEqual(trip_start_timestamp" in plan


def test_sessions_read_the_trips_once(spark, data_dir):
    sessions = jobs.TripTables(spark, f"{data_dir}/sf0.001").sessions
    sessions.collect()
    final = _plan(sessions).split("Initial Plan")[0]
    assert final.count("taxi_trips.parquet") == 1
    assert "ReusedExchange" in final
