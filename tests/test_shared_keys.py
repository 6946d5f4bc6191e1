"""Trips are compared only where rows may share a trip key."""

from pyspark.sql import functions as F

from fleetpulse.operators.marked_keys import mark_repeated
from fleetpulse.plans import cleaning, daily, operations, quality, quarantine
from fleetpulse.sources.schemas import CLEAN_TRIP_COLUMNS
from tests.rows import calendar_df, trip, trips_df
from tests.test_plans import _plan

# Made-up trips: k1 has an exact repeat and another version, k3 and k4 differ in which column is null.
ROWS = [
    trip("k1"),
    trip("k1"),
    trip("k1", fare=11.0),
    trip("k2"),
    trip("k3", pickup_census_tract=5),
    trip("k3", dropoff_census_tract=5),
    trip("k4", taxi="T2"),
]


def _counts(days):
    return {r.taxi_id: (r.total_trips, r.total_fare) for r in days.collect()}


def test_taxi_days_count_each_shared_key_once(spark):
    raw, calendar = trips_df(spark, ROWS), calendar_df(spark, [("2023-12-25", "Christmas")])
    clean = cleaning.clean_trips(raw)
    wanted = {"T1": (3, 51.0), "T2": (1, 10.0)}
    marked = daily.taxi_daily_metrics(clean, calendar, mark_repeated(clean, "unique_key"))
    assert _counts(marked) == _counts(daily.taxi_daily_metrics(clean, calendar)) == wanted
    assert _counts(daily.taxi_daily_metrics(cleaning.trips_by_day(raw, CLEAN_TRIP_COLUMNS), calendar)) == wanted


def test_taxi_days_shuffle_the_trips_once(spark):
    days = daily.daily_totals(cleaning.trips_by_day(trips_df(spark, ROWS), CLEAN_TRIP_COLUMNS))
    assert _plan(days).count("Exchange") == 1


def test_only_rows_with_a_shared_key_are_looked_up(spark):
    trips = cleaning.normalise(trips_df(spark, ROWS))
    checked = quarantine.with_failed_checks("clean_trips", trips)
    failed = {r.unique_key: r.n for r in checked.filter(F.size("failed_checks") > 0).groupBy("unique_key").agg(F.count("*").alias("n")).collect()}
    assert failed == {"k1": 3, "k3": 2} and checked.count() == 7
    assert "LeftAnti" in _plan(checked)


def test_versions_of_a_trip_are_one_without_grouping_the_others(spark):
    trips = cleaning.normalise(trips_df(spark, [*ROWS, trip("k1", end="2023-03-01 09:00")]))
    driven = operations._driven(trips)
    assert sorted((r.taxi_id, r._end.hour) for r in driven.collect()) == [("T1", 8), ("T1", 8), ("T1", 9), ("T2", 8)]
    assert "LeftSemi" in _plan(driven)


def test_checks_of_stored_trips_shuffle_only_shared_keys(spark):
    rows = [*ROWS, trip(None), trip(None), trip("k5", taxi=None)]
    trips = cleaning.normalise(trips_df(spark, rows))
    stored = quality.relation_checks("clean_trips", trips, stored=True)
    failures = {(r.column_name, r.check_name): r.failures for r in stored.collect()}
    assert failures["unique_key", "unique"] == 2 and failures["unique_key", "not_null"] == 2
    assert sorted(stored.collect()) == sorted(quality.relation_checks("clean_trips", trips).collect())
    assert "LeftSemi" in _plan(stored)
