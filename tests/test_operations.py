"""Fleet reports on small made-up trips, and shared taxi ids against all pairs."""

import datetime as dt

import pytest

from fleetpulse import jobs
from fleetpulse.plans import cleaning, operations
from tests.rows import calendar_df, trip, trips_df


def _clean(spark, rows):
    return cleaning.clean_trips(trips_df(spark, rows))


def test_only_short_breaks_count_as_waiting(spark):
    clean = _clean(
        spark,
        [
            trip("k1", start="2023-03-01 08:00", end="2023-03-01 08:10"),
            trip("k2", start="2023-03-01 09:10", end="2023-03-01 09:20"),
            trip("k3", start="2023-03-01 14:00", end="2023-03-01 14:10", pickup_community_area=None),
        ],
    )
    got = {r.hour_of_day: r for r in operations.area_earnings_per_hour(clean).collect()}
    assert {h: r.waiting_hours for h, r in got.items()} == {8: 0, 9: 1, 14: 0}
    assert got[9].driver_earnings_per_working_hour == pytest.approx(12 / (1 + 1 / 6))
    assert got[14].pickup_community_area is None


def test_holiday_areas_average_over_all_ordinary_days(spark):
    clean = _clean(
        spark,
        [
            trip("k1", start="2023-03-01 08:00", end=None, fare=8.0),
            trip("k2", start="2023-03-02 08:00", end=None, pickup_community_area=None),
            trip("k3", start="2023-03-03 08:00", end=None, fare=12.0),
        ],
    )
    rows = operations.holiday_area_impact(clean, calendar_df(spark, [("2023-03-03", " May day ")])).collect()
    got = {r.pickup_community_area: r for r in rows}
    assert set(got) == {8, None}
    assert (got[8].holiday_name, got[8].trip_date) == ("MAY DAY", dt.date(2023, 3, 3))
    assert (got[8].trips, got[8].baseline_trips, got[8].pct_change_trips) == (1, 0.5, 1.0)
    assert (got[8].baseline_fare_per_trip, got[8].pct_change_fare_per_trip) == (8.0, 0.5)
    assert (got[None].trips, got[None].fare_per_trip, got[None].pct_change_trips) == (0, None, -1.0)


def test_routes_keep_direction_and_null_areas(spark):
    clean = _clean(
        spark,
        [
            trip("k1", trip_miles=None),
            trip("k2", pickup_community_area=32, dropoff_community_area=8),
            trip("k3", pickup_community_area=None),
            trip("k4", dropoff_community_area=None),
        ],
    )
    efficient = spark.createDataFrame([("T1", True)], "taxi_id string, is_efficient boolean")
    period = spark.sql("SELECT DATE'2023-01-01' AS period_start_date, DATE'2023-03-01' AS period_end_date")
    rows = operations.efficient_earner_routes(clean, efficient, period).collect()
    got = {(r.pickup_community_area, r.dropoff_community_area): tuple(r)[3:] for r in rows}
    assert got == {
        (8, 32): (1, 0.25, 0.5, 12.0, None),
        (32, 8): (1, 0.25, 0.25, 12.0, 2.0),
        (None, 32): (1, 0.25, 0.5, 12.0, 2.0),
        (8, None): (1, 0.25, 0.25, 12.0, 2.0),
    }


def _shared_by_pairs(clean):
    """Overlaps by comparing every pair of a taxi's trips."""
    spans = {}
    for r in clean.collect():
        start, end = spans.get((r.taxi_id, r.unique_key), (dt.datetime.max, dt.datetime.min))
        spans[r.taxi_id, r.unique_key] = (
            min(start, r.trip_start_timestamp),
            max(end, r.trip_end_timestamp or dt.datetime.min),
        )
    taxis = {}
    for (taxi, _), (start, end) in spans.items():
        if end > start:
            taxis.setdefault(taxi, []).append((start, end))
    out = {}
    for taxi, trips in taxis.items():
        overlaps = sum(
            any(i != j and a[0] < b[1] and b[0] < a[1] for j, b in enumerate(trips)) for i, a in enumerate(trips)
        )
        if overlaps:
            out[taxi] = (len(trips), overlaps, max(sum(a <= t < b for a, b in trips) for t, _ in trips))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_shared_taxi_ids_equal_all_pairs(spark, data_dir, folder):
    clean = jobs.TripTables(spark, f"{data_dir}/{folder}").clean.select(*operations.TRIP)
    # Made-up trips that run over midnight, touch, and start together.
    made_up = [
        trip("m1", "M", "2023-03-01 22:00", "2023-03-04 01:00"),
        trip("m2", "M", "2023-03-03 05:00", "2023-03-03 06:00"),
        trip("m3", "M", "2023-03-03 06:00", "2023-03-03 07:00"),
        trip("m4", "M", "2023-03-04 01:00", "2023-03-04 02:00"),
        trip("n1", "N", "2023-03-01 08:00", "2023-03-01 09:00"),
        trip("n2", "N", "2023-03-01 08:00", "2023-03-01 08:30"),
        trip("p1", "P", "2023-03-01 08:00", "2023-03-01 09:00"),
        trip("p2", "P", "2023-03-01 09:00", "2023-03-01 10:00"),
    ]
    clean = clean.unionByName(_clean(spark, made_up).select(*operations.TRIP))
    ranks = spark.createDataFrame([("M", 3, 4)], "taxi_id string, rank_by_total_tips int, overworker_rank int")
    got = {r.taxi_id: r for r in operations.shared_taxi_ids(clean, ranks, ranks).collect()}
    want = _shared_by_pairs(clean)
    assert want["M"] == (4, 3, 2) and "P" not in want
    assert {k: (r.trips, r.overlapping_trips, r.max_concurrent_trips) for k, r in got.items()} == want
    assert (got["M"].rank_by_total_tips, got["N"].overworker_rank) == (3, None)
