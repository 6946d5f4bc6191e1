"""Values of places against a recursion over the single trips."""

import math
from collections import defaultdict
from functools import cache

import pytest

from fleetpulse import jobs
from fleetpulse.operators.sessionize import sessionize
from fleetpulse.plans import cleaning, positioning
from fleetpulse.plans.operations import DROPOFF, PICKUP, TRIP
from pyspark.sql import functions as F
from tests.rows import trip, trips_df


def by_recursion(clean, steps=16):
    ties = [F.col(c).asc_nulls_last() for c in (PICKUP, "trip_seconds", DROPOFF)]
    trips = sessionize(
        clean.select(*TRIP, PICKUP, DROPOFF, "trip_seconds", (F.col("fare") + F.col("tips")).alias("earned")),
        ties=(*ties, F.col("earned").asc()),
    )
    places = defaultdict(list)
    for r in trips.collect():
        if r[PICKUP] is None or r[DROPOFF] is None:
            continue
        wait = r.break_hours if r.break_hours is not None and 0 < r.break_hours <= 4 else 0
        took = math.ceil((r.trip_seconds + round(wait * 60) * 60) / 900)
        start = r.trip_start_timestamp
        end = (start.hour * 3600 + start.minute * 60 + start.second + r.trip_seconds) // 3600 % 24
        places[r[PICKUP], start.hour].append((r.earned, took, (r[DROPOFF], end)))
    everything = [t for trips in places.values() for t in trips]

    @cache
    def value(place, n):
        if n == 0:
            return 0.0
        trips = places.get(place, everything)
        return sum(e + value(end, n - t) if t <= n else e * n / t for e, t, end in trips) / len(trips)

    # Values for less time come first, so that the recursion stays shallow.
    for n in range(steps):
        for place in [*places, None]:
            value(place, n)
    return {p: (len(trips), value(p if p in places else None, steps)) for p, trips in places.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_values_equal_the_recursion(spark, data_dir, folder):
    want = by_recursion(jobs.TripTables(spark, f"{data_dir}/{folder}").clean)
    got = jobs.reposition_value(spark, f"{data_dir}/{folder}").collect()
    assert {(r[0], r[1]): r.trips for r in got} == {p: n for p, (n, _) in want.items()}
    for r in got:
        assert math.isclose(r.expected_earnings, want[r[0], r[1]][1], rel_tol=1e-9)


def test_a_taxi_that_shuttles_earns_its_fare_each_hour(spark):
    # Made-up trips of half an hour and no wait, from 8 to 32 and back.
    rows = [
        trip(f"k{h}{i}", f"T{h}{i}", f"2023-03-01 {h:02}:00", f"2023-03-01 {h:02}:30", trip_seconds=1800, fare=5.0, tips=1.0,
             pickup_community_area=area, dropoff_community_area=40 - area)
        for h in range(24) for i, area in enumerate((8, 32))
    ]
    found = positioning.reposition_value(cleaning.clean_trips(trips_df(spark, rows))).collect()
    assert len(found) == 48
    assert {round(r.expected_earnings, 9) for r in found} == {48.0}
    assert positioning.reposition_value(cleaning.clean_trips(trips_df(spark, []))).count() == 0
