"""Reports from stored summaries, and change points, against plain recomputation."""

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from fleetpulse import jobs
from fleetpulse.plans import change_points, cleaning, fares, retention
from tests.rows import trip, trips_df


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_is_close_to_exact_counts(spark, data_dir, folder):
    months = defaultdict(set)
    for r in jobs.TripTables(spark, f"{data_dir}/{folder}").clean.select("taxi_id", "trip_start_timestamp").collect():
        months[r.trip_start_timestamp.date().replace(day=1)].add(r.taxi_id)
    found = {(r.cohort_month, r.later_month): r for r in jobs.taxi_retention(spark, f"{data_dir}/{folder}").collect()}
    assert set(found) == set(combinations(sorted(months), 2))
    for (first, later), r in found.items():
        assert r.months_later == (later.year - first.year) * 12 + later.month - first.month
        assert abs(r.cohort_taxis - len(months[first])) <= 0.05 * len(months[first])
        assert abs(r.retained_taxis - len(months[first] & months[later])) <= 0.05 * len(months[first] | months[later])


def test_large_months_stay_within_the_error_and_merge(spark):
    # Made-up taxis: 60,000 in each month, half of them in both.
    taxis = spark.range(60_000).selectExpr("string(id) AS taxi_id", "TIMESTAMP_NTZ'2024-01-31 23:59' AS trip_start_timestamp")
    later = spark.range(30_000, 90_000).selectExpr("string(id) AS taxi_id", "TIMESTAMP_NTZ'2024-03-01 00:00' AS trip_start_timestamp")
    january, march = retention.month_summaries(taxis), retention.month_summaries(later)
    # The same trips again change nothing.
    merged = retention.add_summaries(retention.add_summaries(march, january), retention.month_summaries(taxis))
    (row,) = retention.taxi_retention(merged).collect()
    assert (row.cohort_month, row.later_month, row.months_later) == (dt.date(2024, 1, 1), dt.date(2024, 3, 1), 2)
    assert abs(row.cohort_taxis - 60_000) < 3_000
    assert abs(row.retained_taxis - 30_000) < 4_500
    assert row.retained_share == row.retained_taxis / row.cohort_taxis


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_implausible_trips_equal_exact_quartiles(spark, data_dir, folder):
    t = jobs.TripTables(spark, f"{data_dir}/{folder}")
    values = defaultdict(list)
    stored = t.clean.collect()
    for r in stored:
        for measure in ("fare", "trip_miles"):
            if r[measure] is not None:
                values[r.pickup_community_area, r.dropoff_community_area, measure].append(r[measure])

    def outside(r, measure):
        known = sorted(values[r.pickup_community_area, r.dropoff_community_area, measure])
        if None in (r[measure], r.pickup_community_area, r.dropoff_community_area) or len(known) < 20:
            return False
        # Few enough values for the sketch to be exact.
        low, high = (known[math.ceil(q * len(known)) - 1] for q in (0.25, 0.75))
        return not low - 3 * (high - low) <= r[measure] <= high + 3 * (high - low)

    judged = {tuple(r): r for r in stored + cleaning.clean_trips(t.updates).collect()}.values()
    wanted = [(r, outside(r, "fare"), outside(r, "trip_miles")) for r in judged]
    wanted = [(*(r[c] for c in fares.COLUMNS[:7]), f, m) for r, f, m in wanted if f or m]
    found = [tuple(r) for r in jobs.implausible_fares(spark, f"{data_dir}/{folder}").collect()]
    assert len(found) > 5
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_route_summaries_merge_within_the_error(spark):
    rows = spark.range(100_000).selectExpr(
        "1L AS pickup_community_area", "2L AS dropoff_community_area", "double(id) AS fare", "CAST(NULL AS DOUBLE) AS trip_miles"
    )
    halves = fares.route_summaries(rows.filter("fare % 2 = 0")), fares.route_summaries(rows.filter("fare % 2 = 1"))
    (r,) = fares.usual_ranges(fares.add_summaries(*halves), reach=0.0).collect()
    assert abs(r._fare_from - 25_000) <= 1_000 and abs(r._fare_to - 75_000) <= 1_000
    assert (r._miles_from, r._miles_to) == (None, None)


def cheapest_cuts(series, shortest):
    """The cuts of least cost, found by trying all of them."""
    price = np.mean(np.diff(series) ** 2) * np.log(len(series))
    ways = []
    for n in range(len(series) // shortest):
        for cuts in combinations(range(shortest, len(series) - shortest + 1), n):
            edges = [0, *cuts, len(series)]
            if min(np.diff(edges)) >= shortest:
                spread = sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:], strict=False))
                ways.append((round(spread + price * n, 6), n, cuts))
    return list(min(ways)[2]) if ways else []


def test_cuts_are_the_cheapest_of_all():
    r = np.random.default_rng(3)
    moved = 0
    for _ in range(150):
        levels = np.repeat(r.integers(0, 12, 4), r.integers(1, 9, 4)).astype(float)
        series = levels + r.integers(0, 3, len(levels))
        found = change_points.best_cuts(series, 3)
        assert found == (cheapest_cuts(series, 3) if len(series) >= 6 else []), series
        moved += len(found)
    assert moved > 50
    assert change_points.best_cuts(np.full(100, 7.0), 28) == []


def test_an_area_that_doubles_its_trips(spark):
    # Made-up trips: area 8 goes from one trip a day to two; others stay as they are.
    start = dt.datetime(2023, 1, 1, 8)
    rows = []
    for day in range(80):
        at = start + dt.timedelta(days=day)
        for i in range(1 + (day >= 40)):
            rows.append(trip(f"a{day}-{i}", start=at, end=at))
        rows.append(trip(f"a{day}-0", "T2", start=at, end=at))
        if day >= 50:
            rows.append(trip(f"n{day}", start=at, end=at, pickup_community_area=None))
    found = change_points.demand_change_points(cleaning.clean_trips(trips_df(spark, rows)))
    assert {tuple(r) for r in found.collect()} == {
        (8, dt.date(2023, 2, 10), 1.0, 2.0, 1.0),
        (None, dt.date(2023, 2, 20), 0.0, 1.0, None),
    }


def test_areas_without_a_change_have_no_rows(spark):
    # Made-up trips: one a day in each of two areas.
    start = dt.datetime(2023, 1, 1, 8)
    at = [start + dt.timedelta(days=day) for day in range(60)]
    rows = [trip(f"{area}-{t}", start=t, end=t, pickup_community_area=area) for t in at for area in (8, 9)]
    assert change_points.demand_change_points(cleaning.clean_trips(trips_df(spark, rows))).collect() == []
