"""Reports over a few made-up rows, with every number worked out by hand."""

import datetime as dt

import pytest

from fleetpulse.plans import cleaning, insights, quality
from tests.rows import trip, trips_df


@pytest.fixture(scope="module")
def clean(spark):
    """Two taxis, three trips; the last trip has two versions that differ in tips."""
    card = dict(taxi="T2", start="2024-01-01 09:00", fare=30.0, payment_type="Credit Card", company="Other",
                pickup_community_area=32, dropoff_community_area=8)
    rows = [
        trip("k1", start="2024-01-01 08:00"),
        trip("k2", start="2024-01-02 08:30", fare=20.0, tips=0.0, dropoff_community_area=8),
        trip("k3", tips=6.0, **card),
        trip("k3", tips=7.0, **card),
    ]
    return cleaning.clean_trips(trips_df(spark, rows)).cache()


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_hourly_demand(clean):
    assert _rows(insights.hourly_demand_curve(clean), "hour_of_day") == [(8, 2, 1, 2, 1.0, 32.0), (9, 1, 1, 1, 1.0, 73.0)]
    by_area = _rows(insights.hourly_demand_by_area(clean), "hour_of_day")
    assert by_area == [(8, 8, 2, 2, 1.0, 1.0), (32, 9, 1, 1, 1.0, 1.0)]


def test_companies_areas_and_payments(clean):
    companies = [r[1:] for r in _rows(insights.top_companies(clean), "revenue_rank")]
    assert companies == [(1, 1, 73.0, 73.0, 73.0, 1), (2, 1, 32.0, 32.0, 16.0, 2)]
    areas = _rows(insights.popular_community_areas(clean), "community_area")
    assert areas == [(8, 2, 2, 1, 1), (32, 1, 1, 2, 2)]
    payments = _rows(insights.payment_type_mix(clean), "payment_type")
    assert payments == [("Cash", 2, 2 / 3, 30.0, 2.0, 2 / 30, 1.0), ("Credit Card", 1, 1 / 3, 60.0, 13.0, 13 / 60, 13.0)]


def test_overworkers_among_the_top_by_revenue(spark):
    scores = spark.createDataFrame(
        [("A", 1, 0.9), ("B", 2, 0.8), ("C", 3, 0.7), ("D", 101, 0.1)],
        "taxi_id string, overworker_rank int, overworker_score double",
    )
    earners = spark.createDataFrame(
        [("A", 11, 50.0), ("B", 10, 60.0), ("D", 1, 900.0), ("E", 2, 800.0)],
        "taxi_id string, rank_by_total_revenue int, total_revenue double",
    )
    # C earned nothing in the period, and D isn't among the top 100 overworkers.
    assert _rows(insights.overwork_revenue_overlap(scores, earners), "taxi_id") == [
        ("A", 1, 0.9, 11, 50.0, False),
        ("B", 2, 0.8, 10, 60.0, True),
        ("C", 3, 0.7, None, None, False),
    ]


def test_efficient_earners_earn_more_per_trip_on_fewer_trips(spark):
    earners = spark.createDataFrame(
        [("A", 400.0, 10, 40.0, 2), ("B", 900.0, 30, 30.0, 1), ("C", 200.0, 8, 25.0, 3), ("D", 100.0, 20, 5.0, 100),
         ("E", 90.0, 1, 90.0, 101)],
        "taxi_id string, total_driver_earnings double, total_trips long, driver_earnings_per_trip double, "
        "rank_by_total_driver_earnings int",
    )
    # Medians of the first four: 27.5 a trip and 15 trips. E isn't in the group.
    found = insights.efficient_earners(earners).select("taxi_id", "efficiency_rank", "is_efficient")
    assert _rows(found, "taxi_id") == [("A", 1, True), ("B", 2, False), ("C", 3, False), ("D", 4, False)]


def test_quality_report_counts_nulls_and_repeated_values(spark):
    t, day = dt.datetime(2024, 1, 1, 8), dt.date(2024, 1, 1)
    tables = {
        "clean_trips": (
            [("k1", "T1", t, 60), ("k1", None, t, 60), ("k1", "T1", t, None), (None, "T1", t, 9), (None, "T1", t, 9), ("k2", "T1", t, 9)],
            "unique_key string, taxi_id string, trip_start_timestamp timestamp_ntz, trip_seconds long",
        ),
        "taxi_daily_metrics": ([("T1", day), ("T1", None)], "taxi_id string, trip_date date"),
        "work_sessions": (
            [("T1", 1, t, None), ("T1", 1, t, t)],
            "taxi_id string, session_id long, session_start_timestamp timestamp_ntz, session_end_timestamp timestamp_ntz",
        ),
        "earner_leaderboard": ([], "taxi_id string"),
        "overworker_scores": ([("T1",), ("T2",), ("T2",), ("T1",)], "taxi_id string"),
        "holiday_impact": ([(day, None)], "trip_date date, holiday_name string"),
    }
    report = quality.quality_report({n: spark.createDataFrame(*table) for n, table in tables.items()}).collect()
    assert len(report) == 18 and all(r.passed == (r.failures == 0) for r in report)
    assert {(r.relation, r.column_name, r.check_name): r.failures for r in report if not r.passed} == {
        ("clean_trips", "unique_key", "not_null"): 2,
        ("clean_trips", "taxi_id", "not_null"): 1,
        ("clean_trips", "trip_seconds", "not_null"): 1,
        ("clean_trips", "unique_key", "unique"): 1,
        ("taxi_daily_metrics", "trip_date", "not_null"): 1,
        ("work_sessions", "session_end_timestamp", "not_null"): 1,
        ("overworker_scores", "taxi_id", "unique"): 2,
        ("holiday_impact", "holiday_name", "not_null"): 1,
    }
