"""Leaderboard, overworker score and holiday baseline on made-up inputs."""

import datetime as dt


from fleetpulse.plans import holidays, leaderboards
from fleetpulse.plans.daily import DAILY_COLUMNS

D = dt.date.fromisoformat


def _daily_rows(spark, rows):
    # Made-up taxi-day rows; unspecified columns are null or neutral.
    base = {c: None for c in DAILY_COLUMNS}
    out = []
    for r in rows:
        row = dict(base)
        row.update(
            {
                "total_trips": 1,
                "total_seconds": 3600,
                "total_extras": 0.0,
                "total_tolls": 0.0,
                "is_holiday": 0,
            }
        )
        row.update(r)
        row["total_revenue"] = row.get("total_revenue") or (row["total_fare"] or 0) + (row["total_tips"] or 0)
        row["total_driver_earnings"] = row.get("total_driver_earnings") or row["total_revenue"]
        out.append(tuple(row[c] for c in DAILY_COLUMNS))
    schema = (
        "taxi_id string, trip_date date, day_of_week string, is_holiday int, holiday_name string, "
        "taxi_company string, total_trips bigint, total_miles double, max_trip_miles double, "
        "total_seconds bigint, max_trip_seconds bigint, first_trip_start_datetime timestamp_ntz, "
        "last_trip_end_datetime timestamp_ntz, total_revenue double, total_driver_earnings double, "
        "total_fare double, total_tips double, total_tolls double, total_extras double, "
        "revenue_per_trip double, driver_earnings_per_trip double, fare_per_trip double, "
        "tips_per_trip double, tolls_per_trip double, extras_per_trip double, seconds_per_trip double, "
        "miles_per_trip double"
    )
    return spark.createDataFrame(out, schema)


def test_period_bounds_and_tied_tip_ranks(spark):
    days = _daily_rows(
        spark,
        [
            {"taxi_id": "A", "trip_date": D("2023-02-27"), "total_tips": 100.0, "total_fare": 20.0, "total_miles": 5.0},
            {"taxi_id": "A", "trip_date": D("2023-02-28"), "total_tips": 10.0, "total_fare": 20.0, "total_miles": 5.0},
            {"taxi_id": "B", "trip_date": D("2023-05-31"), "total_tips": 10.0, "total_fare": 40.0, "total_miles": 5.0},
            {"taxi_id": "C", "trip_date": D("2023-04-01"), "total_tips": 5.0, "total_fare": 0.0, "total_miles": 0.0},
        ],
    )
    board = {r.taxi_id: r for r in leaderboards.earner_leaderboard(days).collect()}
    assert {r.period_start_date for r in board.values()} == {D("2023-02-28")}
    assert {r.period_end_date for r in board.values()} == {D("2023-05-31")}
    assert board["A"].total_tips == 10.0
    assert (board["A"].rank_by_total_tips, board["B"].rank_by_total_tips) == (1, 1)
    assert board["C"].rank_by_total_tips == 2
    assert board["C"].tips_per_mile is None and board["C"].tips_pct_of_fare is None
    top1 = leaderboards.top_tip_earners(leaderboards.earner_leaderboard(days), k=1)
    assert sorted(r.taxi_id for r in top1.collect()) == ["A", "B"]


def test_overworker_score_and_eligibility(spark):
    rows = [
        ("P", 10, 200.0, 2, 5),
        ("Q", 10, 150.0, 5, 0),
        ("R", 10, 120.0, 3, 1),
        ("S", 5, 80.0, 5, 4),
        ("T", 2, 20.0, 1, 1),
    ]
    totals = spark.createDataFrame(
        [
            (D("2023-01-01"), D("2023-04-01"), t, n, h, h, n, h / n, 1.0, None, None, ls, ls / n, sb, sb / n)
            for t, n, h, ls, sb in rows
        ],
        "period_start_date date, period_end_date date, taxi_id string, total_sessions bigint, "
        "total_working_hours double, max_working_hours double, total_trips bigint, "
        "working_hours_per_session double, trips_per_session double, avg_break_hours double, "
        "min_break_hours double, long_shift_count bigint, long_shift_pct double, "
        "short_break_count bigint, short_break_pct double",
    )
    scores = {r.taxi_id: r for r in leaderboards.score_workloads(totals).collect()}
    assert set(scores) == {"R", "S", "T"}
    assert abs(scores["R"].overworker_score - 0.36) < 1e-12
    assert abs(scores["S"].overworker_score - 0.585) < 1e-12
    assert abs(scores["T"].overworker_score - 0.25) < 1e-12
    assert [scores[t].overworker_rank for t in "SRT"] == [1, 2, 3]
    assert [scores[t].total_working_hours_percentile for t in "RST"] == [0.5, 0.25, 0.0]


def test_holiday_baseline_skips_holidays_and_far_days(spark):
    spec = [
        ("2023-05-29", "MEMORIAL DAY", 5, 50.0),
        ("2023-06-05", None, 1000, 1000.0),
        ("2023-06-06", None, 10, 100.0),
        ("2023-06-19", "JUNETEENTH", 50, 500.0),
        ("2023-07-03", None, 30, 600.0),
        ("2023-07-04", "INDEPENDENCE DAY", 10, 300.0),
    ]
    days = _daily_rows(
        spark,
        [
            {
                "taxi_id": "T",
                "trip_date": D(d),
                "is_holiday": 1 if name else 0,
                "holiday_name": name,
                "total_trips": n,
                "total_revenue": rev,
                "total_fare": rev,
                "total_tips": 0.0,
                "total_miles": 1.0,
            }
            for d, name, n, rev in spec
        ],
    )
    impact = holidays.holiday_impact(days).collect()
    assert [r.trip_date for r in impact] == [D("2023-05-29"), D("2023-06-19"), D("2023-07-04")]
    first, mid, last = impact
    assert first.baseline_4w_avg_daily_trips is None and first.pct_change_trips is None
    assert mid.baseline_4w_avg_daily_trips == 505.0
    assert abs(mid.pct_change_trips - (50 - 505) / 505) < 1e-12
    assert mid.baseline_4w_avg_daily_revenue_per_trip == 5.5
    assert last.baseline_4w_avg_daily_trips == 20.0 and last.pct_change_trips == -0.5
    assert last.baseline_4w_avg_daily_revenue_per_trip == 15.0
    assert (last.baseline_period_start, last.baseline_period_end) == (D("2023-06-06"), D("2023-07-03"))


def test_impact_by_name_spans_years(spark):
    impact = spark.createDataFrame(
        [("NEW YEAR", 0.5, 0.1, None, 0.2), ("NEW YEAR", -0.5, 0.3, None, None), ("FLAG DAY", 1.0, 1.0, 1.0, 1.0)],
        "holiday_name string, pct_change_trips double, pct_change_active_taxi_count double, "
        "pct_change_driver_earnings double, pct_change_revenue double",
    )
    got = {r.holiday_name: r for r in holidays.holiday_impact_by_name(impact).collect()}
    ny = got["NEW YEAR"]
    assert ny.occurrences == 2 and ny.avg_pct_change_trips == 0.0
    assert abs(ny.avg_pct_change_active_taxi_count - 0.2) < 1e-12
    assert ny.avg_pct_change_driver_earnings is None and ny.avg_pct_change_revenue == 0.2
