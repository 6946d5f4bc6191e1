"""Approximate answers within their stated error; forecasts against a
brute-force recomputation and held-out days."""

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.plans import approx, cleaning, daily, forecast, holidays
from fleetpulse.sources.readers import load_holiday_calendar, read_trips


def _tables(spark, data_dir, folder="sf0.01"):
    raw = read_trips(spark, f"{data_dir}/{folder}/taxi_trips.parquet")
    calendar = load_holiday_calendar(spark, f"{data_dir}/{folder}/holiday_calendar.parquet")
    clean = cleaning.clean_trips(raw).checkpoint()
    return clean, calendar


def test_active_taxi_estimate_within_five_percent(spark, data_dir):
    clean, _ = _tables(spark, data_dir, "sf0.1")
    est = approx.approx_daily_active_taxis(clean)
    exact = clean.groupBy(F.to_date("trip_start_timestamp").alias("trip_date")).agg(
        F.count_distinct("taxi_id").alias("n")
    )
    joined = est.join(exact, "trip_date", "full")
    assert joined.filter(F.col("n").isNull() | F.col("est_active_taxis").isNull()).count() == 0
    worst = joined.agg(F.max(F.abs(F.col("est_active_taxis") - F.col("n")) / F.col("n"))).first()[0]
    assert worst <= 0.05


def _fleet_and_impact(spark, data_dir):
    clean, calendar = _tables(spark, data_dir)
    day = daily.taxi_daily_metrics(clean, calendar).checkpoint()
    return holidays.fleet_daily_metrics(day), holidays.holiday_impact(day), calendar


def test_demand_forecast_equals_brute_force(spark, data_dir):
    fleet, impact, calendar = _fleet_and_impact(spark, data_dir)
    got = forecast.daily_demand_forecast(fleet, impact, calendar, horizon_days=21).collect()
    days = fleet.toPandas()
    last = days["trip_date"].max()
    recent = days[(days["trip_date"] > last - dt.timedelta(days=56)) & (days["is_holiday"] == 0)]
    recent = recent.assign(dow=[d.strftime("%A") for d in recent["trip_date"]])
    means = recent.groupby("dow")["total_trips"].mean()
    cal = {r.holiday_date: r.holiday_name.strip().upper() for r in calendar.collect()}
    imp = impact.toPandas()
    assert [r.forecast_date for r in got] == [last + dt.timedelta(days=i) for i in range(1, 22)]
    for r in got:
        want = means[r.forecast_date.strftime("%A")]
        if r.forecast_date in cal:
            same = imp[imp["holiday_name"] == cal[r.forecast_date]]["pct_change_trips"].dropna()
            effect = same.mean() if len(same) else imp["pct_change_trips"].dropna().mean()
            want = want * (1 + effect)
            assert r.is_holiday == 1
        assert abs(r.expected_trips - want) < 1e-9 * max(1.0, want)


def test_demand_forecast_beats_last_value_on_held_out_days(spark, data_dir):
    fleet, impact, calendar = _fleet_and_impact(spark, data_dir)
    history, held = forecast.holdout_split(fleet, 28)
    predicted = forecast.daily_demand_forecast(history, impact, calendar, horizon_days=28)
    ours = forecast.forecast_error(predicted, held).first()
    last_value = history.orderBy(F.col("trip_date").desc()).first().total_trips
    naive = held.agg(F.avg(F.abs(F.col("total_trips") - F.lit(last_value)))).first()[0]
    assert ours.days >= 20
    assert ours.mae_trips <= naive


def test_holiday_supply_forecast_covers_upcoming_holidays(spark, data_dir):
    fleet, impact, calendar = _fleet_and_impact(spark, data_dir)
    got = forecast.holiday_supply_forecast(fleet, impact, calendar).collect()
    last = fleet.agg(F.max("trip_date")).first()[0]
    upcoming = sorted(r.holiday_date for r in calendar.collect() if r.holiday_date > last)
    assert [r.holiday_date for r in got] == upcoming
    for r in got:
        effect = r.expected_pct_change_trips or 0.0
        assert abs(r.forecast_trips - r.baseline_trips * (1 + effect)) < 1e-9
        assert r.basis in {"same_holiday", "all_holidays"}
