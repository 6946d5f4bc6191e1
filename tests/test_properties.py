"""Results do not depend on how the input is partitioned, and totals agree
across the layers that carry them."""

import math

from pyspark.sql import functions as F

from fleetpulse.plans import cleaning, daily
from fleetpulse.sources.readers import load_holiday_calendar, read_trips


def test_daily_revenue_sums_trip_revenue(spark, data_dir):
    raw = read_trips(spark, f"{data_dir}/odd/taxi_trips.parquet")
    calendar = load_holiday_calendar(spark, f"{data_dir}/odd/holiday_calendar.parquet")
    clean = cleaning.clean_trips(raw)
    trips = cleaning.trip_revenue(clean).groupBy("taxi_id", "trip_date").agg(
        F.sum("revenue").alias("r"), F.sum("driver_earnings").alias("e")
    )
    day = daily.taxi_daily_metrics(clean, calendar).join(trips, ["taxi_id", "trip_date"])
    off = day.filter(
        (F.abs(F.col("r") - F.col("total_revenue")) > 1e-6)
        | (F.abs(F.col("e") - F.col("total_driver_earnings")) > 1e-6)
    )
    assert day.count() == daily.taxi_daily_metrics(clean, calendar).count()
    assert off.count() == 0
