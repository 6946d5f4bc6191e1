"""Zone-free time arithmetic and exact row digests. All trips are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.columns import clock_hour, elapsed_minutes
from fleetpulse.plans import insights
from tests.rows import  ts


@pytest.fixture(params=["UTC", "America/Chicago"])
def any_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_elapsed_time_ignores_clock_changes(any_zone):
    rows = [
        (ts("2024-03-09 22:10"), ts("2024-03-10 02:10")),
        (ts("2024-03-10 02:15:59"), ts("2024-03-10 02:14")),
        (ts("1969-12-31 23:59:30"), ts("1970-01-01 00:01")),
        (None, ts("2024-03-10 02:14")),
    ]
    df = any_zone.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(elapsed_minutes("a", "b").alias("m"), clock_hour("b").alias("h")).collect()
    assert [r.m for r in got] == [240, -1, 1, None]
    assert got[0].h == dt.datetime(2024, 3, 10, 2)


def test_correlation_of_equal_scores_is_null(spark):
    scores = spark.createDataFrame([("a", 1.0, 5.0), ("b", 1.0, 7.0)], "taxi_id string, overworker_score double, total_working_hours double")
    earners = spark.createDataFrame([("a", 10.0), ("b", 20.0)], "taxi_id string, total_revenue double")
    row = insights.overwork_revenue_correlation(scores, earners).first()
    assert (row.taxis, row.corr_score_revenue) == (2, None)
    assert row.corr_hours_revenue == pytest.approx(1.0)
    lone = insights.overwork_revenue_correlation(scores.limit(1), earners).select(F.col("corr_hours_revenue")).first()
    assert lone.corr_hours_revenue is None
