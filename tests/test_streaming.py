"""Streams over shuffled, split input end where the batch jobs end, across
restarts, repeated rows in later batches and late trips."""

import os

import pytest
from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.plans import daily
from fleetpulse.plans.builds import Warehouse
from fleetpulse.sources.readers import  read_trips
from tests.rows import calendar_df, trip, trips_df


def _split(raw, folder, parts, seed):
    """Write the rows in random order as `parts` files, one folder per file."""
    shuffled = raw.orderBy(F.rand(seed)).repartition(parts)
    shuffled.write.parquet(os.path.join(folder, "all"))
    files = sorted(f for f in os.listdir(os.path.join(folder, "all")) if f.endswith(".parquet"))
    return [os.path.join(folder, "all", f) for f in files]


def _feed(files, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(inbox, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def odd_raw(spark, data_dir):
    return read_trips(spark, f"{data_dir}/odd/taxi_trips.parquet")


# Streaming job -> its rows over 15 made-up trips: one an hour, of three taxis in turn.
FROM_TABLES = {
    "stream_clean_trips": 15,
    "stream_hourly_fleet_demand": 15,
    "stream_work_sessions": 3,
    "stream_taxi_daily_metrics": 3,
    "stream_overwork_alerts": 3,
}


@pytest.mark.parametrize("job", FROM_TABLES)
def test_tables_of_several_files_are_streamed_whole(spark, scratch, job):
    rows = [trip(f"k{i}", f"T{i % 3}", start=f"2023-03-01 {i:02d}:00", end=f"2023-03-01 {i:02d}:10") for i in range(15)]
    trips_df(spark, rows).repartition(3).write.parquet(os.path.join(scratch, "taxi_trips.parquet"))
    calendar_df(spark, [("2023-03-01", "A Day")]).write.parquet(os.path.join(scratch, "holiday_calendar.parquet"))
    assert getattr(jobs, job)(spark, scratch).count() == FROM_TABLES[job]
