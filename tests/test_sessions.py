"""Sessions on small made-up trips, and against one window per taxi."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import elapsed_hours
from fleetpulse.operators.sessionize import sessionize, trip_order
from fleetpulse.plans import cleaning
from fleetpulse.sources.readers import read_trips
from tests.rows import trip, trips_df

DAY = "2023-03-01"
NEXT = "2023-03-02"


def _session_cases(spark):
    spec = [
        ("A", f"{DAY} 00:00", f"{DAY} 01:00"),
        ("A", f"{DAY} 05:00", f"{DAY} 06:00"),
        ("A", f"{DAY} 10:00:59", f"{DAY} 12:00"),
        ("A", f"{DAY} 16:01", f"{NEXT} 04:02"),
        ("A", f"{NEXT} 12:02", f"{NEXT} 12:32"),
        ("B", f"{DAY} 00:00", f"{DAY} 10:00"),
        ("B", f"{DAY} 01:00", f"{DAY} 02:00"),
        ("B", f"{DAY} 07:00", f"{DAY} 08:00"),
        ("C", f"{DAY} 00:00", None),
        ("C", f"{DAY} 00:30", f"{DAY} 01:00"),
        ("D", f"{DAY} 00:00", f"{DAY} 00:15"),
        ("D", f"{DAY} 00:00", f"{DAY} 03:00"),
        ("D", f"{DAY} 06:00", f"{DAY} 06:30"),
    ]
    rows = [trip(key=f"k{i:02d}", taxi=t, start=s, end=e) for i, (t, s, e) in enumerate(spec)]
    return cleaning.clean_trips(trips_df(spark, rows))


EXPECTED = {
    ("A", 1): (3, 12.0, None, 0, 0),
    ("A", 2): (1, 721 / 60, 241 / 60, 1, 1),
    ("A", 3): (1, 0.5, 8.0, 0, 0),
    ("B", 1): (2, 10.0, None, 0, 0),
    ("B", 2): (1, 1.0, 5.0, 1, 0),
    ("C", 1): (1, None, None, 0, 0),
    ("C", 2): (1, 0.5, None, 0, 0),
    ("D", 1): (3, 6.5, None, 0, 0),
}


def _as_dict(df):
    return {
        (r.taxi_id, r.session_id): (
            r.total_trips,
            r.session_duration_hours,
            r.break_before_session_hours,
            r.is_short_break,
            r.is_long_shift,
        )
        for r in df.collect()
    }


def _close(a, b):
    return all(
        (x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-12)
        for x, y in zip(a, b)
    )


def _whole_history_sessions(trips):
    """Sessions by one window over each taxi's whole history."""
    order = Window.partitionBy("taxi_id").orderBy(*trip_order())
    before = F.lag("trip_end_timestamp").over(order)
    gap = elapsed_hours(before, F.col("trip_start_timestamp"))
    numbered = trips.withColumns(
        {
            "previous_trip_end_timestamp": before,
            "break_hours": gap,
            "is_session_start": before.isNull() | (gap > 4),
        }
    )
    return numbered.withColumn("session_id", F.sum(F.col("is_session_start").cast("long")).over(order))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_equal_one_window_per_taxi(spark, data_dir, folder):
    clean = cleaning.clean_trips(read_trips(spark, f"{data_dir}/{folder}/taxi_trips.parquet"))
    trips = clean.select("unique_key", "taxi_id", "trip_start_timestamp", "trip_end_timestamp").distinct()
    got, want = sessionize(trips), _whole_history_sessions(trips)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
