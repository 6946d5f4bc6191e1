"""Builders for small trip tables. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from fleetpulse.sources.schemas import CALENDAR_SCHEMA, TRIP_SCHEMA

FIELDS = [f.name for f in TRIP_SCHEMA.fields]


def ts(text: str) -> dt.datetime:
    """'2023-03-01 08:00' or '2023-03-01 08:00:59' as a naive datetime."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt)


def trip(key="k1", taxi="T1", start="2023-03-01 08:00", end="2023-03-01 08:10", **over):
    row = {
        "unique_key": key,
        "taxi_id": taxi,
        "trip_start_timestamp": ts(start) if isinstance(start, str) else start,
        "trip_end_timestamp": ts(end) if isinstance(end, str) else end,
        "trip_seconds": 600,
        "trip_miles": 2.0,
        "pickup_census_tract": None,
        "dropoff_census_tract": None,
        "pickup_community_area": 8,
        "dropoff_community_area": 32,
        "fare": 10.0,
        "tips": 2.0,
        "tolls": 0.0,
        "extras": 0.0,
        "trip_total": 99.0,
        "payment_type": "Cash",
        "company": "Cab Co",
        "pickup_latitude": 41.9,
        "pickup_longitude": -87.6,
        "pickup_location": "POINT (-87.6 41.9)",
        "dropoff_latitude": 41.8,
        "dropoff_longitude": -87.7,
        "dropoff_location": "POINT (-87.7 41.8)",
    }
    row.update(over)
    return tuple(row[f] for f in FIELDS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def calendar_df(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(d), name) for d, name in rows], CALENDAR_SCHEMA
    )
