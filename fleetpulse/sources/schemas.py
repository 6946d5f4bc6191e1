"""Declared schemas. Inputs are always read with these, never inferred."""

from pyspark.sql import types as T

# Raw trip records as delivered: 23 columns, every one nullable.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("trip_start_timestamp", T.TimestampNTZType()),
        T.StructField("trip_end_timestamp", T.TimestampNTZType()),
        T.StructField("trip_seconds", T.LongType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("pickup_census_tract", T.LongType()),
        T.StructField("dropoff_census_tract", T.LongType()),
        T.StructField("pickup_community_area", T.LongType()),
        T.StructField("dropoff_community_area", T.LongType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("extras", T.DoubleType()),
        T.StructField("trip_total", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_location", T.StringType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_location", T.StringType()),
    ]
)

# Clean trips: same layout, with `company` normalised into `taxi_company`.
CLEAN_TRIP_COLUMNS = [
    "unique_key",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
    "payment_type",
    "taxi_company",
    "pickup_latitude",
    "pickup_longitude",
    "pickup_location",
    "dropoff_latitude",
    "dropoff_longitude",
    "dropoff_location",
]

CLEAN_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("taxi_company", T.StringType()) if f.name == "company" else f
        for f in TRIP_SCHEMA.fields
    ]
)

# The public-holiday calendar: one row per observed date.
CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)
