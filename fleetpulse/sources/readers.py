"""Readers for the trip tables and the holiday calendar.

Every reader declares its schema; nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.sources.schemas import CALENDAR_SCHEMA, TRIP_SCHEMA


def _read_parquet(spark: SparkSession, location: str, schema) -> DataFrame:
    """Read a Parquet file or directory, or a catalog table when no '/' is given."""
    if "/" not in location and not location.endswith(".parquet"):
        return spark.table(location).select(*[f.name for f in schema.fields])
    return spark.read.schema(schema).parquet(location)


def read_trips(spark: SparkSession, location: str) -> DataFrame:
    """Scan raw trips (23 columns) from a Parquet path or a catalog table name."""
    return _read_parquet(spark, location, TRIP_SCHEMA)


def read_trip_updates(spark: SparkSession, location: str) -> DataFrame:
    """Scan a later trip delivery; it has exactly the raw trip layout."""
    return _read_parquet(spark, location, TRIP_SCHEMA)


def read_holidays(spark: SparkSession, location: str) -> DataFrame:
    """Scan the holiday calendar: a CSV seed, Parquet, or a catalog table."""
    if location.endswith(".csv"):
        return read_holiday_csv(spark, location)
    return _read_parquet(spark, location, CALENDAR_SCHEMA)


def read_holiday_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the calendar seed CSV: a header row, quoted commas, CRLF line ends."""
    return (
        spark.read.schema(CALENDAR_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
        # CRLF files leave a trailing CR on the last field of each line.
        .withColumn("holiday_name", F.regexp_replace("holiday_name", "\r$", ""))
    )


def load_holiday_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Load the calendar exactly as stored and refuse a repeated date.

    Names keep their case, spaces and commas; later jobs normalise them.
    A repeated date would multiply taxi-day rows in the holiday join, so any
    job that reads the calendar stops with an error naming the date. The
    check is a count per date over the calendar, which does not grow with
    the trip data, and runs inside the job that uses the calendar.
    """
    calendar = read_holidays(spark, location)
    per_date = F.count(F.lit(1)).over(Window.partitionBy("holiday_date"))
    message = F.concat(F.lit("holiday calendar repeats date "), F.col("holiday_date").cast("string"))
    return calendar.select(
        F.when(per_date > 1, F.raise_error(message)).otherwise(F.col("holiday_date")).alias("holiday_date"),
        "holiday_name",
    )
