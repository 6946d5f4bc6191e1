"""Staging: validate, normalise and de-duplicate raw trips.

Also the views around cleaning: why raw rows are rejected, which trip keys
survive in several versions, the raw-source checks and per-trip revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import event_date, normalize_company, trim_text, zero_if_null
from fleetpulse.operators.checks import failures_by_key, with_passed
from fleetpulse.operators.marked_keys import mark_repeated, split_by_marks
from fleetpulse.plans.sqltext import trim as sql_trim
from fleetpulse.sources.schemas import CLEAN_TRIP_COLUMNS

CHARGES = ["fare", "tips", "tolls", "extras"]
TRIMMED = ["unique_key", "taxi_id", "payment_type", "pickup_location", "dropoff_location"]


def _charge_total() -> Column:
    return zero_if_null("fare") + zero_if_null("tips") + zero_if_null("tolls") + zero_if_null("extras")


def _present(c: str) -> Column:
    t = trim_text(c)
    return t.isNotNull() & (t != "")


def require_fields(df: DataFrame) -> DataFrame:
    """Drop rows with a null or blank trip key or taxi id, or no start time."""
    return df.filter(
        F.col("trip_start_timestamp").isNotNull() & _present("unique_key") & _present("taxi_id")
    )


def drop_short_trips(df: DataFrame, seconds: int = 30) -> DataFrame:
    """Keep trips longer than `seconds`; a null duration is dropped."""
    return df.filter(F.col("trip_seconds") > seconds)


def drop_uncharged_trips(df: DataFrame) -> DataFrame:
    """Keep trips whose null-filled charges sum to more than zero."""
    return df.filter(_charge_total() > 0)


def normalise(df: DataFrame) -> DataFrame:
    """The 23 clean columns: trimmed text, null-filled charges, clean company."""
    exprs = []
    for c in CLEAN_TRIP_COLUMNS:
        if c in TRIMMED:
            exprs.append(trim_text(c).alias(c))
        elif c in CHARGES:
            exprs.append(zero_if_null(c).alias(c))
        elif c == "taxi_company":
            exprs.append(normalize_company("company").alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct. Rows sharing a key but differing elsewhere all stay.

    Equal rows share their trip key, so only rows whose key may occur again are
    shuffled and compared. Repeated rows (even a group of copies holding a large share
    of the table) collapse before that shuffle.
    """
    once, again = split_by_marks(df, "unique_key", mark_repeated(df, "unique_key"))
    return once.unionByName(again.distinct())


def trips_by_day(raw: DataFrame, columns: list[str], min_trip_seconds: int = 30) -> DataFrame:
    """Some columns of the clean trips and their `trip_date`, from one read of the raw ones.

    Exact repeats are told by a hash of the whole row. Each taxi's trips of one day end
    up together, so taxi-days and sessions need no further shuffle of them.
    """
    # The hash passes over nulls, so it also takes in where they are.
    nulls = F.array(*[F.col(c).isNull() for c in CLEAN_TRIP_COLUMNS])
    row, day = F.xxhash64(*CLEAN_TRIP_COLUMNS, nulls).alias("_row"), event_date("trip_start_timestamp").alias("trip_date")
    rows = valid_trips(raw, min_trip_seconds).select(*columns, day, row)
    return rows.repartition("taxi_id", "trip_date").distinct().drop("_row")


def valid_trips(raw: DataFrame, min_trip_seconds: int = 30) -> DataFrame:
    """Validated, normalised trips, exact repeats included."""
    return normalise(drop_uncharged_trips(drop_short_trips(require_fields(raw), min_trip_seconds)))


def clean_trips(raw: DataFrame, min_trip_seconds: int = 30) -> DataFrame:
    """Validated, normalised trips with exact repeats removed.

    De-duplication is over whole rows after normalisation: two rows with one
    trip key and different values both survive.
    """
    return dedupe_rows(valid_trips(raw, min_trip_seconds))


REJECT_REASONS = ["blank_unique_key", "blank_taxi_id", "missing_start", "short_trip", "no_charge", "kept"]


def rejection_reason(min_trip_seconds: int = 30) -> Column:
    """The first cleaning rule a raw row fails, or 'kept'."""
    return (
        F.when(~_present("unique_key"), F.lit("blank_unique_key"))
        .when(~_present("taxi_id"), F.lit("blank_taxi_id"))
        .when(F.col("trip_start_timestamp").isNull(), F.lit("missing_start"))
        .when(F.coalesce(F.col("trip_seconds") <= min_trip_seconds, F.lit(True)), F.lit("short_trip"))
        .when(_charge_total() <= 0, F.lit("no_charge"))
        .otherwise(F.lit("kept"))
    )


def rejected_trip_summary(raw: DataFrame, min_trip_seconds: int = 30) -> DataFrame:
    """Raw rows per first failed rule, with their share of all raw rows."""
    counts = raw.groupBy(rejection_reason(min_trip_seconds).alias("reason")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    total = counts.agg(F.sum("raw_rows").alias("_all"))
    return counts.crossJoin(F.broadcast(total)).select(
        "reason",
        F.col("raw_rows").cast("long").alias("raw_rows"),
        (F.col("raw_rows") / F.col("_all")).alias("share_of_raw_rows"),
    )


def _differs(c: str) -> Column:
    # Values are not all equal, with two nulls counting as equal.
    some_null = F.count(F.lit(1)) > F.count(F.col(c))
    some_value = F.count(F.col(c)) > 0
    return ~F.min(c).eqNullSafe(F.max(c)) | (some_null & some_value)


def conflicting_trip_keys(clean: DataFrame) -> DataFrame:
    """Trip keys held by two or more clean rows, and which columns differ.

    Uses min/max per column instead of a distinct count per column, so the
    aggregate stays a single partial-plus-final hash aggregate. Only rows whose key
    may occur again are shuffled for it.
    """
    names = sorted(CLEAN_TRIP_COLUMNS)
    _, shared = split_by_marks(clean, "unique_key", mark_repeated(clean, "unique_key"))
    grouped = shared.groupBy("unique_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("taxi_id").alias("taxi_ids"),
        F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in names])).alias(
            "differing_columns"
        ),
    )
    return grouped.filter(F.col("versions") > 1).select(
        "unique_key",
        F.col("versions").cast("long"),
        F.col("taxi_ids").cast("long"),
        "differing_columns",
    )


STAGING_NOT_NULL = ["unique_key", "taxi_id", "trip_start_timestamp", "trip_seconds"]


def raw_trip_checks(raw: DataFrame) -> DataFrame:
    """The staging checks on raw trips as delivered: keys compare untrimmed."""
    checks = failures_by_key(raw, STAGING_NOT_NULL, "unique_key")
    return with_passed(checks)


def with_revenue(df: DataFrame) -> DataFrame:
    """Revenue is the four charges; driver earnings are fare plus tips.

    The reported trip_total is not used: it is not always the sum of charges.
    """
    return df.withColumns(
        {
            "revenue": F.col("fare") + F.col("tips") + F.col("tolls") + F.col("extras"),
            "driver_earnings": F.col("fare") + F.col("tips"),
        }
    )


def trip_revenue(clean: DataFrame) -> DataFrame:
    """Per clean trip: its start date, revenue and driver earnings."""
    return with_revenue(clean).select(
        "unique_key",
        "taxi_id",
        "trip_start_timestamp",
        F.to_date("trip_start_timestamp").alias("trip_date"),
        "revenue",
        "driver_earnings",
    )


def clean_trips_sql(source: str) -> str:
    """Clean trips of a raw trip table, as plain SQL."""
    trim = sql_trim

    def present(c: str) -> str:
        return f"NULLIF({trim(c)}, '') IS NOT NULL"

    return f"""
SELECT DISTINCT
    {trim('unique_key')} AS unique_key,
    {trim('taxi_id')} AS taxi_id,
    trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
    pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
    COALESCE(fare, 0) AS fare, COALESCE(tips, 0) AS tips,
    COALESCE(tolls, 0) AS tolls, COALESCE(extras, 0) AS extras,
    trip_total,
    {trim('payment_type')} AS payment_type,
    upper(regexp_replace({trim('company')}, '[^a-zA-Z0-9 ]', '', 'g')) AS taxi_company,
    pickup_latitude, pickup_longitude, {trim('pickup_location')} AS pickup_location,
    dropoff_latitude, dropoff_longitude, {trim('dropoff_location')} AS dropoff_location
FROM {source}
WHERE {present('unique_key')}
  AND {present('taxi_id')}
  AND trip_start_timestamp IS NOT NULL
  AND trip_seconds > 30
  AND COALESCE(fare, 0) + COALESCE(tips, 0) + COALESCE(tolls, 0) + COALESCE(extras, 0) > 0
"""


# Clean trips, as plain SQL over the raw table.
CLEAN_TRIPS_SQL = clean_trips_sql("taxi_trips")

TRIP_REVENUE_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT unique_key, taxi_id, trip_start_timestamp,
       CAST(trip_start_timestamp AS DATE) AS trip_date,
       fare + tips + tolls + extras AS revenue,
       fare + tips AS driver_earnings
FROM clean_trips
"""

RAW_TRIP_CHECKS_SQL = """
SELECT column_name, check_name, failures, failures = 0 AS passed FROM (
    SELECT 'unique_key' AS column_name, 'not_null' AS check_name,
           CAST(count(*) FILTER (WHERE unique_key IS NULL) AS BIGINT) AS failures FROM taxi_trips
    UNION ALL SELECT 'taxi_id', 'not_null',
           CAST(count(*) FILTER (WHERE taxi_id IS NULL) AS BIGINT) FROM taxi_trips
    UNION ALL SELECT 'trip_start_timestamp', 'not_null',
           CAST(count(*) FILTER (WHERE trip_start_timestamp IS NULL) AS BIGINT) FROM taxi_trips
    UNION ALL SELECT 'trip_seconds', 'not_null',
           CAST(count(*) FILTER (WHERE trip_seconds IS NULL) AS BIGINT) FROM taxi_trips
    UNION ALL SELECT 'unique_key', 'unique', CAST(count(*) AS BIGINT) FROM (
        SELECT unique_key FROM taxi_trips WHERE unique_key IS NOT NULL
        GROUP BY unique_key HAVING count(*) > 1)
)
"""


def _reason_sql() -> str:
    trim = sql_trim
    return f"""CASE
        WHEN NULLIF({trim('unique_key')}, '') IS NULL THEN 'blank_unique_key'
        WHEN NULLIF({trim('taxi_id')}, '') IS NULL THEN 'blank_taxi_id'
        WHEN trip_start_timestamp IS NULL THEN 'missing_start'
        WHEN trip_seconds IS NULL OR trip_seconds <= 30 THEN 'short_trip'
        WHEN COALESCE(fare, 0) + COALESCE(tips, 0) + COALESCE(tolls, 0) + COALESCE(extras, 0) <= 0
            THEN 'no_charge'
        ELSE 'kept' END"""


REJECTED_TRIP_SUMMARY_SQL = f"""
SELECT reason, CAST(count(*) AS BIGINT) AS raw_rows,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM taxi_trips) AS share_of_raw_rows
FROM (SELECT {_reason_sql()} AS reason FROM taxi_trips)
GROUP BY reason
"""


def _conflicts_sql() -> str:
    names = sorted(CLEAN_TRIP_COLUMNS)
    differs = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
        f"THEN '{c}' END"
        for c in names
    )
    return f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT unique_key, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT taxi_id) AS BIGINT) AS taxi_ids,
       list_filter([{differs}], lambda x: x IS NOT NULL) AS differing_columns
FROM clean_trips GROUP BY unique_key HAVING count(*) > 1
"""


CONFLICTING_TRIP_KEYS_SQL = _conflicts_sql()
