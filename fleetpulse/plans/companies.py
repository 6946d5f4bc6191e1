"""Each taxi's company over time, and the company at each work session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import event_date
from fleetpulse.plans.cleaning import CLEAN_TRIPS_SQL
from fleetpulse.plans.sessions import WORK_SESSIONS_SQL


def company_history(clean: DataFrame) -> DataFrame:
    """(taxi_id, taxi_company, valid_from, valid_to): spans of days with one company.

    A day's company is the one on more than half of the taxi's rows that name any. A
    span lasts until the day before the next one; the last has no end.
    """
    named = (
        clean.filter(F.col("taxi_company") != "")
        .groupBy("taxi_id", event_date("trip_start_timestamp").alias("day"), "taxi_company")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    most = named.groupBy("taxi_id", "day").agg(
        F.max(F.struct("rows", "taxi_company")).alias("most"), F.sum("rows").alias("all")
    )
    # One row per taxi and day from here on.
    days = most.filter(F.col("most.rows") * 2 > F.col("all")).select("taxi_id", "day", "most.taxi_company")
    history = Window.partitionBy("taxi_id").orderBy("day")
    starts = days.withColumn("_before", F.lag("taxi_company").over(history)).filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("taxi_company"))
    )
    return starts.select(
        "taxi_id",
        "taxi_company",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(history), 1).alias("valid_to"),
    )


def company_at_session(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """Every session with the company span that holds its start date, if any.

    Spans and sessions of a taxi are put in one order, and each session takes the last
    span before it.
    """
    span = F.struct("taxi_company", F.col("valid_from").alias("company_valid_from"), F.col("valid_to").alias("company_valid_to"))
    spans = history.select("taxi_id", F.col("valid_from").alias("_day"), F.lit(0).alias("_kind"), span.alias("_span"))
    known = sessions.select(
        "taxi_id", "session_id", "session_start_timestamp", event_date("session_start_timestamp").alias("_day"), F.lit(1).alias("_kind")
    )
    order = Window.partitionBy("taxi_id").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = known.unionByName(spans, allowMissingColumns=True)
    return (
        both.withColumn("_last", F.last("_span", ignorenulls=True).over(order))
        .filter("_kind = 1")
        .select("taxi_id", "session_id", "session_start_timestamp", "_last.*")
    )


COMPANY_AT_SESSION_SQL = f"""
WITH named AS (
    SELECT taxi_id, CAST(trip_start_timestamp AS DATE) AS day, taxi_company, count(*) AS n
    FROM ({CLEAN_TRIPS_SQL}) WHERE taxi_company <> '' GROUP BY ALL
), days AS (
    SELECT taxi_id, day, taxi_company FROM named
    QUALIFY 2 * n > sum(n) OVER (PARTITION BY taxi_id, day)
), changes AS (
    SELECT * FROM days
    QUALIFY (lag(taxi_company) OVER (PARTITION BY taxi_id ORDER BY day)) IS DISTINCT FROM taxi_company
), spans AS (
    SELECT taxi_id, taxi_company, day AS company_valid_from,
           CAST(lead(day) OVER (PARTITION BY taxi_id ORDER BY day) - 1 AS DATE) AS company_valid_to
    FROM changes
)
SELECT s.taxi_id, session_id, session_start_timestamp, taxi_company, company_valid_from, company_valid_to
FROM ({WORK_SESSIONS_SQL}) s LEFT JOIN spans
  ON s.taxi_id = spans.taxi_id AND CAST(session_start_timestamp AS DATE) >= company_valid_from
 AND (company_valid_to IS NULL OR CAST(session_start_timestamp AS DATE) <= company_valid_to)
"""
