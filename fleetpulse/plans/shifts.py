"""How likely a running shift is to go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.plans.cleaning import CLEAN_TRIPS_SQL
from fleetpulse.plans.sessions import WORK_SESSIONS_SQL


def _ended(sessions: DataFrame, latest_end: DataFrame, gap_hours: int) -> DataFrame:
    """Sessions with their length in minutes and whether their end is known.

    It isn't where the next session's break is unknown, or where there is no next
    one and the data end before a break would show. The next session is looked up
    by its number, so that no task needs all sessions of one taxi.
    """
    following = sessions.select(
        "taxi_id",
        (F.col("session_id") - 1).alias("session_id"),
        F.lit(True).alias("_followed"),
        F.col("break_before_session_hours").alias("_next_break"),
    )
    open_end = F.col("session_end_timestamp") >= F.col("_latest") - F.make_dt_interval(hours=F.lit(gap_hours))
    return (
        sessions.filter("session_duration_hours >= 0")
        .join(following, ["taxi_id", "session_id"], "left")
        .crossJoin(F.broadcast(latest_end))
        .select(
            "is_short_break",
            F.round(F.col("session_duration_hours") * 60).cast("long").alias("minutes"),
            F.when(F.col("_followed"), F.col("_next_break").isNotNull()).otherwise(~open_end).alias("ended"),
        )
    )


def shift_survival(clean: DataFrame, sessions: DataFrame, gap_hours: int = 4) -> DataFrame:
    """Chance that a shift passes each further hour, after a short break and otherwise.

    A product-limit estimate in minutes: sessions that were cut off count as
    running up to their last known minute, but not as ended. One row per kind of
    break and hour in which a session ended or was cut off.
    """
    latest = clean.agg(F.max("trip_end_timestamp").alias("_latest"))
    lengths = _ended(sessions, latest, gap_hours).groupBy("is_short_break", "minutes").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("ended").alias("ended")
    )
    # From here on there is at most one row per length in minutes.
    longer = Window.partitionBy("is_short_break").orderBy(F.col("minutes").desc())
    running = F.sum("sessions").over(longer.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passed = lengths.withColumn("running", running).withColumn("passed", 1 - F.col("ended") / F.col("running"))
    hours = passed.groupBy("is_short_break", F.floor(F.col("minutes") / 60).cast("int").alias("hours_worked")).agg(
        F.max("running").alias("sessions_running"),
        F.sum("ended").alias("sessions_ended"),
        F.product("passed").alias("pass_next_hour"),
    )
    so_far = Window.partitionBy("is_short_break").orderBy("hours_worked")
    return hours.withColumn(
        "pass_from_start",
        F.product("pass_next_hour").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )


SHIFT_SURVIVAL_SQL = f"""
WITH sessions AS (
    SELECT *, lead(session_id) OVER taxi AS next_id, lead(break_before_session_hours) OVER taxi AS next_break
    FROM ({WORK_SESSIONS_SQL}) WINDOW taxi AS (PARTITION BY taxi_id ORDER BY session_id)
), shifts AS (
    SELECT is_short_break AS kind, CAST(round(session_duration_hours * 60) AS BIGINT) AS d,
           CASE WHEN next_id IS NULL
                THEN session_end_timestamp < (SELECT max(trip_end_timestamp) FROM ({CLEAN_TRIPS_SQL})) - INTERVAL 4 HOUR
                ELSE next_break IS NOT NULL END AS ended
    FROM sessions WHERE session_duration_hours >= 0
), minutes AS (
    SELECT kind, d, (SELECT count(*) FROM shifts s WHERE s.kind = m.kind AND s.d >= m.d) AS running,
           count(*) FILTER (WHERE ended) AS n_ended
    FROM shifts m GROUP BY kind, d
), hours AS (
    SELECT DISTINCT kind, d // 60 AS h FROM minutes
)
SELECT kind AS is_short_break, CAST(h AS INTEGER) AS hours_worked,
       (SELECT count(*) FROM shifts s WHERE s.kind = hours.kind AND s.d >= 60 * h) AS sessions_running,
       (SELECT sum(n_ended) FROM minutes m WHERE m.kind = hours.kind AND m.d // 60 = h) AS sessions_ended,
       (SELECT product(1 - n_ended / running) FROM minutes m WHERE m.kind = hours.kind AND m.d // 60 = h) AS pass_next_hour,
       (SELECT product(1 - n_ended / running) FROM minutes m WHERE m.kind = hours.kind AND m.d // 60 <= h) AS pass_from_start
FROM hours
"""
