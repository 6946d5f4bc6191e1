"""The rankings as they stood at the end of every past month.

Each month end looks back on its own period, so a taxi-day or session counts at
up to four of them. Instead of one run per month, the dates of all periods are
listed (a few thousand rows for decades of trips) and joined to the taxi-days
and session starts, and all month ends are ranked together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import elapsed_hours, event_date
from fleetpulse.operators.sessionize import sessionize
from fleetpulse.plans.leaderboards import dense_ranks, earner_totals, score_workloads, workload_totals
from fleetpulse.plans.sessions import flag_sessions
from fleetpulse.sources.workspace import checkpointed

AS_OF = "as_of_date"


def month_end_periods(as_of: DataFrame, dates: DataFrame, months: int = 3) -> DataFrame:
    """The dates that count at each month end.

    `as_of` has a row per month end and `dates` the dates with data, both as
    `date`. A period ends on the latest of them up to the month end. Returns
    as_of_date, period_start_date, period_end_date and date, a row per date.
    """
    latest = dates.groupBy(F.last_day("date").alias(AS_OF)).agg(F.max("date").alias("latest"))
    # One row per calendar month, so one task orders them all.
    so_far = Window.orderBy(AS_OF).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = as_of.select(F.col("date").alias(AS_OF)).join(latest, AS_OF, "left")
    ends = ends.withColumn("period_end_date", F.max("latest").over(so_far)).drop("latest")
    ends = ends.withColumn("period_start_date", F.add_months("period_end_date", -months))
    return ends.withColumn("date", F.explode(F.sequence("period_start_date", "period_end_date")))


def session_pieces(trips: DataFrame) -> DataFrame:
    """Each session's trips summed up by month, with the start of the whole session.

    Trips that start later never change how earlier ones are split into sessions, so
    the pieces up to a month end make up the sessions known on that day.
    """
    pieces = (
        sessionize(trips.select("taxi_id", "trip_start_timestamp", "trip_end_timestamp"))
        .groupBy("taxi_id", "session_id", F.last_day(event_date("trip_start_timestamp")).alias("month_end"))
        .agg(
            F.min("trip_start_timestamp").alias("piece_start"),
            F.max("trip_end_timestamp").alias("piece_end"),
            F.count(F.lit(1)).alias("trips"),
            F.max(F.when(F.col("is_session_start"), F.col("break_hours"))).alias("break_hours"),
        )
    )
    whole = Window.partitionBy("taxi_id", "session_id")
    return pieces.withColumn("session_start_timestamp", F.min("piece_start").over(whole))


def sessions_as_of(pieces: DataFrame, periods: DataFrame) -> DataFrame:
    """Every session of each month end's period, with its trips up to that day."""
    counted = pieces.withColumn("date", event_date("session_start_timestamp"))
    counted = counted.join(F.broadcast(periods), "date").filter(F.col("month_end") <= F.col(AS_OF))
    keys = [AS_OF, "period_start_date", "period_end_date", "taxi_id", "session_id", "session_start_timestamp"]
    known = counted.groupBy(*keys).agg(
        F.max("piece_end").alias("session_end_timestamp"),
        F.sum("trips").alias("total_trips"),
        F.max("break_hours").alias("break_before_session_hours"),
    )
    length = elapsed_hours("session_start_timestamp", "session_end_timestamp")
    return flag_sessions(known.withColumn("session_duration_hours", length))


def ranking_history(trips: DataFrame, days: DataFrame, months: int = 3, k: int = 100) -> DataFrame:
    """Tip and overwork ranks of every taxi as of the last day of each month with trips.

    Each month end sees only trips that start up to then. Also counts the month ends so
    far at which a taxi was among the top `k` of either ranking.
    """
    dates = checkpointed(trips.select(event_date("trip_start_timestamp").alias("date")).distinct())
    as_of = dates.select(F.last_day("date").alias("date")).distinct()

    active = days.withColumn("date", F.col("trip_date"))
    active = active.join(F.broadcast(month_end_periods(as_of, dates, months)), "date")
    earners = earner_totals(active, by=(AS_OF,)).select(AS_OF, "taxi_id", "total_tips")
    earners = dense_ranks(earners, [("total_tips", "rank_by_total_tips")], within=AS_OF)

    pieces = checkpointed(session_pieces(trips))
    starts = pieces.select(event_date("session_start_timestamp").alias("date")).distinct()
    sessions = sessions_as_of(pieces, month_end_periods(as_of, starts, months))
    overworkers = score_workloads(workload_totals(sessions, by=(AS_OF,)), within=AS_OF)
    overworkers = overworkers.select(AS_OF, "taxi_id", "overworker_rank", "overworker_score")

    so_far = Window.partitionBy("taxi_id").orderBy(AS_OF).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return earners.join(overworkers, [AS_OF, "taxi_id"], "full").select(
        AS_OF,
        "taxi_id",
        "rank_by_total_tips",
        "total_tips",
        "overworker_rank",
        "overworker_score",
        F.count_if(F.col("rank_by_total_tips") <= k).over(so_far).alias("months_top_tips"),
        F.count_if(F.col("overworker_rank") <= k).over(so_far).alias("months_top_overworker"),
    )
