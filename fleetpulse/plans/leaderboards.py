"""Marts: the tip-earner leaderboard and overworker scores over the latest
three months, and the reports cut from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    MONEY_SCALE,
    elapsed_minutes,
    ratio,
    to_fixed,
    weighted_score,
)
from fleetpulse.operators.period import rolling_period, within_period
from fleetpulse.plans.daily import TAXI_DAILY_METRICS_SQL
from fleetpulse.plans.sessions import WORK_SESSIONS_SQL
from fleetpulse.plans.sqltext import div, fixed, fixed_sum, minutes
from fleetpulse.operators.ranking import dense_ranks_desc, percent_rank_asc

EARNER_COLUMNS = [
    "period_start_date",
    "period_end_date",
    "taxi_id",
    "first_active_date",
    "last_active_date",
    "active_days",
    "total_miles",
    "total_trip_hours",
    "total_trips",
    "total_fare",
    "total_tips",
    "total_revenue",
    "total_driver_earnings",
    "fare_per_trip",
    "tips_per_trip",
    "extras_per_trip",
    "tolls_per_trip",
    "revenue_per_trip",
    "driver_earnings_per_trip",
    "miles_per_trip",
    "fare_per_active_day",
    "tips_per_active_day",
    "revenue_per_active_day",
    "driver_earnings_per_active_day",
    "fare_per_mile",
    "tips_per_mile",
    "extras_per_mile",
    "tolls_per_mile",
    "revenue_per_mile",
    "driver_earnings_per_mile",
    "tips_pct_of_fare",
    "tips_pct_of_driver_earnings",
    "rank_by_total_revenue",
    "rank_by_total_driver_earnings",
    "rank_by_total_tips",
    "rank_by_tips_per_trip",
]

_MONEY = ["miles", "fare", "tips", "extras", "tolls", "revenue", "driver_earnings"]


def _money_sum(c: str):
    # Daily totals are exact multiples of 1/10000, so re-summing them is exact.
    return F.sum(to_fixed(c)).cast("double") / F.lit(float(MONEY_SCALE))


def earner_totals(days: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per taxi over in-period taxi-days: active dates, miles, hours, trips and money.

    Each taxi-day is one row, so counting rows counts distinct active days. `by`
    names further columns to group by.
    """
    return days.groupBy(*by, "taxi_id", "period_start_date", "period_end_date").agg(
        F.min("trip_date").alias("first_active_date"),
        F.max("trip_date").alias("last_active_date"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
        (F.sum("total_seconds").cast("double") / F.lit(3600.0)).alias("total_trip_hours"),
        F.sum("total_trips").cast("long").alias("total_trips"),
        *[_money_sum(f"total_{m}").alias(f"total_{m}") for m in _MONEY],
    )


def earner_ratios(totals: DataFrame) -> DataFrame:
    """The 19 efficiency ratios: per trip, per active day, per mile, tip shares.

    Ratios divide sums (not averages of daily ratios); a zero or null
    divisor gives null.
    """
    trips, active, miles = F.col("total_trips"), F.col("active_days"), F.col("total_miles")
    ratios = {f"{m}_per_trip": ratio(f"total_{m}", trips) for m in _MONEY}
    ratios.update(
        {
            f"{m}_per_active_day": ratio(f"total_{m}", active)
            for m in ["fare", "tips", "revenue", "driver_earnings"]
        }
    )
    ratios.update(
        {
            f"{m}_per_mile": ratio(f"total_{m}", miles)
            for m in ["fare", "tips", "extras", "tolls", "revenue", "driver_earnings"]
        }
    )
    ratios["tips_pct_of_fare"] = ratio("total_tips", "total_fare")
    ratios["tips_pct_of_driver_earnings"] = ratio("total_tips", "total_driver_earnings")
    return totals.withColumns(ratios)


def dense_ranks(df: DataFrame, metrics: list[tuple[str, str]], within: str | None = None) -> DataFrame:
    """Global descending dense ranks, one (metric, rank column) pair each."""
    return dense_ranks_desc(df, metrics, within)


def earner_leaderboard(daily: DataFrame, months: int = 3, period: DataFrame | None = None) -> DataFrame:
    """Every taxi active in the latest `months`, with four dense ranks.

    The period ends on the latest trip date in the data and starts `months`
    calendar months earlier; both ends are included. A caller that knows the
    period passes its row, which saves a second pass over the taxi-days.
    """
    if period is None:
        period = rolling_period(daily, "trip_date", months)
    days = within_period(daily, "trip_date", period)
    ranked = dense_ranks(
        earner_ratios(earner_totals(days)),
        [
            ("total_revenue", "rank_by_total_revenue"),
            ("total_driver_earnings", "rank_by_total_driver_earnings"),
            ("total_tips", "rank_by_total_tips"),
            ("tips_per_trip", "rank_by_tips_per_trip"),
        ],
    )
    return ranked.select(*EARNER_COLUMNS)


def top_tip_earners(earners: DataFrame, k: int = 100) -> DataFrame:
    """Leaderboard rows with a tip rank of at most k (ties can exceed k rows)."""
    return earners.filter(F.col("rank_by_total_tips") <= k)


OVERWORKER_COLUMNS = [
    "period_start_date",
    "period_end_date",
    "taxi_id",
    "total_sessions",
    "total_working_hours",
    "max_working_hours",
    "total_trips",
    "working_hours_per_session",
    "trips_per_session",
    "avg_break_hours",
    "min_break_hours",
    "long_shift_count",
    "long_shift_pct",
    "short_break_count",
    "short_break_pct",
    "total_working_hours_percentile",
    "overworker_score",
    "overworker_rank",
]


def session_period(sessions: DataFrame, months: int = 3) -> DataFrame:
    """The overworker period: it ends on the latest session start date."""
    return rolling_period(sessions, "session_start_timestamp", months)


def sessions_in_period(sessions: DataFrame, months: int = 3) -> DataFrame:
    """Sessions starting on or after the period start, with the bounds."""
    return within_period(sessions, "session_start_timestamp", session_period(sessions, months))


def workload_totals(sessions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per taxi: sessions, hours, trips, breaks and fatigue-flag shares.

    Hours are summed as whole minutes, so totals are exact and ties in the
    percentile are real ties. A session without a known break still counts
    in the divisor of avg_break_hours. `by` names further columns to group by.
    """
    minutes = elapsed_minutes("session_start_timestamp", "session_end_timestamp")
    break_minutes = F.round(F.col("break_before_session_hours") * 60).cast("long")
    agg = sessions.groupBy(*by, "taxi_id", "period_start_date", "period_end_date").agg(
        F.count(F.lit(1)).cast("long").alias("total_sessions"),
        (F.sum(minutes).cast("double") / F.lit(60.0)).alias("total_working_hours"),
        F.max("session_duration_hours").alias("max_working_hours"),
        F.sum("total_trips").cast("long").alias("total_trips"),
        (F.sum(break_minutes).cast("double") / F.lit(60.0)).alias("_break_sum"),
        F.min("break_before_session_hours").alias("min_break_hours"),
        F.sum("is_long_shift").cast("long").alias("long_shift_count"),
        F.sum("is_short_break").cast("long").alias("short_break_count"),
    )
    n = F.col("total_sessions")
    return agg.withColumns(
        {
            "working_hours_per_session": ratio("total_working_hours", n),
            "trips_per_session": ratio("total_trips", n),
            "avg_break_hours": ratio("_break_sum", n),
            "long_shift_pct": ratio("long_shift_count", n),
            "short_break_pct": ratio("short_break_count", n),
        }
    ).drop("_break_sum")


def hours_percentile(workload: DataFrame, within: str | None = None) -> DataFrame:
    """Ascending percent rank of total working hours over all taxis (nulls first)."""
    return percent_rank_asc(workload, "total_working_hours", "total_working_hours_percentile", within)


def eligible_overworkers(
    df: DataFrame, min_long_share: float = 0.3, min_short_breaks: int = 1
) -> DataFrame:
    """Taxis with enough long shifts and at least one short break."""
    return df.filter(
        (F.col("long_shift_pct") >= min_long_share) & (F.col("short_break_count") >= min_short_breaks)
    )


def score_workloads(
    totals: DataFrame,
    weights: tuple[float, float, float] = (0.5, 0.3, 0.2),
    min_long_share: float = 0.3,
    min_short_breaks: int = 1,
    within: str | None = None,
) -> DataFrame:
    """Percentile, eligibility, score and rank from per-taxi workload totals.

    The hours percentile is taken over all taxis before the eligibility
    filter; the rank is taken after it. With `within`, both are taken among the
    rows that share that column's value, and the column is returned too.
    """
    eligible = eligible_overworkers(hours_percentile(totals, within), min_long_share, min_short_breaks)
    scored = eligible.withColumn(
        "overworker_score",
        weighted_score(
            [
                (weights[0], "total_working_hours_percentile"),
                (weights[1], "long_shift_pct"),
                (weights[2], "short_break_pct"),
            ]
        ),
    )
    ranked = dense_ranks(scored, [("overworker_score", "overworker_rank")], within)
    return ranked.select(*([within] if within else []), *OVERWORKER_COLUMNS)


def overworker_scores(
    sessions: DataFrame,
    months: int = 3,
    weights: tuple[float, float, float] = (0.5, 0.3, 0.2),
    min_long_share: float = 0.3,
    min_short_breaks: int = 1,
) -> DataFrame:
    """Fatigue score and rank for taxis that qualify in the latest period."""
    totals = workload_totals(sessions_in_period(sessions, months))
    return score_workloads(totals, weights, min_long_share, min_short_breaks)


def top_overworkers(scores: DataFrame, k: int = 100) -> DataFrame:
    """Overworker rows with a rank of at most k (ties can exceed k rows)."""
    return scores.filter(F.col("overworker_rank") <= k)


def earner_period_comparison(
    daily: DataFrame, months: int = 3, period: DataFrame | None = None
) -> DataFrame:
    """Driver earnings per trip in the latest period against the one before.

    Only taxis active in both periods get a row. `period` is as in
    `earner_leaderboard`.
    """
    if period is None:
        period = rolling_period(daily, "trip_date", months)
    period = period.withColumn(
        "prior_start_date", F.add_months("period_start_date", -months)
    )
    days = daily.crossJoin(F.broadcast(period)).filter(F.col("trip_date") >= F.col("prior_start_date"))
    current = F.col("trip_date") >= F.col("period_start_date")
    fixed = to_fixed("total_driver_earnings")
    agg = days.groupBy("taxi_id", "prior_start_date", "period_start_date", "period_end_date").agg(
        F.sum(F.when(~current, F.col("total_trips"))).cast("long").alias("prior_trips"),
        F.sum(F.when(current, F.col("total_trips"))).cast("long").alias("current_trips"),
        F.sum(F.when(~current, fixed)).alias("_prior_fixed"),
        F.sum(F.when(current, fixed)).alias("_current_fixed"),
    )
    both = agg.filter(F.col("prior_trips").isNotNull() & F.col("current_trips").isNotNull())
    scale = F.lit(float(MONEY_SCALE))
    out = both.withColumns(
        {
            "prior_driver_earnings_per_trip": ratio(F.col("_prior_fixed") / scale, "prior_trips"),
            "current_driver_earnings_per_trip": ratio(F.col("_current_fixed") / scale, "current_trips"),
        }
    ).withColumn(
        "change_driver_earnings_per_trip",
        F.col("current_driver_earnings_per_trip") - F.col("prior_driver_earnings_per_trip"),
    )
    return out.select(
        "taxi_id",
        "prior_start_date",
        "period_start_date",
        "period_end_date",
        "prior_trips",
        "current_trips",
        "prior_driver_earnings_per_trip",
        "current_driver_earnings_per_trip",
        "change_driver_earnings_per_trip",
        (F.col("change_driver_earnings_per_trip") > 0).alias("improved"),
    )


def _earners_sql(daily_sql: str) -> str:
    money = ["miles", "fare", "tips", "extras", "tolls", "revenue", "driver_earnings"]
    sums = ",\n        ".join(f"{fixed_sum(f'total_{m}')} AS total_{m}" for m in money)
    per_trip = ", ".join(f"{div(f'total_{m}', 'total_trips')} AS {m}_per_trip" for m in money)
    per_day = ", ".join(
        f"{div(f'total_{m}', 'active_days')} AS {m}_per_active_day"
        for m in ["fare", "tips", "revenue", "driver_earnings"]
    )
    per_mile = ", ".join(
        f"{div(f'total_{m}', 'total_miles')} AS {m}_per_mile"
        for m in ["fare", "tips", "extras", "tolls", "revenue", "driver_earnings"]
    )
    return f"""
WITH taxi_daily_metrics AS ({daily_sql}),
period AS (
    SELECT CAST(max(trip_date) - INTERVAL 3 MONTH AS DATE) AS period_start_date,
           max(trip_date) AS period_end_date
    FROM taxi_daily_metrics
),
totals AS (
    SELECT taxi_id, min(trip_date) AS first_active_date, max(trip_date) AS last_active_date,
        CAST(count(DISTINCT trip_date) AS BIGINT) AS active_days,
        CAST(sum(total_seconds) AS DOUBLE) / 3600 AS total_trip_hours,
        CAST(sum(total_trips) AS BIGINT) AS total_trips,
        {sums}
    FROM taxi_daily_metrics, period
    WHERE trip_date >= period.period_start_date
    GROUP BY taxi_id
),
ratios AS (
    SELECT *, {per_trip}, {per_day}, {per_mile},
        {div('total_tips', 'total_fare')} AS tips_pct_of_fare,
        {div('total_tips', 'total_driver_earnings')} AS tips_pct_of_driver_earnings
    FROM totals
)
SELECT period.period_start_date, period.period_end_date, r.taxi_id, r.first_active_date,
    r.last_active_date, r.active_days, r.total_miles, r.total_trip_hours, r.total_trips,
    r.total_fare, r.total_tips, r.total_revenue, r.total_driver_earnings,
    r.fare_per_trip, r.tips_per_trip, r.extras_per_trip, r.tolls_per_trip, r.revenue_per_trip,
    r.driver_earnings_per_trip, r.miles_per_trip, r.fare_per_active_day, r.tips_per_active_day,
    r.revenue_per_active_day, r.driver_earnings_per_active_day, r.fare_per_mile, r.tips_per_mile,
    r.extras_per_mile, r.tolls_per_mile, r.revenue_per_mile, r.driver_earnings_per_mile,
    r.tips_pct_of_fare, r.tips_pct_of_driver_earnings,
    CAST(dense_rank() OVER (ORDER BY r.total_revenue DESC NULLS LAST) AS INTEGER)
        AS rank_by_total_revenue,
    CAST(dense_rank() OVER (ORDER BY r.total_driver_earnings DESC NULLS LAST) AS INTEGER)
        AS rank_by_total_driver_earnings,
    CAST(dense_rank() OVER (ORDER BY r.total_tips DESC NULLS LAST) AS INTEGER) AS rank_by_total_tips,
    CAST(dense_rank() OVER (ORDER BY r.tips_per_trip DESC NULLS LAST) AS INTEGER)
        AS rank_by_tips_per_trip
FROM ratios r, period
"""


def _overworkers_sql(sessions_sql: str) -> str:
    start = "CAST(session_start_timestamp AS DATE)"
    return f"""
SELECT *, CAST(dense_rank() OVER (ORDER BY overworker_score DESC) AS INTEGER) AS overworker_rank
FROM (
    SELECT *, total_working_hours_percentile * CAST(0.5 AS DOUBLE) + long_shift_pct * CAST(0.3 AS DOUBLE)
              + short_break_pct * CAST(0.2 AS DOUBLE) AS overworker_score
    FROM (
        SELECT period_start_date, period_end_date, taxi_id,
               count(*) AS total_sessions,
               sum(worked) / 60.0::DOUBLE AS total_working_hours,
               max(session_duration_hours) AS max_working_hours,
               CAST(sum(total_trips) AS BIGINT) AS total_trips,
               sum(worked) / 60.0::DOUBLE / count(*) AS working_hours_per_session,
               {div('sum(total_trips)', 'count(*)')} AS trips_per_session,
               sum(idle) / 60.0::DOUBLE / count(*) AS avg_break_hours,
               min(break_before_session_hours) AS min_break_hours,
               CAST(sum(is_long_shift) AS BIGINT) AS long_shift_count,
               {div('sum(is_long_shift)', 'count(*)')} AS long_shift_pct,
               CAST(sum(is_short_break) AS BIGINT) AS short_break_count,
               {div('sum(is_short_break)', 'count(*)')} AS short_break_pct,
               percent_rank() OVER (ORDER BY sum(worked) NULLS FIRST) AS total_working_hours_percentile
        FROM (
            SELECT *, max({start}) OVER () AS period_end_date,
                   CAST(max({start}) OVER () - INTERVAL 3 MONTH AS DATE) AS period_start_date,
                   {minutes('session_start_timestamp', 'session_end_timestamp')} AS worked,
                   round(break_before_session_hours * 60) AS idle
            FROM ({sessions_sql})
            QUALIFY {start} >= period_start_date
        )
        GROUP BY period_start_date, period_end_date, taxi_id
    )
    WHERE long_shift_pct >= 0.3 AND short_break_count > 0
)
"""


# The leaderboards and their top-k cuts, as plain SQL over the raw tables.
EARNER_LEADERBOARD_SQL = _earners_sql(TAXI_DAILY_METRICS_SQL)
OVERWORKER_SCORES_SQL = _overworkers_sql(WORK_SESSIONS_SQL)
TOP_TIP_EARNERS_SQL = f"SELECT * FROM ({EARNER_LEADERBOARD_SQL}) WHERE rank_by_total_tips <= 100"
TOP_OVERWORKERS_SQL = f"SELECT * FROM ({OVERWORKER_SCORES_SQL}) WHERE overworker_rank <= 100"

EARNER_PERIOD_COMPARISON_SQL = f"""
WITH taxi_daily_metrics AS ({TAXI_DAILY_METRICS_SQL}),
period AS (
    SELECT CAST(max(trip_date) - INTERVAL 3 MONTH AS DATE) AS period_start_date,
           max(trip_date) AS period_end_date,
           CAST(CAST(max(trip_date) - INTERVAL 3 MONTH AS DATE) - INTERVAL 3 MONTH AS DATE)
               AS prior_start_date
    FROM taxi_daily_metrics
),
spans AS (
    SELECT taxi_id,
        CAST(sum(total_trips) FILTER (WHERE trip_date < period_start_date) AS BIGINT) AS prior_trips,
        CAST(sum(total_trips) FILTER (WHERE trip_date >= period_start_date) AS BIGINT) AS current_trips,
        CAST(sum({fixed('total_driver_earnings')}) FILTER (WHERE trip_date < period_start_date)
             AS DOUBLE) / 10000 AS prior_earnings,
        CAST(sum({fixed('total_driver_earnings')}) FILTER (WHERE trip_date >= period_start_date)
             AS DOUBLE) / 10000 AS current_earnings
    FROM taxi_daily_metrics, period
    WHERE trip_date >= prior_start_date
    GROUP BY taxi_id
)
SELECT taxi_id, prior_start_date, period_start_date, period_end_date, prior_trips, current_trips,
    {div('prior_earnings', 'prior_trips')} AS prior_driver_earnings_per_trip,
    {div('current_earnings', 'current_trips')} AS current_driver_earnings_per_trip,
    {div('current_earnings', 'current_trips')} - {div('prior_earnings', 'prior_trips')}
        AS change_driver_earnings_per_trip,
    {div('current_earnings', 'current_trips')} - {div('prior_earnings', 'prior_trips')} > 0
        AS improved
FROM spans, period
WHERE prior_trips IS NOT NULL AND current_trips IS NOT NULL
"""
