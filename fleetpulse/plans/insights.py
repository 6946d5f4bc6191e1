"""Follow-up insights over clean trips and the published marts: demand by
hour, area and weekday, companies, payment types, and how overwork and
efficiency relate to earnings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    MONEY_SCALE,
    event_date,
    exact_sum,
    ratio,
    to_fixed,
    weekday_name,
)
from fleetpulse.operators.ranking import dense_rank_desc, dense_ranks_desc
from fleetpulse.plans.cleaning import CLEAN_TRIPS_SQL
from fleetpulse.plans.daily import TAXI_DAILY_METRICS_SQL
from fleetpulse.plans.holidays import FLEET_DAILY_METRICS_SQL
from fleetpulse.plans.leaderboards import EARNER_LEADERBOARD_SQL, OVERWORKER_SCORES_SQL
from fleetpulse.plans.sessions import WORK_SESSIONS_SQL
from fleetpulse.plans.sqltext import div, fixed, fixed_sum


def _hour() -> F.Column:
    return F.hour("trip_start_timestamp").cast("int")


def _revenue_fixed() -> F.Column:
    return to_fixed("fare") + to_fixed("tips") + to_fixed("tolls") + to_fixed("extras")


def hourly_demand_curve(clean: DataFrame) -> DataFrame:
    """Trips, taxis, active days and revenue per hour of day over all history."""
    agg = clean.groupBy(_hour().alias("hour_of_day")).agg(
        F.count_distinct("unique_key").cast("long").alias("trips"),
        F.count_distinct("taxi_id").cast("long").alias("active_taxis"),
        F.count_distinct(event_date("trip_start_timestamp")).cast("long").alias("days"),
        (F.sum(_revenue_fixed()).cast("double") / F.lit(float(MONEY_SCALE))).alias("total_revenue"),
    )
    return agg.select(
        "hour_of_day",
        "trips",
        "active_taxis",
        "days",
        ratio("trips", "days").alias("avg_trips_per_day"),
        "total_revenue",
    )


def hourly_demand_by_area(clean: DataFrame) -> DataFrame:
    """Trips per pickup area and hour, with the hour's share of the area."""
    area = "pickup_community_area"
    cells = clean.groupBy(area, _hour().alias("hour_of_day")).agg(
        F.count_distinct("unique_key").cast("long").alias("trips"),
        F.count_distinct(event_date("trip_start_timestamp")).cast("long").alias("active_days"),
    )
    areas = clean.groupBy(F.col(area).alias("_area")).agg(
        F.count_distinct("unique_key").alias("_area_trips")
    )
    joined = cells.join(areas, cells[area].eqNullSafe(areas["_area"]), "left")
    return joined.select(
        area,
        "hour_of_day",
        "trips",
        "active_days",
        ratio("trips", "active_days").alias("avg_trips_per_active_day"),
        ratio("trips", "_area_trips").alias("share_of_area_trips"),
    )


def weekday_weekend_demand(fleet: DataFrame) -> DataFrame:
    """Typical daily demand, supply and money per weekday (dates with trips)."""
    dow = weekday_name("trip_date")
    agg = fleet.groupBy(dow.alias("day_of_week")).agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.avg("total_trips").alias("avg_daily_trips"),
        F.avg("active_taxi_count").alias("avg_daily_active_taxis"),
        F.avg("total_revenue").alias("avg_daily_revenue"),
        F.avg("total_driver_earnings").alias("avg_daily_driver_earnings"),
    )
    return agg.select(
        "day_of_week",
        F.col("day_of_week").isin("Saturday", "Sunday").alias("is_weekend"),
        "days",
        "avg_daily_trips",
        "avg_daily_active_taxis",
        "avg_daily_revenue",
        "avg_daily_driver_earnings",
    )


def top_companies(clean: DataFrame) -> DataFrame:
    """Companies by revenue over all history; variants merged by cleaning."""
    named = clean.filter(F.col("taxi_company").isNotNull() & (F.col("taxi_company") != ""))
    fare, tips = to_fixed("fare"), to_fixed("tips")
    scale = F.lit(float(MONEY_SCALE))
    agg = named.groupBy("taxi_company").agg(
        F.count_distinct("unique_key").cast("long").alias("trips"),
        F.count_distinct("taxi_id").cast("long").alias("taxis"),
        (F.sum(_revenue_fixed()).cast("double") / scale).alias("total_revenue"),
        (F.sum(fare + tips).cast("double") / scale).alias("total_driver_earnings"),
    ).withColumn("revenue_per_trip", ratio("total_revenue", "trips"))
    return dense_rank_desc(agg, "total_revenue", "revenue_rank").select(
        "taxi_company",
        "trips",
        "taxis",
        "total_revenue",
        "total_driver_earnings",
        "revenue_per_trip",
        "revenue_rank",
    )


def popular_community_areas(clean: DataFrame) -> DataFrame:
    """Community areas by distinct pickups and drop-offs, with dense ranks."""
    # Null areas are dropped after aggregating, so both aggregates read the
    # same clean-trip shuffle instead of each pushing its own filter below it.
    pickups = (
        clean.groupBy(F.col("pickup_community_area").alias("community_area"))
        .agg(F.count_distinct("unique_key").alias("pickups"))
        .filter(F.col("community_area").isNotNull())
    )
    dropoffs = (
        clean.groupBy(F.col("dropoff_community_area").alias("community_area"))
        .agg(F.count_distinct("unique_key").alias("dropoffs"))
        .filter(F.col("community_area").isNotNull())
    )
    areas = pickups.join(dropoffs, "community_area", "full").select(
        "community_area",
        F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("long").alias("dropoffs"),
    )
    return dense_ranks_desc(areas, [("pickups", "pickup_rank"), ("dropoffs", "dropoff_rank")]).select(
        "community_area", "pickups", "dropoffs", "pickup_rank", "dropoff_rank"
    )


def payment_type_mix(clean: DataFrame) -> DataFrame:
    """Trips, fares and tips per cleaned payment type (case kept)."""
    agg = clean.groupBy("payment_type").agg(
        F.count_distinct("unique_key").cast("long").alias("trips"),
        exact_sum("fare").alias("total_fare"),
        exact_sum("tips").alias("total_tips"),
    )
    total = clean.agg(F.count_distinct("unique_key").alias("_all"))
    return agg.crossJoin(F.broadcast(total)).select(
        "payment_type",
        "trips",
        ratio("trips", "_all").alias("share_of_trips"),
        "total_fare",
        "total_tips",
        ratio("total_tips", "total_fare").alias("tips_pct_of_fare"),
        ratio("total_tips", "trips").alias("avg_tips_per_trip"),
    )


def overwork_revenue_overlap(
    scores: DataFrame, earners: DataFrame, k: int = 100, revenue_k: int = 10
) -> DataFrame:
    """The top-k overworkers with their revenue rank; flags the top revenue_k."""
    top = scores.filter(F.col("overworker_rank") <= k).select(
        "taxi_id", "overworker_rank", "overworker_score"
    )
    revenue = earners.select("taxi_id", "rank_by_total_revenue", "total_revenue")
    joined = top.join(revenue, "taxi_id", "left")
    return joined.select(
        "taxi_id",
        "overworker_rank",
        "overworker_score",
        "rank_by_total_revenue",
        "total_revenue",
        F.coalesce(F.col("rank_by_total_revenue") <= revenue_k, F.lit(False)).alias("in_top_revenue"),
    )


def efficient_earners(earners: DataFrame, k: int = 100) -> DataFrame:
    """Within the top-k by driver earnings: rank earnings per trip, and mark
    taxis above the group's median per trip and at or below its median trips."""
    group = earners.filter(F.col("rank_by_total_driver_earnings") <= k).select(
        "taxi_id",
        "total_driver_earnings",
        "total_trips",
        "driver_earnings_per_trip",
        "rank_by_total_driver_earnings",
    )
    medians = group.agg(
        F.median("driver_earnings_per_trip").alias("_med_dept"),
        F.median("total_trips").alias("_med_trips"),
    )
    ranked = dense_rank_desc(group, "driver_earnings_per_trip", "efficiency_rank")
    return ranked.crossJoin(F.broadcast(medians)).select(
        "taxi_id",
        "total_driver_earnings",
        "total_trips",
        "driver_earnings_per_trip",
        "rank_by_total_driver_earnings",
        "efficiency_rank",
        (
            (F.col("driver_earnings_per_trip") > F.col("_med_dept"))
            & (F.col("total_trips") <= F.col("_med_trips"))
        ).alias("is_efficient"),
    )


def efficient_earner_trip_patterns(clean: DataFrame, efficient: DataFrame, period: DataFrame) -> DataFrame:
    """Where and when efficient top earners pick up, against the other top earners."""
    segment = efficient.select("taxi_id", "is_efficient")
    trips = (
        clean.join(segment, "taxi_id")
        .crossJoin(F.broadcast(period))
        .filter(
            (event_date("trip_start_timestamp") >= F.col("period_start_date"))
            & (event_date("trip_start_timestamp") <= F.col("period_end_date"))
        )
    )
    cells = trips.groupBy("is_efficient", "pickup_community_area", _hour().alias("hour_of_day")).agg(
        F.count_distinct("unique_key").alias("trips"),
        F.sum(to_fixed("fare") + to_fixed("tips")).alias("_earn"),
    )
    segments = trips.groupBy(F.col("is_efficient").alias("_seg")).agg(
        F.count_distinct("unique_key").alias("_seg_trips")
    )
    joined = cells.join(F.broadcast(segments), cells["is_efficient"] == segments["_seg"])
    return joined.select(
        "is_efficient",
        "pickup_community_area",
        "hour_of_day",
        F.col("trips").cast("long").alias("trips"),
        ratio("trips", "_seg_trips").alias("share_of_segment_trips"),
        ratio(F.col("_earn") / F.lit(float(MONEY_SCALE)), "trips").alias("driver_earnings_per_trip"),
    )


def overwork_revenue_correlation(scores: DataFrame, earners: DataFrame) -> DataFrame:
    """Pearson correlation of overwork score and of working hours with revenue."""
    both = scores.select("taxi_id", "overworker_score", "total_working_hours").join(
        earners.select("taxi_id", "total_revenue"), "taxi_id"
    )

    def correlation(x: str, y: str) -> Column:
        # F.corr divides by zero where all values are equal.
        x_known, y_known = F.when(F.col(y).isNotNull(), F.col(x)), F.when(F.col(x).isNotNull(), F.col(y))
        return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x_known) * F.stddev_pop(y_known))

    return both.agg(
        F.count(F.lit(1)).cast("long").alias("taxis"),
        correlation("overworker_score", "total_revenue").alias("corr_score_revenue"),
        correlation("total_working_hours", "total_revenue").alias("corr_hours_revenue"),
    )


def overworker_session_details(sessions: DataFrame, scores: DataFrame, k: int = 100) -> DataFrame:
    """The in-period sessions of the top-k overworkers, with their rank."""
    top = scores.filter(F.col("overworker_rank") <= k).select(
        "taxi_id", "overworker_rank", "period_start_date"
    )
    joined = sessions.join(top, "taxi_id").filter(
        event_date("session_start_timestamp") >= F.col("period_start_date")
    )
    return joined.select(*[c for c in sessions.columns], "overworker_rank")


def company_long_shifts(sessions: DataFrame, daily: DataFrame) -> DataFrame:
    """Long-shift frequency per company; a session takes its start day's company."""
    companies = daily.select("taxi_id", "trip_date", "taxi_company")
    tagged = sessions.join(
        companies,
        (sessions["taxi_id"] == companies["taxi_id"])
        & (event_date(sessions["session_start_timestamp"]) == companies["trip_date"]),
    ).select(sessions["taxi_id"], "is_long_shift", "taxi_company")
    named = tagged.filter(F.col("taxi_company").isNotNull() & (F.col("taxi_company") != ""))
    agg = named.groupBy("taxi_company").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_distinct("taxi_id").cast("long").alias("taxis"),
        F.sum("is_long_shift").cast("long").alias("long_shift_count"),
    )
    return agg.withColumn("long_shift_pct", ratio("long_shift_count", "sessions"))


# ---------------------------------------------------------------------------
# The same reports as plain SQL over the raw tables.

def _insight_sql():
    revenue = f"{fixed('fare')} + {fixed('tips')} + {fixed('tolls')} + {fixed('extras')}"
    clean = f"WITH clean_trips AS ({CLEAN_TRIPS_SQL})"
    hour = "CAST(hour(trip_start_timestamp) AS INTEGER)"
    out = {}
    out["hourly_demand_curve"] = f"""{clean}
SELECT hour_of_day, trips, active_taxis, days, {div('trips', 'days')} AS avg_trips_per_day, total_revenue
FROM (SELECT {hour} AS hour_of_day,
    CAST(count(DISTINCT unique_key) AS BIGINT) AS trips,
    CAST(count(DISTINCT taxi_id) AS BIGINT) AS active_taxis,
    CAST(count(DISTINCT CAST(trip_start_timestamp AS DATE)) AS BIGINT) AS days,
    CAST(sum({revenue}) AS DOUBLE) / 10000 AS total_revenue
  FROM clean_trips GROUP BY 1)
"""
    out["hourly_demand_by_area"] = f"""{clean},
cells AS (SELECT pickup_community_area, {hour} AS hour_of_day,
    CAST(count(DISTINCT unique_key) AS BIGINT) AS trips,
    CAST(count(DISTINCT CAST(trip_start_timestamp AS DATE)) AS BIGINT) AS active_days
  FROM clean_trips GROUP BY 1, 2),
areas AS (SELECT pickup_community_area AS area, count(DISTINCT unique_key) AS area_trips
  FROM clean_trips GROUP BY 1)
SELECT c.pickup_community_area, c.hour_of_day, c.trips, c.active_days,
    {div('c.trips', 'c.active_days')} AS avg_trips_per_active_day,
    {div('c.trips', 'a.area_trips')} AS share_of_area_trips
FROM cells c LEFT JOIN areas a ON c.pickup_community_area IS NOT DISTINCT FROM a.area
"""
    out["weekday_weekend_demand"] = f"""
SELECT dayname(trip_date) AS day_of_week, dayname(trip_date) IN ('Saturday', 'Sunday') AS is_weekend,
    CAST(count(*) AS BIGINT) AS days, avg(total_trips) AS avg_daily_trips,
    avg(active_taxi_count) AS avg_daily_active_taxis, avg(total_revenue) AS avg_daily_revenue,
    avg(total_driver_earnings) AS avg_daily_driver_earnings
FROM ({FLEET_DAILY_METRICS_SQL}) GROUP BY 1, 2
"""
    out["top_companies"] = f"""{clean},
c AS (SELECT taxi_company, CAST(count(DISTINCT unique_key) AS BIGINT) AS trips,
    CAST(count(DISTINCT taxi_id) AS BIGINT) AS taxis,
    CAST(sum({revenue}) AS DOUBLE) / 10000 AS total_revenue,
    CAST(sum({fixed('fare')} + {fixed('tips')}) AS DOUBLE) / 10000 AS total_driver_earnings
  FROM clean_trips WHERE taxi_company IS NOT NULL AND taxi_company <> '' GROUP BY 1)
SELECT *, {div('total_revenue', 'trips')} AS revenue_per_trip,
    CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM c
"""
    out["popular_community_areas"] = f"""{clean},
p AS (SELECT pickup_community_area AS community_area, count(DISTINCT unique_key) AS pickups
  FROM clean_trips WHERE pickup_community_area IS NOT NULL GROUP BY 1),
d AS (SELECT dropoff_community_area AS community_area, count(DISTINCT unique_key) AS dropoffs
  FROM clean_trips WHERE dropoff_community_area IS NOT NULL GROUP BY 1),
a AS (SELECT COALESCE(p.community_area, d.community_area) AS community_area,
    CAST(COALESCE(pickups, 0) AS BIGINT) AS pickups, CAST(COALESCE(dropoffs, 0) AS BIGINT) AS dropoffs
  FROM p FULL JOIN d ON p.community_area = d.community_area)
SELECT *, CAST(dense_rank() OVER (ORDER BY pickups DESC) AS INTEGER) AS pickup_rank,
    CAST(dense_rank() OVER (ORDER BY dropoffs DESC) AS INTEGER) AS dropoff_rank
FROM a
"""
    out["payment_type_mix"] = f"""{clean},
m AS (SELECT payment_type, CAST(count(DISTINCT unique_key) AS BIGINT) AS trips,
    {fixed_sum('fare')} AS total_fare, {fixed_sum('tips')} AS total_tips
  FROM clean_trips GROUP BY 1)
SELECT payment_type, trips,
    {div('trips', '(SELECT count(DISTINCT unique_key) FROM clean_trips)')} AS share_of_trips,
    total_fare, total_tips, {div('total_tips', 'total_fare')} AS tips_pct_of_fare,
    {div('total_tips', 'trips')} AS avg_tips_per_trip
FROM m
"""
    both = f"WITH scores AS ({OVERWORKER_SCORES_SQL}), earners AS ({EARNER_LEADERBOARD_SQL})"
    out["overwork_revenue_overlap"] = f"""{both}
SELECT s.taxi_id, s.overworker_rank, s.overworker_score, e.rank_by_total_revenue, e.total_revenue,
    COALESCE(e.rank_by_total_revenue <= 10, false) AS in_top_revenue
FROM scores s LEFT JOIN earners e ON s.taxi_id = e.taxi_id
WHERE s.overworker_rank <= 100
"""
    efficient = f"""
WITH earners AS ({EARNER_LEADERBOARD_SQL}),
g AS (SELECT taxi_id, total_driver_earnings, total_trips, driver_earnings_per_trip,
    rank_by_total_driver_earnings FROM earners WHERE rank_by_total_driver_earnings <= 100),
m AS (SELECT median(driver_earnings_per_trip) AS med_dept, median(total_trips) AS med_trips FROM g)
SELECT g.*, CAST(dense_rank() OVER (ORDER BY driver_earnings_per_trip DESC NULLS LAST) AS INTEGER)
        AS efficiency_rank,
    driver_earnings_per_trip > m.med_dept AND total_trips <= m.med_trips AS is_efficient
FROM g, m
"""
    out["efficient_earners"] = efficient
    out["efficient_earner_trip_patterns"] = f"""{clean},
earners AS ({EARNER_LEADERBOARD_SQL}),
period AS (SELECT DISTINCT period_start_date, period_end_date FROM earners),
efficient AS ({efficient}),
t AS (SELECT c.*, e.is_efficient FROM clean_trips c JOIN efficient e ON c.taxi_id = e.taxi_id, period
  WHERE CAST(c.trip_start_timestamp AS DATE) BETWEEN period.period_start_date AND period.period_end_date),
cells AS (SELECT is_efficient, pickup_community_area, {hour} AS hour_of_day,
    count(DISTINCT unique_key) AS trips, sum({fixed('fare')} + {fixed('tips')}) AS earn
  FROM t GROUP BY 1, 2, 3),
seg AS (SELECT is_efficient AS s, count(DISTINCT unique_key) AS seg_trips FROM t GROUP BY 1)
SELECT is_efficient, pickup_community_area, hour_of_day, CAST(trips AS BIGINT) AS trips,
    {div('trips', 'seg_trips')} AS share_of_segment_trips,
    {div('CAST(earn AS DOUBLE) / 10000', 'trips')} AS driver_earnings_per_trip
FROM cells JOIN seg ON cells.is_efficient = seg.s
"""
    out["overwork_revenue_correlation"] = f"""{both},
j AS (SELECT s.overworker_score, s.total_working_hours, e.total_revenue
  FROM scores s JOIN earners e ON s.taxi_id = e.taxi_id)
SELECT CAST(count(*) AS BIGINT) AS taxis,
    CASE WHEN isnan(corr(overworker_score, total_revenue)) THEN NULL
         ELSE corr(overworker_score, total_revenue) END AS corr_score_revenue,
    CASE WHEN isnan(corr(total_working_hours, total_revenue)) THEN NULL
         ELSE corr(total_working_hours, total_revenue) END AS corr_hours_revenue
FROM j
"""
    out["overworker_session_details"] = f"""
WITH sessions AS ({WORK_SESSIONS_SQL}), scores AS ({OVERWORKER_SCORES_SQL})
SELECT s.*, o.overworker_rank
FROM sessions s JOIN scores o ON s.taxi_id = o.taxi_id
WHERE o.overworker_rank <= 100 AND CAST(s.session_start_timestamp AS DATE) >= o.period_start_date
"""
    out["company_long_shifts"] = f"""
WITH sessions AS ({WORK_SESSIONS_SQL}), daily AS ({TAXI_DAILY_METRICS_SQL}),
t AS (SELECT s.taxi_id, s.is_long_shift, d.taxi_company FROM sessions s JOIN daily d
  ON s.taxi_id = d.taxi_id AND CAST(s.session_start_timestamp AS DATE) = d.trip_date)
SELECT taxi_company, CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT taxi_id) AS BIGINT) AS taxis,
    CAST(sum(is_long_shift) AS BIGINT) AS long_shift_count,
    {div('sum(is_long_shift)', 'count(*)')} AS long_shift_pct
FROM t WHERE taxi_company IS NOT NULL AND taxi_company <> '' GROUP BY 1
"""
    return out


_SQL = _insight_sql()
HOURLY_DEMAND_CURVE_SQL = _SQL["hourly_demand_curve"]
HOURLY_DEMAND_BY_AREA_SQL = _SQL["hourly_demand_by_area"]
WEEKDAY_WEEKEND_DEMAND_SQL = _SQL["weekday_weekend_demand"]
TOP_COMPANIES_SQL = _SQL["top_companies"]
POPULAR_COMMUNITY_AREAS_SQL = _SQL["popular_community_areas"]
PAYMENT_TYPE_MIX_SQL = _SQL["payment_type_mix"]
OVERWORK_REVENUE_OVERLAP_SQL = _SQL["overwork_revenue_overlap"]
EFFICIENT_EARNERS_SQL = _SQL["efficient_earners"]
EFFICIENT_EARNER_TRIP_PATTERNS_SQL = _SQL["efficient_earner_trip_patterns"]
OVERWORK_REVENUE_CORRELATION_SQL = _SQL["overwork_revenue_correlation"]
OVERWORKER_SESSION_DETAILS_SQL = _SQL["overworker_session_details"]
COMPANY_LONG_SHIFTS_SQL = _SQL["company_long_shifts"]


def hourly_supply_gap(clean: DataFrame) -> DataFrame:
    """Trips per active taxi by weekday and hour, against the all-hours mean.

    Per date and hour with trips: distinct trips over distinct active taxis.
    Those ratios are averaged per weekday and hour; pressure is that average
    over the mean of all date-hours, so above 1 means drivers are short.
    """
    start = F.col("trip_start_timestamp")
    per_hour = clean.groupBy(event_date(start).alias("_d"), _hour().alias("hour_of_day")).agg(
        F.count_distinct("unique_key").alias("_trips"), F.count_distinct("taxi_id").alias("_taxis")
    ).withColumn("_ratio", ratio("_trips", "_taxis"))
    overall = per_hour.agg(F.avg("_ratio").alias("_mean"))
    cells = per_hour.groupBy(weekday_name("_d").alias("day_of_week"), "hour_of_day").agg(
        F.count(F.lit(1)).cast("long").alias("date_hours"),
        F.avg("_trips").alias("avg_trips"),
        F.avg("_taxis").alias("avg_active_taxis"),
        F.avg("_ratio").alias("trips_per_taxi"),
    )
    return cells.crossJoin(F.broadcast(overall)).select(
        "day_of_week",
        "hour_of_day",
        "date_hours",
        "avg_trips",
        "avg_active_taxis",
        "trips_per_taxi",
        ratio("trips_per_taxi", "_mean").alias("pressure"),
    )


def session_length_by_weekday(work_sessions: DataFrame) -> DataFrame:
    """Sessions by the weekday they start: count, mean hours and flag shares."""
    agg = work_sessions.groupBy(weekday_name("session_start_timestamp").alias("day_of_week")).agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.avg("session_duration_hours").alias("avg_duration_hours"),
        F.sum("is_long_shift").cast("long").alias("long_shifts"),
        F.sum("is_short_break").cast("long").alias("short_breaks"),
    )
    return agg.withColumns(
        {
            "long_shift_pct": ratio("long_shifts", "sessions"),
            "short_break_pct": ratio("short_breaks", "sessions"),
        }
    )


def taxi_company_switches(daily: DataFrame) -> DataFrame:
    """Taxis whose day-level company changes from one active day to the next.

    A taxi has one row per active day, so the window per taxi holds at most
    one row per calendar day of the data's span.
    """
    named = daily.filter(F.col("taxi_company").isNotNull() & (F.col("taxi_company") != ""))
    w = Window.partitionBy("taxi_id").orderBy("trip_date")
    steps = named.select(
        "taxi_id",
        "trip_date",
        "taxi_company",
        F.lag("taxi_company").over(w).alias("_prev"),
    )
    agg = steps.groupBy("taxi_id").agg(
        F.count(F.lit(1)).cast("long").alias("named_days"),
        F.count_distinct("taxi_company").cast("long").alias("companies"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("taxi_company")))
        .cast("long")
        .alias("switches"),
        F.min("taxi_company").alias("first_company_by_name"),
    )
    return agg.filter(F.col("switches") > 0)


def _added_sql():
    gap = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL}),
h AS (SELECT CAST(trip_start_timestamp AS DATE) AS d, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day,
    count(DISTINCT unique_key) AS trips, count(DISTINCT taxi_id) AS taxis
  FROM clean_trips GROUP BY 1, 2),
r AS (SELECT *, {div('trips', 'taxis')} AS ratio FROM h),
m AS (SELECT avg(ratio) AS mean FROM r)
SELECT dayname(d) AS day_of_week, hour_of_day, CAST(count(*) AS BIGINT) AS date_hours,
    avg(trips) AS avg_trips, avg(taxis) AS avg_active_taxis, avg(ratio) AS trips_per_taxi,
    avg(ratio) / NULLIF(m.mean, 0) AS pressure
FROM r, m GROUP BY 1, 2, m.mean
"""
    weekday = f"""
SELECT dayname(session_start_timestamp) AS day_of_week, CAST(count(*) AS BIGINT) AS sessions,
    avg(session_duration_hours) AS avg_duration_hours,
    CAST(sum(is_long_shift) AS BIGINT) AS long_shifts, CAST(sum(is_short_break) AS BIGINT) AS short_breaks,
    {div('sum(is_long_shift)', 'count(*)')} AS long_shift_pct,
    {div('sum(is_short_break)', 'count(*)')} AS short_break_pct
FROM ({WORK_SESSIONS_SQL}) GROUP BY 1
"""
    switches = f"""
WITH d AS (SELECT taxi_id, trip_date, taxi_company,
    lag(taxi_company) OVER (PARTITION BY taxi_id ORDER BY trip_date) AS prev
  FROM ({TAXI_DAILY_METRICS_SQL}) WHERE taxi_company IS NOT NULL AND taxi_company <> '')
SELECT taxi_id, CAST(count(*) AS BIGINT) AS named_days, CAST(count(DISTINCT taxi_company) AS BIGINT) AS companies,
    CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> taxi_company) AS BIGINT) AS switches,
    min(taxi_company) AS first_company_by_name
FROM d GROUP BY taxi_id
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> taxi_company) > 0
"""
    return gap, weekday, switches


# The added reports, as plain SQL over the raw tables.
HOURLY_SUPPLY_GAP_SQL, SESSION_LENGTH_BY_WEEKDAY_SQL, TAXI_COMPANY_SWITCHES_SQL = _added_sql()
