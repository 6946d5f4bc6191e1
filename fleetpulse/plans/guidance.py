"""Whether top earners who take up the habits of efficient ones earn more per trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import event_date, ratio
from fleetpulse.operators.period import KnownPeriod
from fleetpulse.plans.cleaning import CLEAN_TRIPS_SQL
from fleetpulse.plans.daily import TAXI_DAILY_METRICS_SQL
from fleetpulse.plans.insights import efficient_earners
from fleetpulse.plans.leaderboards import (
    EARNER_PERIOD_COMPARISON_SQL,
    _earners_sql,
    earner_leaderboard,
    earner_period_comparison,
)
from fleetpulse.plans.sqltext import div
from fleetpulse.sources.workspace import checkpointed

AREA = "pickup_community_area"


def recommended_cells(places: DataFrame) -> DataFrame:
    """Areas and hours in which the models' share of trips is above the learners'."""
    models, learners = F.when(F.col("is_model"), F.col("trips")), F.when(~F.col("is_model"), F.col("trips"))
    totals = places.agg(F.sum(models).alias("all_models"), F.sum(learners).alias("all_learners"))
    cells = places.groupBy(AREA, "hour_of_day").agg(
        F.coalesce(F.sum(models), F.lit(0)).alias("models"), F.coalesce(F.sum(learners), F.lit(0)).alias("learners")
    )
    above = ratio("models", "all_models") > F.coalesce(ratio("learners", "all_learners"), F.lit(0.0))
    return cells.crossJoin(F.broadcast(totals)).filter(F.col(AREA).isNotNull() & above).select(AREA, "hour_of_day")


def guidance_uptake(trips: DataFrame, days: DataFrame, period: KnownPeriod) -> DataFrame:
    """Compare each learner's places and earnings per trip before and in `period`.

    `trips` and `days` cover the period and the one before it. The efficient ones
    among the earlier top earners are the models, the others the learners. Returns
    the learners with trips in the period.
    """
    spark = days.sparkSession
    before = spark.range(1).select(
        period.start(1).alias("period_start_date"), F.date_sub(period.start(), 1).alias("period_end_date")
    )
    earlier = earner_leaderboard(days.filter(F.col("trip_date") < period.start()), period=before)
    group = efficient_earners(earlier).select("taxi_id", F.coalesce("is_efficient", F.lit(False)).alias("is_model"))

    # Trips are counted per taxi and place first, so a busy taxi has few rows to join.
    places = trips.groupBy(
        "taxi_id",
        (event_date("trip_start_timestamp") < period.start()).alias("is_prior"),
        AREA,
        F.hour("trip_start_timestamp").alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    places = checkpointed(places.join(group, "taxi_id"))
    cells = recommended_cells(places.filter("is_prior")).withColumn("recommended", F.lit(True))

    def share(of_prior: bool):
        trips_then = F.when(F.col("is_prior") == of_prior, F.col("trips"))
        there = F.when(F.col("recommended"), trips_then)
        return ratio(F.coalesce(F.sum(there), F.lit(0)), F.sum(trips_then))

    shares = (
        places.filter(~F.col("is_model"))
        .join(cells, [AREA, "hour_of_day"], "left")
        .groupBy("taxi_id")
        .agg(share(True).alias("prior_recommended_share"), share(False).alias("current_recommended_share"))
    )
    return shares.join(earner_period_comparison(days, period=period.row(spark)), "taxi_id").select(
        "taxi_id",
        "prior_recommended_share",
        "current_recommended_share",
        (F.col("current_recommended_share") > F.col("prior_recommended_share")).alias("moved_to_guidance"),
        "prior_driver_earnings_per_trip",
        "current_driver_earnings_per_trip",
        "improved",
    )


# The same report as plain SQL over the raw tables.
_PRIOR_DAYS_SQL = f"""
SELECT * FROM ({TAXI_DAILY_METRICS_SQL})
WHERE trip_date >= (SELECT min(prior_start_date) FROM spans) AND trip_date < (SELECT min(period_start_date) FROM spans)
"""

GUIDANCE_UPTAKE_SQL = f"""
WITH spans AS ({EARNER_PERIOD_COMPARISON_SQL}),
top AS (SELECT * FROM ({_earners_sql(_PRIOR_DAYS_SQL)}) WHERE rank_by_total_driver_earnings <= 100),
roles AS (
    SELECT taxi_id, (driver_earnings_per_trip > (SELECT median(driver_earnings_per_trip) FROM top)
                     AND total_trips <= (SELECT median(total_trips) FROM top)) IS TRUE AS is_model
    FROM top
),
trips AS (
    SELECT taxi_id, is_model, pickup_community_area AS area, hour(trip_start_timestamp) AS hour_of_day,
           CAST(trip_start_timestamp AS DATE) < (SELECT min(period_start_date) FROM spans) AS is_prior
    FROM ({CLEAN_TRIPS_SQL}) JOIN roles USING (taxi_id)
    WHERE CAST(trip_start_timestamp AS DATE) >= (SELECT min(prior_start_date) FROM spans)
),
cells AS (
    SELECT area, hour_of_day
    FROM trips WHERE is_prior GROUP BY area, hour_of_day
    HAVING area IS NOT NULL
       AND count(*) FILTER (WHERE is_model) / (SELECT count(*) FROM trips WHERE is_prior AND is_model)
         > count(*) FILTER (WHERE NOT is_model) / (SELECT count(*) FROM trips WHERE is_prior AND NOT is_model)
),
shares AS (
    SELECT taxi_id,
           {div('count(c.area) FILTER (WHERE is_prior)', 'count(*) FILTER (WHERE is_prior)')} AS prior_share,
           {div('count(c.area) FILTER (WHERE NOT is_prior)', 'count(*) FILTER (WHERE NOT is_prior)')} AS current_share
    FROM trips t LEFT JOIN cells c ON t.area = c.area AND t.hour_of_day = c.hour_of_day
    WHERE NOT is_model GROUP BY taxi_id
)
SELECT taxi_id, prior_share AS prior_recommended_share, current_share AS current_recommended_share,
       current_share > prior_share AS moved_to_guidance,
       prior_driver_earnings_per_trip, current_driver_earnings_per_trip, improved
FROM shares JOIN spans USING (taxi_id)
"""
