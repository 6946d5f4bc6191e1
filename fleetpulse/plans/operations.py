"""Reports for steering the fleet: which companies overwork their taxis, where
waiting pays, how holidays shift demand between areas, what rest limits would
cost, which routes efficient earners drive, and which taxi ids are shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import (
    elapsed_minutes,
    event_date,
    fixed_to_double,
    pct_change,
    ratio,
    to_fixed,
)
from fleetpulse.operators.marked_keys import mark_repeated, split_by_marks
from fleetpulse.operators.period import within_period
from fleetpulse.operators.ranking import dense_rank_desc
from fleetpulse.operators.sessionize import sessionize
from fleetpulse.plans.daily import tag_holidays
from fleetpulse.plans.leaderboards import session_period, sessions_in_period

TRIP = ["unique_key", "taxi_id", "trip_start_timestamp", "trip_end_timestamp"]
PICKUP, DROPOFF = "pickup_community_area", "dropoff_community_area"


def _earnings() -> Column:
    return to_fixed("fare") + to_fixed("tips")


def _minutes(hours: str) -> Column:
    """Whole minutes of a length that was stored as minutes / 60."""
    return F.round(F.col(hours) * 60).cast("long")


def waiting_minutes(longest_hours: float) -> Column:
    """The wait before a trip; a longer break than `longest_hours` is rest."""
    waits = (F.col("break_hours") > 0) & (F.col("break_hours") <= longest_hours)
    return F.when(waits, _minutes("break_hours")).otherwise(0)


def company_overwork_ranking(clean: DataFrame, sessions: DataFrame, scores: DataFrame) -> DataFrame:
    """Companies by the share of their taxis that are eligible overworkers.

    A taxi counts for the company named on most of its trips of the period
    (equal counts: the first name); taxis without a company are left out.
    """
    trips = within_period(clean, "trip_start_timestamp", session_period(sessions))
    named = trips.filter(F.col("taxi_company") != "").groupBy("taxi_id", "taxi_company").count()
    companies = named.groupBy("taxi_id").agg(
        F.min(F.struct(-F.col("count"), "taxi_company"))["taxi_company"].alias("taxi_company")
    )
    active = sessions_in_period(sessions).select("taxi_id").distinct()
    overworkers = scores.select("taxi_id", F.lit(1).alias("_overworks"))
    ranking = (
        active.join(companies, "taxi_id")
        .join(overworkers, "taxi_id", "left")
        .groupBy("taxi_company")
        .agg(F.count(F.lit(1)).alias("taxis"), F.count("_overworks").alias("overworking_taxis"))
        .withColumn("overworking_share", ratio("overworking_taxis", "taxis"))
    )
    ranked = dense_rank_desc(ranking, "overworking_share", "company_rank")
    total = ranked.agg(F.sum("overworking_taxis").alias("_all"))
    return ranked.crossJoin(F.broadcast(total)).select(
        "taxi_company",
        "taxis",
        "overworking_taxis",
        "overworking_share",
        ratio("overworking_taxis", "_all").alias("share_of_all_overworkers"),
        "company_rank",
    )


def area_earnings_per_hour(clean: DataFrame, longest_wait_hours: float = 4.0) -> DataFrame:
    """Driver earnings per working hour by pickup area and hour of day.

    Working time is driving time plus the wait before each trip; a longer
    break than `longest_wait_hours` is rest, not waiting.
    """
    trips = sessionize(
        clean.select(*TRIP, PICKUP, "trip_seconds", "fare", "tips"),
        ties=(F.col(PICKUP).asc_nulls_last(),),
    )
    cells = trips.groupBy(PICKUP, F.hour("trip_start_timestamp").alias("hour_of_day")).agg(
        F.count_distinct("unique_key").alias("trips"),
        fixed_to_double(F.sum(_earnings())).alias("driver_earnings"),
        (F.sum("trip_seconds") / 3600).alias("driving_hours"),
        (F.sum(waiting_minutes(longest_wait_hours)) / 60).alias("waiting_hours"),
    )
    return cells.withColumn(
        "driver_earnings_per_working_hour",
        ratio("driver_earnings", F.col("driving_hours") + F.col("waiting_hours")),
    )


def holiday_area_impact(clean: DataFrame, calendar: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Trips, fares and miles per pickup area on each holiday, against the mean
    of the ordinary days in the `lookback_days` before it."""
    areas = (
        clean.groupBy(event_date("trip_start_timestamp").alias("trip_date"), PICKUP)
        .agg(
            F.count_distinct("unique_key").alias("trips"),
            fixed_to_double(F.sum(to_fixed("fare"))).alias("_fare"),
            fixed_to_double(F.sum(to_fixed("trip_miles"))).alias("_miles"),
        )
        .select(
            "trip_date",
            PICKUP,
            "trips",
            ratio("_fare", "trips").alias("fare_per_trip"),
            ratio("_miles", "trips").alias("miles_per_trip"),
        )
    )
    dates = tag_holidays(areas.select("trip_date").distinct(), calendar)
    holidays = dates.filter(F.col("_holiday_name").isNotNull()).select(
        F.col("trip_date").alias("_holiday"), F.col("_holiday_name").alias("holiday_name")
    )
    ordinary = dates.filter(F.col("_holiday_name").isNull()).select("trip_date")
    lookback = F.sequence(F.date_sub("_holiday", lookback_days), F.date_sub("_holiday", 1))
    baseline = holidays.select("*", F.explode(lookback).alias("trip_date")).join(ordinary, "trip_date")
    baseline_days = baseline.groupBy("_holiday").agg(F.count(F.lit(1)).alias("_days"))

    observed = holidays.withColumn("trip_date", F.col("_holiday")).withColumn("_observed", F.lit(True))
    wanted = observed.unionByName(baseline.withColumn("_observed", F.lit(False)))
    on_day, before = F.col("_observed"), ~F.col("_observed")
    cells = (
        areas.join(wanted, "trip_date")
        .groupBy("_holiday", "holiday_name", PICKUP)
        .agg(
            F.coalesce(F.max(F.when(on_day, F.col("trips"))), F.lit(0)).alias("trips"),
            F.max(F.when(on_day, F.col("fare_per_trip"))).alias("fare_per_trip"),
            F.max(F.when(on_day, F.col("miles_per_trip"))).alias("miles_per_trip"),
            F.coalesce(F.sum(F.when(before, F.col("trips"))), F.lit(0)).alias("_trips_before"),
            F.avg(F.when(before, F.col("fare_per_trip"))).alias("baseline_fare_per_trip"),
            F.avg(F.when(before, F.col("miles_per_trip"))).alias("baseline_miles_per_trip"),
        )
        .join(baseline_days, "_holiday", "left")
        .withColumn("baseline_trips", ratio("_trips_before", "_days"))
    )
    measures = ["trips", "fare_per_trip", "miles_per_trip"]
    return cells.select(
        F.col("_holiday").alias("trip_date"),
        "holiday_name",
        PICKUP,
        *measures,
        *[f"baseline_{m}" for m in measures],
        *[pct_change(m, f"baseline_{m}").alias(f"pct_change_{m}") for m in measures],
    )


def rest_rule_revenue_cost(
    clean: DataFrame,
    sessions: DataFrame,
    scores: DataFrame,
    shift_limit_hours: int = 12,
    rest_hours: int = 8,
) -> DataFrame:
    """What each overworker earns beyond the shift limit or before enough rest.

    A trip is over the limit when it starts later than `shift_limit_hours` into
    its session, and short of rest when it starts less than `rest_hours` after
    the taxi's last session ended. A trip in both states is at stake once.
    """
    revenue = _earnings() + to_fixed("tolls") + to_fixed("extras")
    trips = sessionize(clean.select(*TRIP, revenue.alias("_revenue")), ties=(F.col("_revenue").asc(),))
    counted = sessions_in_period(sessions).select(
        "taxi_id", "session_id", "session_start_timestamp", _minutes("break_before_session_hours").alias("_rest")
    )
    into_session = elapsed_minutes("session_start_timestamp", "trip_start_timestamp")
    states = trips.join(counted, ["taxi_id", "session_id"]).select(
        "taxi_id",
        "_revenue",
        (into_session > shift_limit_hours * 60).alias("_over"),
        F.coalesce(into_session + F.col("_rest") < rest_hours * 60, F.lit(False)).alias("_short"),
    )

    def earned(state: Column) -> Column:
        return F.sum(F.when(state, F.col("_revenue")).otherwise(0))

    over, short = F.col("_over"), F.col("_short")
    taxis = states.groupBy("taxi_id").agg(
        F.sum("_revenue").alias("_total"),
        earned(over).alias("_over_shift"),
        earned(short).alias("_short_rest"),
        earned(over | short).alias("_at_stake"),
    )
    fleet = taxis.agg(F.sum("_total").alias("_fleet"))
    return (
        scores.select("taxi_id", "overworker_rank")
        .join(taxis, "taxi_id")
        .crossJoin(F.broadcast(fleet))
        .select(
            "taxi_id",
            "overworker_rank",
            fixed_to_double("_total").alias("total_revenue"),
            fixed_to_double("_over_shift").alias("over_shift_revenue"),
            fixed_to_double("_short_rest").alias("short_rest_revenue"),
            fixed_to_double("_at_stake").alias("revenue_at_stake"),
            ratio("_at_stake", "_total").alias("share_of_own_revenue"),
            ratio("_at_stake", "_fleet").alias("share_of_fleet_revenue"),
        )
    )


def efficient_earner_routes(clean: DataFrame, efficient: DataFrame, period: DataFrame) -> DataFrame:
    """Routes between areas of efficient top earners and of the other top earners."""
    started = event_date("trip_start_timestamp")
    trips = (
        clean.join(efficient.select("taxi_id", "is_efficient"), "taxi_id")
        .crossJoin(F.broadcast(period))
        .filter(started.between(F.col("period_start_date"), F.col("period_end_date")))
    )
    routes = trips.groupBy("is_efficient", PICKUP, DROPOFF).agg(
        F.count_distinct("unique_key").alias("trips"),
        fixed_to_double(F.sum(_earnings())).alias("_earnings"),
        fixed_to_double(F.sum(to_fixed("trip_miles"))).alias("_miles"),
    )
    dropoffs = trips.groupBy(F.col("is_efficient").alias("_segment"), F.col(DROPOFF).alias("_area")).agg(
        F.count_distinct("unique_key").alias("_dropoffs")
    )
    segments = trips.groupBy("is_efficient").agg(F.count_distinct("unique_key").alias("_all"))
    same_dropoff = (F.col("is_efficient") == F.col("_segment")) & F.col(DROPOFF).eqNullSafe(F.col("_area"))
    return (
        routes.join(dropoffs, same_dropoff)
        .join(segments, "is_efficient")
        .select(
            "is_efficient",
            PICKUP,
            DROPOFF,
            "trips",
            ratio("trips", "_all").alias("share_of_segment_trips"),
            ratio("_dropoffs", "_all").alias("dropoff_share_of_segment"),
            ratio("_earnings", "trips").alias("driver_earnings_per_trip"),
            ratio("_miles", "trips").alias("miles_per_trip"),
        )
    )


def _with_overlaps(trips: DataFrame) -> DataFrame:
    """Each trip with `_overlaps`: whether another trip of its taxi runs while it does.

    In order of start, a trip overlaps an earlier one if any of those ends after
    it starts, and a later one if the next starts before it ends. Both are found
    inside each taxi-day first; one row per taxi-day links the days.
    """
    # Trips that start together overlap each other, whichever comes first.
    day = Window.partitionBy("taxi_id", "_day").orderBy("_start")
    rows = trips.withColumn("_day", F.to_date("_start")).withColumns(
        {
            "_latest_end": F.max("_end").over(day.rowsBetween(Window.unboundedPreceding, -1)),
            "_next_start": F.lead("_start").over(day),
        }
    )
    history = Window.partitionBy("taxi_id").orderBy("_day")
    days = (
        rows.groupBy("taxi_id", "_day")
        .agg(F.max("_end").alias("_day_end"), F.min("_start").alias("_day_start"))
        .select(
            "taxi_id",
            "_day",
            F.max("_day_end").over(history.rowsBetween(Window.unboundedPreceding, -1)).alias("_end_before"),
            F.lead("_day_start").over(history).alias("_start_after"),
        )
    )
    running_before = F.greatest("_latest_end", "_end_before") > F.col("_start")
    running_after = F.coalesce("_next_start", "_start_after") < F.col("_end")
    overlaps = F.coalesce(running_before | running_after, F.lit(False))
    return rows.join(days, ["taxi_id", "_day"]).select("taxi_id", "_start", "_end", overlaps.alias("_overlaps"))


def _most_at_once(trips: DataFrame) -> DataFrame:
    """Per taxi: the most trips under way at one moment.

    Starts count up and ends count down, ends first where times are equal; the
    count runs inside each taxi-day on top of the balance of the days before.
    """
    changes = trips.select(
        "taxi_id",
        F.inline(
            F.array(
                F.struct(F.col("_start").alias("_at"), F.lit(1).alias("_change")),
                F.struct(F.col("_end").alias("_at"), F.lit(-1).alias("_change")),
            )
        ),
    ).withColumn("_day", F.to_date("_at"))
    so_far = Window.partitionBy("taxi_id", "_day").orderBy("_at", "_change")
    running = F.sum("_change").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = (
        changes.withColumn("_running", running)
        .groupBy("taxi_id", "_day")
        .agg(F.max("_running").alias("_peak"), F.sum("_change").alias("_balance"))
    )
    earlier = Window.partitionBy("taxi_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("_balance").over(earlier), F.lit(0))
    return (
        days.withColumn("_peak", F.col("_peak") + carried)
        .groupBy("taxi_id")
        .agg(F.max("_peak").alias("max_concurrent_trips"))
    )


def _driven(clean: DataFrame) -> DataFrame:
    """Each trip's taxi, from the earliest start of the trip's versions to the latest end.

    Only rows whose key may occur again are shuffled to bring versions together.
    """
    start, end = F.col("trip_start_timestamp"), F.col("trip_end_timestamp")
    once, again = split_by_marks(clean, "unique_key", mark_repeated(clean, "unique_key"))
    versions = again.groupBy("taxi_id", "unique_key").agg(F.min(start).alias("_start"), F.max(end).alias("_end"))
    trips = once.select("taxi_id", start.alias("_start"), end.alias("_end")).unionByName(versions.drop("unique_key"))
    return trips.filter(F.col("_end") > F.col("_start"))


def overlapping_taxis(clean: DataFrame) -> DataFrame:
    """Ids of taxis whose trips overlap in time, so cannot be one driver's."""
    return _with_overlaps(_driven(clean)).filter("_overlaps").select("taxi_id").distinct()


def shared_taxi_ids(clean: DataFrame, earners: DataFrame, scores: DataFrame) -> DataFrame:
    """Taxi ids with trips that overlap in time, and their places in the rankings.

    Versions of one trip key are one trip, from the earliest start to the
    latest end; trips that do not end after their start are left out.
    """
    trips = _with_overlaps(_driven(clean))
    counts = trips.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if("_overlaps").alias("overlapping_trips")
    )
    return (
        counts.filter(F.col("overlapping_trips") > 0)
        # A trip that overlaps no other one is never under way beside another.
        .join(_most_at_once(trips.filter("_overlaps")), "taxi_id")
        .join(earners.select("taxi_id", "rank_by_total_tips"), "taxi_id", "left")
        .join(scores.select("taxi_id", "overworker_rank"), "taxi_id", "left")
        .select(
            "taxi_id",
            "trips",
            "overlapping_trips",
            ratio("overlapping_trips", "trips").alias("overlapping_share"),
            "max_concurrent_trips",
            "rank_by_total_tips",
            "overworker_rank",
        )
    )
