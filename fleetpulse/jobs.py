"""Runnable jobs: each takes a SparkSession and the folder holding the
tables (`taxi_trips.parquet`, `trip_updates.parquet`,
`holiday_calendar.parquet`) and returns its result as a DataFrame.

Jobs that store relations keep them below the session's shared folder
(`spark.checkpoint.dir`): the builds in one warehouse per input folder, so
that a later layer finds the stored output of an earlier one; incremental
and streaming jobs in a fresh run folder, starting from a known base.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.marked_keys import mark_repeated
from fleetpulse.operators.period import KnownPeriod, known_period
from fleetpulse.plans import (
    approx,
    builds,
    chains,
    change_points,
    cleaning,
    companies,
    daily,
    effects,
    fares,
    forecast,
    guidance,
    history,
    holidays,
    insights,
    leaderboards,
    operations,
    positioning,
    quality,
    quarantine,
    retention,
    sessions,
    shifts,
)
from fleetpulse.sources.readers import load_holiday_calendar, read_trip_updates, read_trips
from fleetpulse.sources.store import COMPRESSION, TableStore
from fleetpulse.sources.workspace import checkpointed, shared_root
from fleetpulse.streaming import apps as stream_apps
from fleetpulse.streaming import facts as stream_facts
from fleetpulse.streaming import sources as stream_sources

# What the taxi-day facts, the sessions and the checks read of a clean trip.
FACT_COLUMNS = [
    "unique_key",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    "trip_seconds",
    "trip_miles",
    "fare",
    "tips",
    "tolls",
    "extras",
    "taxi_company",
]


class TripTables:
    """The input tables of one folder and the relations built from them.

    Each relation is built once per instance, so a job that needs several
    shares one plan (and Spark reuses its exchanges).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, materialize: tuple[str, ...] = ()):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.materialize = set(materialize)

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        # A job that reads one relation for several outputs stores it once (in
        # the shared folder) instead of recomputing it for each. The columnar
        # files let every later read take only its own columns and rows.
        if name not in self.materialize:
            return df
        path = f"{shared_root(self.spark)}/fleetpulse-runs/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    @cached_property
    def raw(self) -> DataFrame:
        return read_trips(self.spark, self.path("taxi_trips"))

    @cached_property
    def updates(self) -> DataFrame:
        return read_trip_updates(self.spark, self.path("trip_updates"))

    @cached_property
    def calendar(self) -> DataFrame:
        return load_holiday_calendar(self.spark, self.path("holiday_calendar"))

    @cached_property
    def clean(self) -> DataFrame:
        clean = cleaning.clean_trips(self.raw)
        if "clean" in self.materialize:
            return self._shared("clean", clean.select(*FACT_COLUMNS, "pickup_community_area"))
        return clean

    def _days(self, raw: DataFrame) -> DataFrame:
        return daily.taxi_daily_metrics(cleaning.trips_by_day(raw, FACT_COLUMNS), self.calendar)

    @cached_property
    def daily(self) -> DataFrame:
        if "clean" in self.materialize:
            repeated = mark_repeated(self.clean, "unique_key")
            return self._shared("daily", daily.taxi_daily_metrics(self.clean, self.calendar, repeated))
        return self._shared("daily", self._days(self.raw))

    @cached_property
    def sessions(self) -> DataFrame:
        stored = "clean" in self.materialize
        trips = self.clean if stored else cleaning.trips_by_day(self.raw, sessions.SPAN_COLUMNS)
        return self._shared("sessions", sessions.work_sessions(trips))

    @cached_property
    def period(self) -> KnownPeriod:
        """The latest three months with trips."""
        trips = self.clean if "clean" in self.materialize else cleaning.valid_trips(self.raw)
        return known_period(trips, "trip_start_timestamp")

    def recent_trips(self, periods_back: int = 0) -> DataFrame:
        """Clean trips of the latest period, and of that many periods before it."""
        return self.clean.filter(self._recent(periods_back))

    def _recent(self, periods_back: int) -> Column:
        return F.col("trip_start_timestamp") >= self.period.start(periods_back).cast("timestamp_ntz")

    def recent_days(self, periods_back: int = 0) -> DataFrame:
        """Taxi-days of the same span, computed from its trips alone."""
        if "daily" in self.materialize:
            return self.daily
        if "clean" in self.materialize:
            return daily.taxi_daily_metrics(self.recent_trips(periods_back), self.calendar)
        return self._days(self.raw.filter(self._recent(periods_back)))

    @cached_property
    def earners(self) -> DataFrame:
        return leaderboards.earner_leaderboard(self.recent_days(), period=self.period.row(self.spark))

    @cached_property
    def fleet(self) -> DataFrame:
        return self._shared("fleet", holidays.fleet_daily_metrics(self.daily))

    @cached_property
    def overworkers(self) -> DataFrame:
        return leaderboards.overworker_scores(self.sessions)

    @cached_property
    def impact(self) -> DataFrame:
        return holidays.holiday_timeline(self.impact_rows)

    @cached_property
    def impact_rows(self) -> DataFrame:
        # The same rows unsorted, for jobs that aggregate or join them.
        return holidays.holiday_impact_rows(self.fleet)

    def relations(self) -> dict[str, DataFrame]:
        return {
            "clean_trips": self.clean,
            "taxi_daily_metrics": self.daily,
            "work_sessions": self.sessions,
            "earner_leaderboard": self.earners,
            "overworker_scores": self.overworkers,
            "holiday_impact": self.impact,
        }


def load_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holiday calendar exactly as stored; fails on a repeated date."""
    return TripTables(spark, tables_dir).calendar


def _store_and_check(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Replace a stored relation, check it, and return it as stored."""
    wh = project_warehouse(spark, tables_dir)
    stored = wh.store_relation(name, df)
    wh.record_checks(name, stored)
    return stored


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean trips as the staging view, without a copy, and check them."""
    wh = project_warehouse(spark, tables_dir)
    clean = _publish_staging(spark, wh, TripTables(spark, tables_dir))
    wh.record_checks("clean_trips", clean)
    return clean


def taxi_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_and_check(spark, tables_dir, "taxi_daily_metrics", TripTables(spark, tables_dir).daily)


def work_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_and_check(spark, tables_dir, "work_sessions", TripTables(spark, tables_dir).sessions)


def earner_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_and_check(spark, tables_dir, "earner_leaderboard", TripTables(spark, tables_dir).earners)


def overworker_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store_and_check(spark, tables_dir, "overworker_scores", TripTables(spark, tables_dir).overworkers)


def holiday_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    impact = TripTables(spark, tables_dir, materialize=("fleet",)).impact_rows
    return holidays.holiday_timeline(_store_and_check(spark, tables_dir, "holiday_impact", impact))


def fleet_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripTables(spark, tables_dir).fleet


def holiday_impact_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("fleet",))
    return holidays.holiday_impact_by_name(t.impact_rows)


def top_tip_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboards.top_tip_earners(TripTables(spark, tables_dir).earners)


def top_overworkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboards.top_overworkers(TripTables(spark, tables_dir).overworkers)


def earner_period_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return leaderboards.earner_period_comparison(t.recent_days(1), period=t.period.row(spark))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("clean", "daily", "sessions", "fleet"))
    return quality.quality_report(t.relations())


def trip_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.trip_gaps(TripTables(spark, tables_dir).clean)


def trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.trip_sessions(TripTables(spark, tables_dir).clean)


def trip_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.trip_revenue(TripTables(spark, tables_dir).clean)


def raw_trip_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.raw_trip_checks(TripTables(spark, tables_dir).raw)


def rejected_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.rejected_trip_summary(TripTables(spark, tables_dir).raw)


def conflicting_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.conflicting_trip_keys(TripTables(spark, tables_dir).clean)


def hourly_demand_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.hourly_demand_curve(TripTables(spark, tables_dir).clean)


def hourly_demand_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.hourly_demand_by_area(TripTables(spark, tables_dir).clean)


def weekday_weekend_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.weekday_weekend_demand(TripTables(spark, tables_dir).fleet)


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.top_companies(TripTables(spark, tables_dir).clean)


def popular_community_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.popular_community_areas(TripTables(spark, tables_dir).clean)


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.payment_type_mix(TripTables(spark, tables_dir).clean)


def overwork_revenue_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("clean",))
    return insights.overwork_revenue_overlap(t.overworkers, t.earners)


def efficient_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.efficient_earners(TripTables(spark, tables_dir).earners)


def efficient_earner_trip_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return insights.efficient_earner_trip_patterns(
        t.recent_trips(), insights.efficient_earners(t.earners), t.period.row(spark)
    )


def overwork_revenue_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("clean",))
    return insights.overwork_revenue_correlation(t.overworkers, t.earners)


def overworker_session_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("sessions",))
    return insights.overworker_session_details(t.sessions, t.overworkers)


def company_long_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("clean",))
    return insights.company_long_shifts(t.sessions, t.daily)


def approx_daily_active_taxis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_taxis(cleaning.valid_trips(TripTables(spark, tables_dir).raw))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_session_duration_quantiles(TripTables(spark, tables_dir).sessions)


# ---------------------------------------------------------------------------
# Jobs that store relations.

_STAGING_SOURCE = "fleetpulse.staging.source"


def _absolute(folder: str) -> str:
    """One name for a folder; a URI is one already."""
    return folder if "://" in folder else os.path.abspath(folder)


def project_warehouse(spark: SparkSession, tables_dir: str) -> builds.Warehouse:
    """The warehouse of one input folder, below the shared folder.

    Layered builds of the same inputs share it, so a later layer finds the
    stored output of an earlier one.
    """
    key = hashlib.sha1(_absolute(tables_dir).encode()).hexdigest()[:12]
    return builds.Warehouse(spark, TableStore(spark, f"{shared_root(spark)}/fleetpulse/{key}"))


def run_warehouse(spark: SparkSession, name: str) -> builds.Warehouse:
    """A fresh warehouse for one run of a job that starts from a known base."""
    folder = f"{shared_root(spark)}/fleetpulse-runs/{name}-{uuid.uuid4().hex[:12]}"
    return builds.Warehouse(spark, TableStore(spark, folder))


def _publish_staging(spark: SparkSession, wh: builds.Warehouse, t: TripTables) -> DataFrame:
    clean = wh.publish_staging(t.raw)
    spark.conf.set(_STAGING_SOURCE, _absolute(t.tables_dir))
    return clean


def _staging_for(spark: SparkSession, wh: builds.Warehouse, t: TripTables) -> DataFrame:
    """The published staging view, published first if it shows other inputs."""
    if spark.conf.get(_STAGING_SOURCE, None) == _absolute(t.tables_dir) and (
        spark.catalog.tableExists(wh.staging_view)
    ):
        return wh.staging()
    return _publish_staging(spark, wh, t)


def load_holiday_calendar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the calendar (refusing a repeated date) and store it as the seed table."""
    t = TripTables(spark, tables_dir)
    return project_warehouse(spark, tables_dir).store_calendar(t.calendar)


def build_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    wh = project_warehouse(spark, tables_dir)
    out = builds.build_all_models(wh, t.raw, t.calendar)
    spark.conf.set(_STAGING_SOURCE, _absolute(t.tables_dir))
    return out


def gated_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    out = builds.gated_build(project_warehouse(spark, tables_dir), t.raw, t.calendar)
    spark.conf.set(_STAGING_SOURCE, _absolute(t.tables_dir))
    return out


def quarantined_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full build with rows that fail a check set aside."""
    t = TripTables(spark, tables_dir)
    # Kept apart from the other builds' tables and view, which hold all rows.
    root = project_warehouse(spark, tables_dir).store.root
    wh = builds.Warehouse(spark, TableStore(spark, f"{root}-checked"), staging_view="checked_trips")
    return quarantine.quarantined_build(wh, t.raw, t.calendar)


def build_staging_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    wh = project_warehouse(spark, tables_dir)
    out = builds.build_staging_layer(wh, t.raw)
    spark.conf.set(_STAGING_SOURCE, _absolute(t.tables_dir))
    return out


def build_intermediate_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    wh = project_warehouse(spark, tables_dir)
    _staging_for(spark, wh, t)
    if not wh.store.exists(builds.SEED, builds.CALENDAR):
        wh.store_calendar(t.calendar)
    return builds.build_intermediate_layer(wh)


def build_mart_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = project_warehouse(spark, tables_dir)
    if not all(
        wh.store.exists(builds.INTERMEDIATE, n) for n in ["taxi_daily_metrics", "work_sessions"]
    ):
        build_intermediate_layer(spark, tables_dir)
    return builds.build_mart_layer(wh)


def merge_trip_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store clean trips, then upsert the later delivery into them by key."""
    t = TripTables(spark, tables_dir)
    wh = run_warehouse(spark, "merge_trip_updates")
    wh.store_parts("clean_trips", t.clean)
    return builds.merge_delivery(wh, cleaning.clean_trips(t.updates)).commit()


def incremental_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store taxi-days, merge the delivery, then refresh only touched taxi-days."""
    t = TripTables(spark, tables_dir)
    wh = run_warehouse(spark, "incremental_daily_metrics")
    trips, calendar = wh.store_parts("clean_trips", t.clean), wh.store_calendar(t.calendar)
    repeated = mark_repeated(trips, "unique_key")
    wh.store_parts("taxi_daily_metrics", daily.taxi_daily_metrics(trips, calendar, repeated))
    merged = builds.merge_delivery(wh, cleaning.clean_trips(t.updates))
    days = merged.refresh_days()
    merged.commit()
    return days


def incremental_work_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store sessions, merge the delivery, then rebuild touched taxis' sessions."""
    t = TripTables(spark, tables_dir)
    wh = run_warehouse(spark, "incremental_work_sessions")
    wh.store_parts("work_sessions", sessions.work_sessions(wh.store_parts("clean_trips", t.clean)))
    merged = builds.merge_delivery(wh, cleaning.clean_trips(t.updates))
    refreshed = merged.refresh_sessions()
    merged.commit()
    return refreshed


def apply_trip_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply trip_updates to the relations kept for deliveries, stored first if absent."""
    t = TripTables(spark, tables_dir)
    # Kept apart from the builds' warehouse, whose tables show the trips before delivery.
    root = project_warehouse(spark, tables_dir).store.root
    wh = builds.Warehouse(spark, TableStore(spark, f"{root}-delivered"))
    if not wh.store.exists(builds.STAGING, "clean_trips"):
        builds.store_first_build(wh, t.raw, t.calendar)
    return builds.apply_trip_delivery(wh, t.updates)


def refresh_dashboard_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dashboard's five tables, all from one state of the trips."""
    t = TripTables(spark, tables_dir, materialize=("daily", "sessions", "fleet"))
    results = {
        "top_tip_earners": leaderboards.top_tip_earners(t.earners),
        "top_overworkers": leaderboards.top_overworkers(t.overworkers),
        "holiday_impact": t.impact,
        "efficient_earners": insights.efficient_earners(t.earners),
        "overwork_revenue_overlap": insights.overwork_revenue_overlap(t.overworkers, t.earners),
    }
    return builds.store_dashboard(project_warehouse(spark, tables_dir), results)


# ---------------------------------------------------------------------------
# Streaming jobs: each reads a table of the folder as a file stream and runs
# until everything that has arrived is processed.


def _trip_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return stream_sources.table_stream(spark, f"{tables_dir.rstrip('/')}/{table}.parquet")


def stream_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and de-duplicate taxi_trips as a stream into a stored file table."""
    wh = run_warehouse(spark, "stream_clean_trips")
    return stream_apps.clean_trips_app(spark, _trip_stream(spark, tables_dir, "taxi_trips"), wh)


def stream_taxi_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the taxi-day table current from the trip stream."""
    t = TripTables(spark, tables_dir)
    wh = run_warehouse(spark, "stream_taxi_daily_metrics")
    calendar = wh.store_calendar(t.calendar)
    return stream_apps.taxi_daily_metrics_app(_trip_stream(spark, tables_dir, "taxi_trips"), wh, calendar)


def stream_hourly_fleet_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, active taxis and revenue per clock hour, kept current from the stream."""
    wh = run_warehouse(spark, "stream_hourly_fleet_demand")
    return stream_apps.hourly_fleet_demand_app(_trip_stream(spark, tables_dir, "taxi_trips"), wh)


def stream_work_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each taxi's sessions current from the trip stream."""
    wh = run_warehouse(spark, "stream_work_sessions")
    stream_apps.work_sessions_app(spark, _trip_stream(spark, tables_dir, "taxi_trips"), wh)
    return wh.read("work_sessions")


def stream_overwork_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-shift and short-break alerts, revised as late trips arrive."""
    wh = run_warehouse(spark, "stream_overwork_alerts")
    stream_apps.work_sessions_app(spark, _trip_stream(spark, tables_dir, "taxi_trips"), wh)
    return wh.store.read("mart", "overwork_alerts").select(*stream_facts.ALERT_COLUMNS)


def stream_trip_updates_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream trip_updates into the stored clean trips, merged by key."""
    t = TripTables(spark, tables_dir)
    wh = run_warehouse(spark, "stream_trip_updates_merge")
    updates = _trip_stream(spark, tables_dir, "trip_updates")
    return stream_apps.trip_updates_merge_app(spark, t.clean, updates, wh)


def daily_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected fleet trips, revenue and active taxis for the coming two weeks."""
    t = TripTables(spark, tables_dir, materialize=("fleet",))
    return forecast.daily_demand_forecast(t.fleet, t.impact_rows, t.calendar)


def holiday_supply_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected active taxis and trips on each coming calendar holiday."""
    t = TripTables(spark, tables_dir, materialize=("fleet",))
    return forecast.holiday_supply_forecast(t.fleet, t.impact_rows, t.calendar)


def hourly_supply_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.hourly_supply_gap(TripTables(spark, tables_dir).clean)


def session_length_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.session_length_by_weekday(TripTables(spark, tables_dir).sessions)


def taxi_company_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.taxi_company_switches(TripTables(spark, tables_dir).daily)


# ---------------------------------------------------------------------------
# Reports for steering the fleet.


def company_overwork_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("sessions",))
    return operations.company_overwork_ranking(t.clean, t.sessions, t.overworkers)


def area_earnings_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.area_earnings_per_hour(TripTables(spark, tables_dir).clean)


def holiday_area_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return operations.holiday_area_impact(t.clean, t.calendar)


def rest_rule_revenue_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("sessions",))
    return operations.rest_rule_revenue_cost(t.clean, t.sessions, t.overworkers)


def efficient_earner_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return operations.efficient_earner_routes(
        t.recent_trips(), insights.efficient_earners(t.earners), t.period.row(spark)
    )


def shared_taxi_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    # Exact repeats are versions of one trip there, so they need not be removed first.
    return operations.shared_taxi_ids(cleaning.valid_trips(t.raw), t.earners, t.overworkers)


def reposition_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positioning.reposition_value(TripTables(spark, tables_dir).clean)


def shift_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("clean", "sessions"))
    return shifts.shift_survival(t.clean, t.sessions)


def overwork_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("clean", "sessions"))
    return effects.overwork_effect(t.earners, t.sessions, t.overworkers, operations.overlapping_taxis(t.clean))


def frequent_area_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("sessions",))
    return chains.frequent_area_chains(t.clean, t.sessions, insights.efficient_earners(t.earners), t.period.row(spark))


def demand_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_points.demand_change_points(TripTables(spark, tables_dir, materialize=("clean",)).clean)


def guidance_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir)
    return guidance.guidance_uptake(t.recent_trips(1), checkpointed(t.recent_days(1)), t.period)


def ranking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TripTables(spark, tables_dir, materialize=("clean",))
    return history.ranking_history(t.clean, t.daily)


# Small summaries of the trips, kept so that later trips need not read them again.
SUMMARIES = "summaries"


def _store_summary(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = project_warehouse(spark, tables_dir).store
    store.write(df, SUMMARIES, name)
    return store.read(SUMMARIES, name)


def taxi_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary of active taxis per month and compare all months by them."""
    months = retention.month_summaries(cleaning.valid_trips(TripTables(spark, tables_dir).raw))
    return retention.taxi_retention(_store_summary(spark, tables_dir, "active_taxis", months))


def implausible_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each route's usual values; judge the stored trips and the delivery by them."""
    t = TripTables(spark, tables_dir)
    ranges = fares.usual_ranges(_store_summary(spark, tables_dir, "route_values", fares.route_summaries(t.clean)))
    judged = t.clean.unionByName(cleaning.clean_trips(t.updates))
    return fares.implausible_trips(judged, ranges).select(*fares.COLUMNS)


def company_at_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each taxi's company history and look up every session in it."""
    t = TripTables(spark, tables_dir, materialize=("clean",))
    history = _store_summary(spark, tables_dir, "company_history", companies.company_history(t.clean))
    return companies.company_at_session(t.sessions, history)
