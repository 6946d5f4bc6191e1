"""Scheduled builds: load the calendar, build every relation in dependency
order into its layer, and run the declared checks.

Clean trips are published as a view (staging); the taxi-day and session
tables (intermediate) and the three answers (mart) are stored as versioned
tables, so a build stopped part way leaves every relation either as it was
or completely replaced.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.columns import event_date
from fleetpulse.operators.marked_keys import mark_repeated
from fleetpulse.plans import cleaning, daily, holidays, incremental, leaderboards, quality, sessions
from fleetpulse.sources.store import TableStore, part_values, publish_view

SEED, STAGING, INTERMEDIATE, MART = "seed", "staging", "intermediate", "mart"
CHECKS, DASHBOARD = "checks", "dashboard"
log = logging.getLogger(__name__)
CALENDAR = "holiday_calendar"

# relation -> (layer, relations it reads)
LINEAGE: dict[str, tuple[str, list[str]]] = {
    CALENDAR: (SEED, []),
    "clean_trips": (STAGING, []),
    "taxi_daily_metrics": (INTERMEDIATE, ["clean_trips", CALENDAR]),
    "work_sessions": (INTERMEDIATE, ["clean_trips"]),
    "earner_leaderboard": (MART, ["taxi_daily_metrics"]),
    "overworker_scores": (MART, ["work_sessions"]),
    "holiday_impact": (MART, ["taxi_daily_metrics"]),
}

BUILD_ORDER = list(LINEAGE)


def month_of(date: str) -> Column:
    return F.date_format(event_date(date), "yyyy-MM")


def taxi_group(groups: int = 64) -> Column:
    return F.pmod(F.xxhash64("taxi_id"), F.lit(groups)).cast("string")


def part_of(name: str) -> Column:
    """How a relation that later deliveries change is split into parts."""
    if name == "work_sessions":
        return taxi_group()
    return month_of("trip_date" if name == "taxi_daily_metrics" else "trip_start_timestamp")


def _build(name: str, inputs: dict[str, DataFrame]) -> DataFrame:
    if name == "taxi_daily_metrics":
        trips = inputs["clean_trips"]
        return daily.taxi_daily_metrics(trips, inputs[CALENDAR], mark_repeated(trips, "unique_key"))
    if name == "work_sessions":
        return sessions.work_sessions(inputs["clean_trips"])
    if name == "earner_leaderboard":
        return leaderboards.earner_leaderboard(inputs["taxi_daily_metrics"])
    if name == "overworker_scores":
        return leaderboards.overworker_scores(inputs["work_sessions"])
    if name == "holiday_impact":
        return holidays.holiday_impact(inputs["taxi_daily_metrics"])
    raise KeyError(name)


@dataclass
class Warehouse:
    """Where the layers of one project live: a store plus the staging view."""

    spark: SparkSession
    store: TableStore
    staging_view: str = "clean_trips"

    def store_calendar(self, calendar: DataFrame) -> DataFrame:
        self.store.write(calendar, SEED, CALENDAR)
        return self.store.read(SEED, CALENDAR)

    def calendar(self) -> DataFrame:
        return self.store.read(SEED, CALENDAR)

    def publish_staging(self, raw: DataFrame) -> DataFrame:
        publish_view(cleaning.clean_trips(raw), self.staging_view)
        return self.spark.table(self.staging_view)

    def hold_staging(self) -> DataFrame:
        """Keep the staging view's rows for the rest of a build.

        The view stores no copy, and several relations read it; persisting
        its plan lets them share one computation (Spark serves reads of the
        view from the persisted blocks and recomputes any that are lost).
        """
        return self.staging().persist(StorageLevel.MEMORY_AND_DISK)

    def release_staging(self) -> None:
        self.staging().unpersist()

    def staging(self) -> DataFrame:
        return self.spark.table(self.staging_view)

    def store_relation(self, name: str, df: DataFrame) -> DataFrame:
        layer = LINEAGE[name][0]
        self.store.write(df, layer, name)
        return self.store.read(layer, name)

    def write_parts(self, name: str, df: DataFrame, replaced: list[str] | None = None) -> list[str]:
        # Clean trips are by far the widest and most rows, so they are written where they are.
        gather = name != "clean_trips"
        return self.store.write_parts(df, LINEAGE[name][0], name, part_of(name), replaced, gather)

    def store_parts(self, name: str, df: DataFrame, replaced: list[str] | None = None) -> DataFrame:
        """Store a relation in parts, or replace some of its parts."""
        self.store.commit(LINEAGE[name][0], name, self.write_parts(name, df, replaced))
        return self.store.read(LINEAGE[name][0], name)

    def record_checks(self, name: str, df: DataFrame) -> None:
        """Run a relation's declared checks, store their outcome and log failures."""
        self.store.write(quality.relation_checks(name, df), CHECKS, name)
        for row in self.store.read(CHECKS, name).filter(~F.col("passed")).collect():
            log.warning("%s.%s: %d rows fail %s", name, row.column_name, row.failures, row.check_name)

    def read(self, name: str) -> DataFrame:
        if name == "clean_trips":
            return self.staging()
        if name == CALENDAR:
            return self.calendar()
        return self.store.read(LINEAGE[name][0], name)


def _failed_checks(name: str, df: DataFrame) -> int:
    if name not in quality.DECLARED_CHECKS:
        return 0
    checks = quality.relation_checks(name, df)
    return checks.filter(~F.col("passed")).count()


_BUILD_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("failed_checks", T.LongType()),
    ]
)


def _summary(built: dict[str, DataFrame]) -> DataFrame:
    """Layer, row count and number of failed checks of each relation."""
    report = quality.quality_report({n: built[n] for n in quality.DECLARED_CHECKS})
    failed = report.groupBy("relation").agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation"), F.lit(LINEAGE[name][0]).alias("layer"), "row_count"
        )
        for name, df in built.items()
    ]
    return reduce(DataFrame.unionByName, counts).join(failed, "relation", "left").select(
        "relation", "layer", "row_count", F.coalesce("failed_checks", F.lit(0)).alias("failed_checks")
    )


def build_all_models(wh: Warehouse, raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build every relation in dependency order, then run all checks.

    Failing checks are reported, and no relation is removed for them.
    Returns one row per relation with its layer, stored row count and the
    number of its checks that failed.
    """
    built: dict[str, DataFrame] = {CALENDAR: wh.store_calendar(calendar)}
    wh.publish_staging(raw)
    built["clean_trips"] = wh.hold_staging()
    try:
        for name in BUILD_ORDER[2:]:
            built[name] = wh.store_relation(name, _build(name, built))
        rows = _summary(built).collect()
    finally:
        wh.release_staging()
    return wh.spark.createDataFrame(rows, _BUILD_SCHEMA)


MARTS = ["earner_leaderboard", "overworker_scores", "holiday_impact"]


def store_first_build(wh: Warehouse, raw: DataFrame, calendar: DataFrame) -> None:
    """Store every relation, clean trips included, for later deliveries.

    Clean trips are committed last: once they are there, so is everything else.
    """
    folders = wh.write_parts("clean_trips", cleaning.clean_trips(raw))
    built = {"clean_trips": wh.store.read_folders(folders), CALENDAR: wh.store_calendar(calendar)}
    for name in ["taxi_daily_metrics", "work_sessions"]:
        built[name] = wh.store_parts(name, _build(name, built))
    for name in MARTS:
        built[name] = wh.store_relation(name, _build(name, built))
    wh.store.commit(STAGING, "clean_trips", folders)


@dataclass
class MergedDelivery:
    """Stored clean trips with a delivery merged in, not committed yet."""

    wh: Warehouse
    folders: list[str]
    touched: DataFrame  # taxi_id and trip_date of every row added, replaced or removed
    months: list[str]  # the months they lie in

    def trips(self) -> DataFrame:
        return self.wh.store.read_folders(self.folders)

    def commit(self) -> DataFrame:
        self.wh.store.commit(STAGING, "clean_trips", self.folders)
        return self.trips()

    def refresh_days(self) -> DataFrame:
        """Recompute the touched taxi-days; months without one keep their files."""
        name = "taxi_daily_metrics"
        stored = self.wh.store.read(INTERMEDIATE, name, self.months)
        trips = self.wh.store.read_folders(self.folders, self.months)
        fresh = incremental.refresh_daily_metrics(stored, trips, self.touched, self.wh.calendar())
        return self.wh.store_parts(name, fresh, self.months)

    def refresh_sessions(self) -> DataFrame:
        """Rebuild the touched taxis' sessions; groups of taxis without one keep their files."""
        name = "work_sessions"
        taxis = self.touched.select("taxi_id").distinct()
        groups = part_values(taxis, part_of(name))
        stored = self.wh.store.read(INTERMEDIATE, name, groups)
        return self.wh.store_parts(name, incremental.refresh_work_sessions(stored, self.trips(), taxis), groups)


def merge_delivery(wh: Warehouse, delivered_clean: DataFrame) -> MergedDelivery:
    """Merge a cleaned delivery into the stored clean trips by trip key.

    Only months in which a row is added, replaced or removed are rewritten.
    """
    store = wh.store
    old = store.read(STAGING, "clean_trips")
    store.write(delivered_clean, STAGING, "delivered_trips")
    store.write(
        incremental.new_versions(old, store.read(STAGING, "delivered_trips")), STAGING, "new_versions"
    )
    delivered = store.read(STAGING, "new_versions")
    store.write(incremental.touched_taxi_days(old, delivered), STAGING, "touched_taxi_days")
    touched = store.read(STAGING, "touched_taxi_days")
    months = part_values(touched, month_of("trip_date"))
    merged = incremental.merge_clean_trips(store.read(STAGING, "clean_trips", months), delivered)
    return MergedDelivery(wh, wh.write_parts("clean_trips", merged, months), touched, months)


def apply_trip_delivery(wh: Warehouse, delivery: DataFrame) -> DataFrame:
    """Carry a raw trip delivery through every stored relation and run all checks.

    Taxi-days and sessions are recomputed only where the delivery touches them,
    and the published answers from the two refreshed tables. The merged clean
    trips are committed last: a run that stops before finds the old trips again,
    so its rerun touches the same taxis and days and completes the update. A
    delivery that was already applied changes nothing.

    Returns relation, row_count and failed_checks.
    """
    merged = merge_delivery(wh, cleaning.clean_trips(delivery))
    built = {
        "clean_trips": merged.trips(),
        "taxi_daily_metrics": merged.refresh_days(),
        "work_sessions": merged.refresh_sessions(),
    }
    for name in MARTS:
        built[name] = wh.store_relation(name, _build(name, built))
    merged.commit()
    return _summary(built).select("relation", "row_count", "failed_checks")


def store_dashboard(wh: Warehouse, results: dict[str, DataFrame]) -> DataFrame:
    """Store the dashboard's tables: all are written before any becomes visible.

    Returns dataset and row_count.
    """
    paths = {name: wh.store.write_version(df, DASHBOARD, name) for name, df in results.items()}
    for name, path in paths.items():
        wh.store.commit(DASHBOARD, name, [path])
    counts = [
        wh.store.read(DASHBOARD, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count"
        )
        for name in paths
    ]
    return reduce(DataFrame.unionByName, counts)


_GATED_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("failed_checks", T.LongType()),
    ]
)


def gated_build(wh: Warehouse, raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build relations one by one, checking each right after it is built.

    A relation whose checks fail blocks everything that depends on it,
    directly or through other relations; blocked relations are skipped and
    their stored contents are left untouched.
    """
    blocked: set[str] = set()
    built: dict[str, DataFrame] = {}
    rows = []
    try:
        for name in BUILD_ORDER:
            _, reads = LINEAGE[name]
            if any(r in blocked for r in reads):
                blocked.add(name)
                rows.append((name, "skipped", None, None))
                continue
            if name == CALENDAR:
                df = wh.store_calendar(calendar)
            elif name == "clean_trips":
                wh.publish_staging(raw)
                df = wh.hold_staging()
            else:
                df = wh.store_relation(name, _build(name, built))
            built[name] = df
            failed = _failed_checks(name, df)
            if failed:
                blocked.add(name)
            rows.append((name, "built", df.count(), failed))
    finally:
        if "clean_trips" in built:
            wh.release_staging()
    return wh.spark.createDataFrame(rows, _GATED_SCHEMA)


_LAYER_SCHEMA = "relation string, row_count bigint"


def build_staging_layer(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Refresh only the clean trip view."""
    clean = wh.publish_staging(raw)
    return clean.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit("clean_trips").alias("relation"), "row_count"
    )


def _layer_summary(wh: Warehouse, names: list[str]) -> DataFrame:
    parts = [
        wh.read(n).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(n).alias("relation"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_intermediate_layer(wh: Warehouse) -> DataFrame:
    """Rebuild taxi-day facts and sessions from the published staging view."""
    inputs = {"clean_trips": wh.hold_staging(), CALENDAR: wh.calendar()}
    try:
        for name in ["taxi_daily_metrics", "work_sessions"]:
            wh.store_relation(name, _build(name, inputs))
    finally:
        wh.release_staging()
    return _layer_summary(wh, ["taxi_daily_metrics", "work_sessions"])


def build_mart_layer(wh: Warehouse) -> DataFrame:
    """Rebuild the three answers from the stored intermediate tables."""
    inputs = {n: wh.read(n) for n in ["taxi_daily_metrics", "work_sessions"]}
    for name in MARTS:
        wh.store_relation(name, _build(name, inputs))
    return _layer_summary(wh, MARTS)


def _build_sql() -> tuple[str, str, str, str, str]:
    sources = {
        CALENDAR: "SELECT * FROM holiday_calendar",
        "clean_trips": cleaning.CLEAN_TRIPS_SQL,
        "taxi_daily_metrics": daily.TAXI_DAILY_METRICS_SQL,
        "work_sessions": sessions.WORK_SESSIONS_SQL,
        "earner_leaderboard": leaderboards.EARNER_LEADERBOARD_SQL,
        "overworker_scores": leaderboards.OVERWORKER_SCORES_SQL,
        "holiday_impact": holidays.HOLIDAY_IMPACT_SQL,
    }

    def counts(names, with_layer):
        def layer(n):
            return f"'{LINEAGE[n][0]}' AS layer, " if with_layer else ""

        return "\nUNION ALL ".join(
            f"SELECT '{n}' AS relation, {layer(n)}CAST((SELECT count(*) FROM ({sources[n]})) AS BIGINT)"
            f" AS row_count"
            for n in names
        )

    all_models = f"""
WITH counts AS ({counts(BUILD_ORDER, True)}),
failed AS (SELECT relation, CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed_checks
           FROM ({quality.QUALITY_REPORT_SQL}) GROUP BY relation)
SELECT c.relation, c.layer, c.row_count, CAST(COALESCE(f.failed_checks, 0) AS BIGINT) AS failed_checks
FROM counts c LEFT JOIN failed f ON c.relation = f.relation
"""
    staging = counts(["clean_trips"], False)
    intermediate = counts(["taxi_daily_metrics", "work_sessions"], False)
    mart = counts(MARTS, False)
    calendar = "SELECT holiday_date, holiday_name FROM holiday_calendar"
    return all_models, staging, intermediate, mart, calendar


# Row counts and failed checks of the scheduled builds, as plain SQL.
(
    BUILD_ALL_MODELS_SQL,
    BUILD_STAGING_LAYER_SQL,
    BUILD_INTERMEDIATE_LAYER_SQL,
    BUILD_MART_LAYER_SQL,
    LOAD_HOLIDAY_CALENDAR_SQL,
) = _build_sql()
