"""The full build with rows that fail a check set aside.

Every relation is computed from the rows its inputs kept, so conflicting trip
versions or sessions without an end stop nothing; they wait in a table of their
own, with the checks they failed, until someone decides about them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.marked_keys import mark_repeated, split_by_marks
from fleetpulse.operators.skew import one_row_per_salt, salt, salts_seen
from fleetpulse.plans import builds, cleaning, daily, holidays, leaderboards, quality, sessions
from fleetpulse.sources.store import publish_view

QUARANTINE = "quarantine"
FAILED = "failed_checks"


def _with_repeats(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add whether a row's non-null value of `column` occurs in other rows too.

    Only rows whose value may occur again are shuffled. A value that very many rows
    share is looked up in many tasks.
    """
    once, again = split_by_marks(rows, column, mark_repeated(rows, column))
    salted = again.withColumn("_salt", salt(*rows.columns))
    repeated = (
        salted.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_rows"), salts_seen("_salt").alias("_salts"))
        .filter("_rows > 1")
        .select(column, "_salts", F.lit(True).alias(name))
    )
    found = salted.join(one_row_per_salt(repeated, "_salts", "_salt"), [column, "_salt"], "left")
    return found.select(*rows.columns, name).unionByName(once.withColumn(name, F.lit(None).cast("boolean")))


def with_failed_checks(name: str, rows: DataFrame) -> DataFrame:
    """Add failed_checks: which of the relation's declared checks each row fails."""
    not_null, unique = quality.DECLARED_CHECKS[name]
    columns = rows.columns
    failed = [F.when(F.col(c).isNull(), F.lit(f"{c} not_null")) for c in not_null]
    for i, c in enumerate(unique):
        rows = _with_repeats(rows, c, f"_repeats{i}")
        failed.append(F.when(F.col(f"_repeats{i}"), F.lit(f"{c} unique")))
    return rows.select(*columns, F.array_compact(F.array(*failed)).alias(FAILED))


def _counts(name: str, kept: DataFrame, aside: DataFrame | None) -> DataFrame:
    rows = kept.select(F.lit(1).alias("kept"))
    if aside is not None:
        rows = rows.unionByName(aside.select(F.lit(0).alias("kept")))
    return rows.agg(
        F.lit(name).alias("relation"),
        F.count_if(F.col("kept") == 1).alias("kept_rows"),
        F.count_if(F.col("kept") == 0).alias("quarantined_rows"),
    )


def quarantined_build(wh: builds.Warehouse, raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build every relation from rows that pass its checks; keep the others apart.

    Stores each relation's kept rows (clean trips stay a view), the rows set aside and
    the outcome of all checks on the kept rows. A stopped run leaves every stored
    relation as it was or completely replaced. Returns relation, kept_rows and
    quarantined_rows.
    """
    kept = {builds.CALENDAR: wh.store_calendar(calendar)}
    aside: dict[str, DataFrame] = {}
    held: list[DataFrame] = []

    def hold(df: DataFrame) -> DataFrame:
        held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return held[-1]

    try:
        for name in builds.BUILD_ORDER[1:]:
            is_view = name == "clean_trips"
            rows = hold(cleaning.clean_trips(raw) if is_view else builds._build(name, kept))
            checked = hold(with_failed_checks(name, rows))
            wh.store.write(checked.filter(F.size(FAILED) > 0).withColumn("relation", F.lit(name)), QUARANTINE, name)
            aside[name] = wh.store.read(QUARANTINE, name)
            passed = checked.filter(F.size(FAILED) == 0).drop(FAILED)
            kept[name] = publish_view(passed, wh.staging_view) if is_view else wh.store_relation(name, passed)
        wh.store.write(quality.quality_report({n: kept[n] for n in aside}), builds.CHECKS, "kept_rows")
        counts = reduce(DataFrame.unionByName, [_counts(n, df, aside.get(n)) for n, df in kept.items()])
        rows = counts.collect()
    finally:
        for df in held:
            df.unpersist()
    return wh.spark.createDataFrame(rows, "relation string, kept_rows bigint, quarantined_rows bigint")


def _build_sql() -> str:
    clean = f"SELECT * FROM ({cleaning.CLEAN_TRIPS_SQL}) QUALIFY count(*) OVER (PARTITION BY unique_key) = 1"
    days, shifts = daily._daily_sql(clean), sessions._sessions_sql(clean)
    ended = f"SELECT * FROM ({shifts}) WHERE session_end_timestamp IS NOT NULL"
    # relation -> (all its rows, the condition under which one is kept)
    relations = {
        builds.CALENDAR: ("SELECT * FROM holiday_calendar", "true"),
        "clean_trips": (
            f"SELECT count(*) OVER (PARTITION BY unique_key) AS versions FROM ({cleaning.CLEAN_TRIPS_SQL})",
            "versions = 1",
        ),
        "taxi_daily_metrics": (days, "true"),
        "work_sessions": (shifts, "session_end_timestamp IS NOT NULL"),
        "earner_leaderboard": (leaderboards._earners_sql(days), "true"),
        "overworker_scores": (leaderboards._overworkers_sql(ended), "true"),
        "holiday_impact": (holidays._impact_sql(days), "true"),
    }
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS relation, count(*) FILTER (WHERE {keep}) AS kept_rows, "
        f"count(*) FILTER (WHERE NOT ({keep})) AS quarantined_rows FROM ({rows})"
        for name, (rows, keep) in relations.items()
    )


# Kept and quarantined rows of each relation, as plain SQL over the raw tables.
QUARANTINED_BUILD_SQL = _build_sql()
