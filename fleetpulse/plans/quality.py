"""The eighteen declared checks on the built relations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.checks import (
    failures_by_key,
    failures_by_shared_key,
    not_null_failures,
    with_passed,
)
from fleetpulse.plans.cleaning import CLEAN_TRIPS_SQL
from fleetpulse.plans.daily import TAXI_DAILY_METRICS_SQL
from fleetpulse.plans.holidays import HOLIDAY_IMPACT_SQL
from fleetpulse.plans.leaderboards import EARNER_LEADERBOARD_SQL, OVERWORKER_SCORES_SQL
from fleetpulse.plans.sessions import WORK_SESSIONS_SQL

# relation -> (columns that must not be null, the column that must be unique, if any)
DECLARED_CHECKS: dict[str, tuple[list[str], list[str]]] = {
    "clean_trips": (["unique_key", "taxi_id", "trip_start_timestamp", "trip_seconds"], ["unique_key"]),
    "taxi_daily_metrics": (["taxi_id", "trip_date"], []),
    "work_sessions": (
        ["taxi_id", "session_id", "session_start_timestamp", "session_end_timestamp"],
        [],
    ),
    "earner_leaderboard": (["taxi_id"], ["taxi_id"]),
    "overworker_scores": (["taxi_id"], ["taxi_id"]),
    "holiday_impact": (["trip_date", "holiday_name"], ["trip_date"]),
}


def relation_checks(name: str, df: DataFrame, stored: bool = False) -> DataFrame:
    """All declared checks of one relation: relation, column, check, failures, passed.

    Trips that are `stored` are read again rather than shuffled with their keys.
    """
    not_null, unique = DECLARED_CHECKS[name]
    by_key = failures_by_shared_key if stored and name == "clean_trips" else failures_by_key
    checks = by_key(df, not_null, *unique) if unique else not_null_failures(df, not_null)
    return with_passed(checks).select(
        F.lit(name).alias("relation"), "column_name", "check_name", "failures", "passed"
    )


def quality_report(relations: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check of stored relations; every check runs even when others fail."""
    return reduce(
        DataFrame.unionByName,
        [relation_checks(name, relations[name], stored=True) for name in DECLARED_CHECKS],
    )


def _quality_sql() -> str:
    sources = {
        "clean_trips": CLEAN_TRIPS_SQL,
        "taxi_daily_metrics": TAXI_DAILY_METRICS_SQL,
        "work_sessions": WORK_SESSIONS_SQL,
        "earner_leaderboard": EARNER_LEADERBOARD_SQL,
        "overworker_scores": OVERWORKER_SCORES_SQL,
        "holiday_impact": HOLIDAY_IMPACT_SQL,
    }
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in sources.items())
    parts = []
    for name, (not_null, unique) in DECLARED_CHECKS.items():
        for c in not_null:
            parts.append(
                f"SELECT '{name}' AS relation, '{c}' AS column_name, 'not_null' AS check_name, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM {name}"
            )
        for c in unique:
            parts.append(
                f"SELECT '{name}', '{c}', 'unique', CAST(count(*) AS BIGINT) FROM "
                f"(SELECT {c} FROM {name} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
            )
    union = "\nUNION ALL ".join(parts)
    return f"WITH {ctes}\nSELECT *, failures = 0 AS passed FROM ({union})"


# The eighteen checks, as plain SQL over the raw tables.
QUALITY_REPORT_SQL = _quality_sql()
