"""Reusable distributed operators: global ranks, sessions, periods, checks."""

from fleetpulse.operators.checks import (
    check_not_null,
    check_unique,
    not_null_failures,
    unique_failures,
    with_passed,
)
from fleetpulse.operators.period import rolling_period, within_period
from fleetpulse.operators.ranking import dense_rank_desc, dense_ranks_desc, percent_rank_asc
from fleetpulse.operators.sessionize import sessionize, trip_order

__all__ = [
    "check_not_null",
    "check_unique",
    "dense_rank_desc",
    "dense_ranks_desc",
    "not_null_failures",
    "percent_rank_asc",
    "rolling_period",
    "sessionize",
    "trip_order",
    "unique_failures",
    "with_passed",
    "within_period",
]
