"""Column helpers shared by every job."""

from fleetpulse.functions.columns import (
    WHITESPACE,
    elapsed_hours,
    elapsed_minutes,
    event_date,
    exact_sum,
    lookback_bounds,
    normalize_company,
    pct_change,
    ratio,
    seconds_to_hours,
    trim_text,
    weekday_name,
    weighted_score,
    zero_if_null,
)

__all__ = [
    "WHITESPACE",
    "elapsed_hours",
    "elapsed_minutes",
    "event_date",
    "exact_sum",
    "lookback_bounds",
    "normalize_company",
    "pct_change",
    "ratio",
    "seconds_to_hours",
    "trim_text",
    "weekday_name",
    "weighted_score",
    "zero_if_null",
]
