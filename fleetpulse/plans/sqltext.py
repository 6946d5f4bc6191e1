"""Shared pieces of the plain-SQL statements of the jobs.

Each plan module states what its job returns as standard SQL over the
input tables (`taxi_trips`, `trip_updates`, `holiday_calendar`); the tests
run that SQL on an independent engine and compare. These helpers keep the
fixed-point money sums and the white-space set identical to the DataFrame
code.
"""

from fleetpulse.functions.columns import MONEY_SCALE, WHITESPACE

# The white-space set as a SQL expression of character codes.
WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def trim(expr: str) -> str:
    return f"trim({expr}, {WS})"


def fixed(expr: str) -> str:
    """A money or distance value as a whole number of 1/10000 units."""
    return f"CAST(round(({expr}) * {MONEY_SCALE}) AS BIGINT)"


def fixed_sum(expr: str) -> str:
    """Exact sum of money or distance, as a double."""
    return f"(CAST(sum({fixed(expr)}) AS DOUBLE) / {MONEY_SCALE})"


def div(num: str, den: str) -> str:
    """Double division that gives null for a zero divisor."""
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def minutes(start: str, end: str) -> str:
    """Whole minutes from start to end, truncated toward zero."""
    return f"date_sub('minute', {start}, {end})"


def hours(start: str, end: str) -> str:
    return f"(CAST({minutes(start, end)} AS DOUBLE) / 60)"
