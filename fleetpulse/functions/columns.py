"""Scalar Column expressions. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, LF, VT, FF, CR, space, NEL, NBSP,
# Ogham space mark, the spaces U+2000..U+200A, line and paragraph separators,
# narrow NBSP, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Money and miles carry at most a few decimals; summing them as integers of
# 1/10000 makes totals exact and independent of partitioning and task order,
# so equal totals always tie in ranks.
MONEY_SCALE = 10000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: str | Column) -> Column:
    """Trim white space of any kind (not only spaces) from both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def normalize_company(c: str | Column) -> Column:
    """Trim, keep only ASCII letters, digits and spaces, then upper-case."""
    return F.upper(F.regexp_replace(trim_text(c), "[^a-zA-Z0-9 ]", ""))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(0.0))


def event_date(c: str | Column) -> Column:
    """Calendar date of a zone-free timestamp."""
    return F.to_date(_col(c))


def weekday_name(c: str | Column) -> Column:
    """Full English weekday name, 'Sunday' .. 'Saturday'."""
    return F.date_format(_col(c), "EEEE")


def wall_clock_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free timestamp.

    Built from date and time fields: `timestamp_diff` would read the timestamp
    in the session's time zone, where a day may have 23 or 25 hours.
    """
    c = _col(c)
    minutes = (F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


def clock_hour(c: str | Column) -> Column:
    """A zone-free timestamp cut to its hour, in any session time zone."""
    return F.to_date(_col(c)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(_col(c)))


def elapsed_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from `start` to `end`, truncated toward zero."""
    micros = wall_clock_micros(end) - wall_clock_micros(start)
    return F.when(micros < 0, F.ceil(micros / 60_000_000)).otherwise(F.floor(micros / 60_000_000))


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed minutes divided by 60, as a double."""
    return elapsed_minutes(start, end).cast("double") / F.lit(60.0)


def lookback_bounds(c: str | Column, days: int = 28) -> tuple[Column, Column]:
    """First and last day of the `days` days before a date."""
    return F.date_sub(_col(c), days), F.date_sub(_col(c), 1)


def seconds_to_hours(c: str | Column) -> Column:
    return _col(c).cast("double") / F.lit(3600.0)


def ratio(num: str | Column, den: str | Column) -> Column:
    """True division as a double; null when the divisor is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct_change(value: str | Column, baseline: str | Column) -> Column:
    """(value - baseline) / baseline as a fraction; null on a zero baseline."""
    v, b = _col(value).cast("double"), _col(baseline).cast("double")
    return F.try_divide(v - b, b)


def weighted_score(terms: list[tuple[float, str | Column]]) -> Column:
    """Sum of weight * term, added in the order given."""
    total = None
    for weight, term in terms:
        part = _col(term) * F.lit(float(weight))
        total = part if total is None else total + part
    return total


def to_fixed(c: str | Column) -> Column:
    """A money or distance value as an exact count of 1/10000 units."""
    return F.round(_col(c) * F.lit(float(MONEY_SCALE))).cast("long")


def exact_sum(c: str | Column) -> Column:
    """Sum of money or miles, exact to 1/10000, returned as a double."""
    return F.sum(to_fixed(c)).cast("double") / F.lit(float(MONEY_SCALE))


def fixed_to_double(c: str | Column) -> Column:
    """Turn a sum of fixed-point units back into a double."""
    return _col(c).cast("double") / F.lit(float(MONEY_SCALE))
