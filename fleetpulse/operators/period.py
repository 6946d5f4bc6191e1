"""Rolling analysis periods anchored on the latest date in the data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def rolling_period(df: DataFrame, date_col: str | Column, months: int = 3) -> DataFrame:
    """One row: period_end_date = latest date, period_start_date = N months before.

    `add_months` clamps the day to the month end (May 31 gives Feb 28/29).
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    end = df.agg(F.max(F.to_date(c)).alias("period_end_date"))
    return end.select(
        F.add_months("period_end_date", -months).alias("period_start_date"), "period_end_date"
    )


@dataclass(frozen=True)
class KnownPeriod:
    """A rolling period whose latest date has been looked up.

    Its bounds are constants in a plan, so filters on them reach the scan.
    """

    end: date | None
    months: int

    def start(self, periods_back: int = 0) -> Column:
        """First date of the period, or of one that many periods earlier."""
        start = F.add_months(F.lit(self.end).cast("date"), -self.months)
        return F.add_months(start, -self.months * periods_back)

    def row(self, spark: SparkSession) -> DataFrame:
        """The period as `rolling_period` gives it."""
        return spark.range(1).select(
            self.start().alias("period_start_date"), F.lit(self.end).cast("date").alias("period_end_date")
        )


def known_period(df: DataFrame, date_col: str, months: int = 3) -> KnownPeriod:
    """Look up the latest date of `df` (one value) and end a period on it."""
    return KnownPeriod(df.agg(F.max(F.to_date(date_col))).first()[0], months)


def within_period(df: DataFrame, date_col: str | Column, period: DataFrame) -> DataFrame:
    """Rows dated on or after the period start, with both bounds attached.

    The period is one row, so the join is a broadcast of a single row.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return df.crossJoin(F.broadcast(period)).filter(F.to_date(c) >= F.col("period_start_date"))
