"""Approximate answers that trade a bounded error for sketch-sized state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import event_date
from fleetpulse.plans.leaderboards import sessions_in_period


def approx_daily_active_taxis(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct taxis per start date from a HyperLogLog++ sketch.

    Repeated rows do not change a sketch, so valid trips need no
    de-duplication first.

    The sketch per date is fixed-size, so the partial aggregate ships a few
    kilobytes per date and task however many taxis there are. With a
    relative standard deviation of 1%, a 5% error is five deviations out.
    """
    return valid.groupBy(event_date("trip_start_timestamp").alias("trip_date")).agg(
        F.approx_count_distinct("taxi_id", rsd).cast("double").alias("est_active_taxis")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_session_duration_quantiles(
    sessions: DataFrame, months: int = 3, quantiles=QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Median and upper quantiles of session hours in the overworker period.

    `percentile_approx` keeps a mergeable sketch whose rank error is at most
    1/accuracy of the rows, well inside the 1% asked for.
    """
    durations = sessions_in_period(sessions, months).filter(
        F.col("session_duration_hours").isNotNull()
    )
    agg = durations.agg(
        F.percentile_approx("session_duration_hours", list(quantiles), accuracy).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_v").alias("v"))
    return agg.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("quantile"), F.col("_p.v").alias("duration_hours")
    )
