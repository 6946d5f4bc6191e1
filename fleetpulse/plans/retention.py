"""How many of a month's taxis are still active later, from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import ratio

#: A sketch keeps up to 2^14 hashes (128 KB): a standard error of 0.8 %.
SKETCH_SIZE = 14


def month_summaries(clean: DataFrame) -> DataFrame:
    """(month, taxis): one theta sketch of the active taxis per calendar month."""
    month = F.trunc(F.to_date("trip_start_timestamp"), "month")
    return clean.groupBy(month.alias("month")).agg(F.theta_sketch_agg("taxi_id", SKETCH_SIZE).alias("taxis"))


def add_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored summaries with those of further trips; taxis seen twice count once."""
    both = stored.unionByName(new)
    return both.groupBy("month").agg(F.theta_union_agg("taxis", SKETCH_SIZE).alias("taxis"))


def taxi_retention(summaries: DataFrame) -> DataFrame:
    """For each pair of months: how many taxis of the first are active in the second.

    Reads the summaries only, one row per month, so every pair of them is compared.
    """
    first = summaries.select(F.col("month").alias("cohort_month"), F.col("taxis").alias("_first"))
    later = summaries.select(F.col("month").alias("later_month"), F.col("taxis").alias("_later"))
    return (
        first.join(F.broadcast(later), F.col("later_month") > F.col("cohort_month"))
        .select(
            "cohort_month",
            "later_month",
            F.months_between("later_month", "cohort_month").cast("int").alias("months_later"),
            F.theta_sketch_estimate("_first").cast("double").alias("cohort_taxis"),
            F.theta_sketch_estimate(F.theta_intersection("_first", "_later")).cast("double").alias("retained_taxis"),
        )
        .withColumn("retained_share", ratio("retained_taxis", "cohort_taxis"))
    )
