"""Declarative data checks: each returns failure counts as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.marked_keys import mark_repeated, split_by_marks

_SCHEMA = "column_name string, check_name string, failures bigint"


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows that violate a not-null check."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """The non-null values that occur more than once, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def not_null_failures(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: the number of rows where it is null (one pass)."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)]
    )
    stack = ", ".join(f"'{c}', 'not_null', `_{i}`" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, check_name, failures)")


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-null values that occur twice or more."""
    return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(column).alias("column_name"), F.lit("unique").alias("check_name"), "failures"
    )


def failures_by_key(df: DataFrame, not_null: list[str], key: str) -> DataFrame:
    """Not-null checks of some columns and the unique check of one, in one pass.

    The same rows as `not_null_failures` and then `unique_failures` give.
    """
    nulls = {c: f"_nulls{i}" for i, c in enumerate(not_null)}
    values = df.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(n) for c, n in nulls.items()]
    )
    counts = values.agg(
        F.count_if(F.col("_key").isNotNull() & (F.col("_rows") > 1)).alias("_repeated"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in nulls.values()],
    )
    stack = [f"'{c}', 'not_null', {n}" for c, n in nulls.items()] + [f"'{key}', 'unique', _repeated"]
    return counts.selectExpr(f"stack({len(stack)}, {', '.join(stack)}) as (column_name, check_name, failures)")


def failures_by_shared_key(df: DataFrame, not_null: list[str], key: str) -> DataFrame:
    """The same rows as `failures_by_key`, for large relations that are cheap to read again.

    Only rows whose key may occur again are shuffled with their key.
    """
    _, again = split_by_marks(df.select(key), key, mark_repeated(df, key))
    return not_null_failures(df, not_null).unionByName(unique_failures(again, key))


def with_passed(checks: DataFrame) -> DataFrame:
    return checks.withColumn("failures", F.col("failures").cast("long")).withColumn(
        "passed", F.col("failures") == 0
    )
