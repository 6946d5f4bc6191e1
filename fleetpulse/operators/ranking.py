"""Global ranks over a whole relation without a single-partition window.

`Window.orderBy(...)` with no partition moves every row into one task. The
ranked relations here (one row per taxi, company or area) grow with the
fleet, so ranks are computed as an ordered prefix count instead:

1. the relation is checkpointed once, so it is computed a single time
   however many ranks are taken from it;
2. each ranked column is collapsed to its distinct values (a partial
   aggregate: a value shared by a third of the rows costs one row), and the
   values of all ranked columns are tagged and unioned;
3. the values are range-partitioned and sorted by (column, value) and
   checkpointed, which fixes the partition layout for the next steps;
4. each value's position is its index inside its partition plus the number
   of values of the same column in earlier partitions; that table has one
   row per (partition, column), a proven bound, so it is broadcast;
5. ranks join back onto the rows by value (null-safe) and a salt, so a value
   that many rows share is spread over tasks.

Ranks can also be taken within groups, such as months. The groups must be few:
the broadcast table has a further row for each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.skew import one_row_per_salt, salt, salts_seen
from fleetpulse.sources.workspace import ensure_checkpoint_dir

_PART_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition id above bit 33


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _salted(df: DataFrame) -> DataFrame:
    return _checkpoint(df.withColumn("_salt", salt(F.monotonically_increasing_id())))


def _list_of(column: int, within: str | None) -> Column:
    """Which list a value is ranked in: its column's, or that of its column and group."""
    if within is None:
        return F.lit(column)
    return F.struct(F.lit(column).alias("column"), F.col(within).alias("group"))


def _range_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _checkpoint(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))


def _positions(values: DataFrame, order: list[Column], weight: str | None) -> DataFrame:
    """Per (_m, _v): `_pos`, the weight of all values of the same _m before it."""
    ranked = _range_sorted(values, [F.col("_m").asc(), *order]).withColumn(
        "_part", F.spark_partition_id()
    )
    if weight is None:
        ranked = ranked.withColumn("_w", F.lit(1).cast("long")).withColumn(
            "_local",
            F.monotonically_increasing_id() - F.col("_part").cast("long") * F.lit(_PART_SHIFT),
        )
        sizes = ranked.groupBy("_part", "_m").agg(
            F.count(F.lit(1)).alias("_size"), F.min("_local").alias("_first")
        )
        local = F.col("_local") - F.col("_first")
    else:
        frame = Window.partitionBy("_part", "_m").orderBy(*order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        ranked = ranked.withColumn("_w", F.col(weight).cast("long")).withColumn(
            "_local", F.coalesce(F.sum("_w").over(frame), F.lit(0))
        )
        sizes = ranked.groupBy("_part", "_m").agg(F.sum("_w").alias("_size"), F.lit(0).alias("_first"))
        local = F.col("_local")
    earlier = Window.partitionBy("_m").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_m", "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    return ranked.join(F.broadcast(offsets), ["_part", "_m"]).select(
        "_m", "_v", "_salts", (F.col("_offset") + local).alias("_pos")
    )


def _tagged_values(df: DataFrame, columns: list[str], within: str | None) -> DataFrame:
    """Each value of each column once, with its number of rows and their salts."""
    parts = [
        df.select(_list_of(i, within).alias("_m"), F.col(c).cast("double").alias("_v"), "_salt")
        .groupBy("_m", "_v")
        .agg(F.count(F.lit(1)).alias("_n"), salts_seen("_salt").alias("_salts"))
        for i, c in enumerate(columns)
    ]
    return reduce(DataFrame.unionByName, parts)


def _join_ranks(base: DataFrame, ranks: DataFrame, specs: list[tuple[str, str]], within: str | None) -> DataFrame:
    ranks = one_row_per_salt(ranks, "_salts", "_rank_salt")
    out = base
    for i, (column, name) in enumerate(specs):
        own = F.col("_m") if within is None else F.col("_m.column")
        group = [] if within is None else [F.col("_m.group").alias("_group")]
        r = ranks.filter(own == i).select("_v", "_rank_salt", *group, F.col("_r").alias(name))
        same = (out["_salt"] == r["_rank_salt"]) & out[column].cast("double").eqNullSafe(r["_v"])
        if within is not None:
            same &= out[within].eqNullSafe(r["_group"])
        out = out.join(r, same, "left").drop("_v", "_rank_salt", "_group")
    return out.drop("_salt")


def dense_ranks_desc(df: DataFrame, specs: list[tuple[str, str]], within: str | None = None) -> DataFrame:
    """Add, for each (column, rank name), the dense rank of the column over
    all rows, largest first, nulls last, as an int. Equal values share a rank,
    as `dense_rank().over(Window.orderBy(desc(column)))` would give. With
    `within`, ranks are taken among the rows with the same value of that column.
    """
    base = _salted(df)
    values = _tagged_values(base, [c for c, _ in specs], within)
    pos = _positions(values, [F.col("_v").desc_nulls_last()], None)
    ranks = pos.select("_m", "_v", "_salts", (F.col("_pos") + 1).cast("int").alias("_r"))
    return _join_ranks(base, ranks, specs, within)


def dense_rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Dense rank of one column over all rows, largest first, nulls last."""
    return dense_ranks_desc(df, [(value, out)])


def percent_rank_asc(df: DataFrame, value: str, out: str, within: str | None = None) -> DataFrame:
    """(r - 1) / (n - 1), r = 1 + rows with a smaller value (nulls smallest).

    Equal to `percent_rank().over(Window.orderBy(value))`; 0 when n = 1.
    `within` is as in `dense_ranks_desc`.
    """
    base = _salted(df)
    counts = _tagged_values(base, [value], within)
    pos = _positions(counts, [F.col("_v").asc_nulls_first()], "_n")
    totals = counts.groupBy("_m").agg(F.sum("_n").alias("_all"))
    ranks = pos.join(F.broadcast(totals), "_m").select(
        "_m",
        "_v",
        "_salts",
        F.when(F.col("_all") <= 1, F.lit(0.0))
        .otherwise(F.col("_pos").cast("double") / (F.col("_all") - 1).cast("double"))
        .alias("_r"),
    )
    return _join_ranks(base, ranks, [(value, out)], within)
