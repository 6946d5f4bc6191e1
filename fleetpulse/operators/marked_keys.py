"""Finding the rows whose key is in a set, without a shuffle of all the others.

The set is held as bits: a key's hash picks one of them. A row whose bit is not set is
surely not in the set and stays where it is. The remaining rows, with the few whose
keys share a bit with another, are for an exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The set has at most this many groups of 64 bits, whatever the number of its keys.
GROUPS = 1 << 20


def _place(code: Column) -> tuple[Column, Column]:
    """The group and the bit in it that stand for a hashed key."""
    return F.pmod(code, F.lit(GROUPS)), F.pmod(F.shiftright(code, 32), F.lit(64)).cast("int")


def mark_keys(keys: DataFrame, code: Column) -> DataFrame:
    """The bits of all keys in `keys`, whose hash is `code`: `_group` and `_bits`."""
    group, bit = _place(code)
    return keys.groupBy(group.alias("_group")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")
    )


def mark_repeated(df: DataFrame, key: str) -> DataFrame:
    """The bits of all values of `key` that several rows share."""
    shared = df.groupBy(F.xxhash64(key).alias("_code")).count().filter("count > 1")
    return mark_keys(shared, F.col("_code"))


def key_if_marked(df: DataFrame, key: str, marks: DataFrame, name: str) -> DataFrame:
    """Add `name`: the row's `key` if it may be marked, null if it surely isn't."""
    group, bit = _place(F.xxhash64(key))
    found = df.join(F.broadcast(marks), group == F.col("_group"), "left")
    return found.withColumn(name, F.when(F.getbit("_bits", bit) == 1, F.col(key))).drop("_group", "_bits")


def split_by_marks(df: DataFrame, key: str, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is surely not marked, and those whose key may be."""
    group, bit = _place(F.xxhash64(key))
    marked = (group == F.col("_group")) & (F.getbit("_bits", bit) == 1)
    marks = F.broadcast(marks)
    return df.join(marks, marked, "left_anti"), df.join(marks, marked, "left_semi")
