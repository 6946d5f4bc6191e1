"""Joining per-key results back to rows when one key may own most of them.

Rows carry a salt from 0 to 63. The aggregate per key remembers in a bit mask
which salts occur, `one_row_per_salt` repeats its result once for each of
them, and the join runs on (key, salt). A key that a third of all rows share
is thereby spread over 64 tasks, and a key with one row still yields one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 64


def salt(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS)).cast("int")


def salts_seen(column: str = "salt") -> Column:
    """Aggregate: the salts of a group as the bits of one long."""
    return F.bit_or(F.expr(f"shiftleft(1L, {column})"))


def one_row_per_salt(groups: DataFrame, mask: str = "salts", to: str = "salt") -> DataFrame:
    present = F.expr(f"filter(sequence(0, {SALTS - 1}), i -> (shiftrightunsigned({mask}, i) & 1L) = 1L)")
    return groups.withColumn(to, F.explode(present)).drop(mask)


def look_up(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join `facts`, with one row per key, to rows of which many may share a key.

    Only the salts that a key's rows have are joined.
    """
    rows = rows.withColumn("salt", salt(*[c for c in rows.columns]))
    wanted = rows.groupBy(*keys).agg(salts_seen().alias("salts"))
    return rows.join(one_row_per_salt(wanted.join(facts, keys)), [*keys, "salt"], how).drop("salt")
