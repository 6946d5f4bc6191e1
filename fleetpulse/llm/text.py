"""Text expressions shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else.

    `lower` does just that to text without other letters, and is much faster
    than `translate`.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def text_key(text: Column) -> Column:
    """A 16-byte key that stands for a whole text."""
    return F.unhex(F.md5(text))


def free_name(table: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `table` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
