"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored
from fleetpulse.operators.skew import one_row_per_salt, salt, salts_seen


def _with_least(links: DataFrame) -> DataFrame:
    """Add to each link (node, other) the least node linked with `node`.

    A node with very many links is spread over the salts of their far ends.
    """
    links = links.withColumn("salt", salt("other"))
    least = links.groupBy("node").agg(F.min("other").alias("least"), salts_seen().alias("salts"))
    least = least.withColumn("least", F.least("node", "least"))
    return links.join(one_row_per_salt(least), ["node", "salt"]).drop("salt")


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of `links` (node, other).

    Both columns are of one orderable type; the component is its least node.
    Alternates two steps until nothing changes: link every larger neighbour
    of a node to the least one, then every smaller one. Each step keeps at
    most as many links as before, and the number of rounds grows with the
    logarithm of the graph's diameter. Links of a node with itself and
    repeated links do no harm; no links give no rows.
    """
    forest = stored(
        links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .filter("node <> other")
        .distinct(),
        "links",
    )
    before = _state(forest)
    while before[0]:
        both = forest.unionByName(forest.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            _with_least(both)
            .filter("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        # Here every link leads from a node to a smaller one.
        smaller = _with_least(larger).select(F.explode(F.array("node", "other")).alias("node"), "least")
        forest = stored(
            smaller.select("node", F.col("least").alias("other")).filter("node <> other").distinct(), "links"
        )
        after = _state(forest)
        if after == before:
            break
        before = after
    roots = forest.select(F.col("other").alias("node")).distinct()
    return forest.select("node", F.col("other").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )
