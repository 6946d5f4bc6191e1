"""Sequences of pickup areas that are typical of efficient earners' shifts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import ratio
from fleetpulse.operators.period import within_period
from fleetpulse.operators.sessionize import sessionize
from fleetpulse.plans.operations import PICKUP, TRIP
from fleetpulse.sources.workspace import checkpointed


def session_paths(clean: DataFrame, sessions: DataFrame) -> DataFrame:
    """(taxi_id, session_id, path): the pickup areas of each session's trips in order.

    A repeated trip key counts at its first row; unknown areas are left out.
    """
    area = F.col(PICKUP)
    trips = sessionize(clean.select(*TRIP, PICKUP), ties=(area.asc_nulls_last(),))
    end = F.col("trip_end_timestamp")
    order = F.struct("trip_start_timestamp", end.isNull().alias("no_end"), end.alias("end"), "unique_key", area.isNull().alias("no_area"), area.alias("area"))
    return (
        trips.join(sessions.select("taxi_id", "session_id"), ["taxi_id", "session_id"])
        .groupBy("taxi_id", "session_id", "unique_key")
        .agg(F.min(order).alias("at"))
        .groupBy("taxi_id", "session_id")
        .agg(F.sort_array(F.collect_list("at")).alias("trips"))
        .select("taxi_id", "session_id", F.filter(F.col("trips")["area"], lambda a: a.isNotNull()).alias("path"))
    )


def frequent_chains(paths: DataFrame, min_percent: int, at_least: int) -> DataFrame:
    """(areas, sessions): chains of two or more areas that enough paths hold.

    A path holds a chain if its areas come in that order, others between them or not.
    """
    count, longest = paths.agg(F.count(F.lit(1)), F.max(F.size("path"))).first()
    needed = max(at_least, -(-count * min_percent // 100))
    if count < needed or (longest or 0) < 2:
        return paths.sparkSession.createDataFrame([], "areas array<bigint>, sessions bigint")
    # Half a session less keeps rounding from asking for one more.
    miner = PrefixSpan(minSupport=(needed - 0.5) / count, maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(
        paths.select(F.transform("path", lambda a: F.array(a)).alias("sequence"))
    )
    return found.select(F.flatten("sequence").alias("areas"), F.col("freq").alias("sessions")).filter(F.size("areas") > 1)


def count_chains(paths: DataFrame, chains: list[list[int]]) -> DataFrame:
    """(chain, sessions): how many paths hold each chain, by its place in the list.

    Every path is followed through a tree of all chains, which share their beginnings;
    each task sends on one count per chain.
    """
    tree: dict = {}
    for number, chain in enumerate(chains):
        node = tree
        for area in chain:
            node = node.setdefault(area, {})
        node[None] = number

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[int] = Counter()
        for batch in batches:
            for path in batch.column("path").to_pylist():
                # The earliest place at which a chain can end leaves most to what follows.
                reached = [(tree, 0)]
                while reached:
                    node, start = reached.pop()
                    for area, below in node.items():
                        if area is None:
                            held[below] += 1
                        elif area in path[start:]:
                            reached.append((below, path.index(area, start) + 1))
        yield pa.record_batch([pa.array(held.keys(), pa.int32()), pa.array(held.values(), pa.int64())], ["chain", "sessions"])

    counts = paths.select("path").mapInArrow(count, "chain int, sessions long")
    return counts.groupBy("chain").agg(F.sum("sessions").alias("sessions"))


def frequent_area_chains(
    clean: DataFrame, sessions: DataFrame, efficient: DataFrame, period: DataFrame, min_percent: int = 5, at_least: int = 2
) -> DataFrame:
    """Chains of pickup areas common in efficient earners' sessions, with their lift.

    The chains are mined from the sessions of efficient earners alone. These are
    among the hundred top earners, so neither the mined sessions nor the chains,
    which all tasks get, grow with the fleet. All other sessions are then read once.
    """
    recent = within_period(sessions, "session_start_timestamp", period).select("taxi_id", "session_id")
    marked = F.broadcast(efficient.filter("is_efficient").select("taxi_id", F.lit(True).alias("is_efficient")))
    paths = checkpointed(session_paths(clean, recent).join(marked, "taxi_id", "left"))
    typical, others = paths.filter("is_efficient"), paths.filter("is_efficient IS NULL")
    chains = frequent_chains(typical, min_percent, at_least).orderBy("areas").collect()
    numbered = paths.sparkSession.createDataFrame(
        [(i, c.areas, c.sessions) for i, c in enumerate(chains)], "chain int, areas array<bigint>, efficient_sessions bigint"
    )
    totals = paths.agg(F.count("is_efficient").alias("typical"), F.count_if(F.col("is_efficient").isNull()).alias("others"))
    elsewhere = count_chains(others, [c.areas for c in chains])
    return (
        numbered.join(elsewhere, "chain", "left")
        .crossJoin(F.broadcast(totals))
        .select(
            "areas",
            "efficient_sessions",
            ratio("efficient_sessions", "typical").alias("efficient_share"),
            ratio(F.coalesce("sessions", F.lit(0)), "others").alias("other_share"),
        )
        .withColumn("lift", ratio("efficient_share", "other_share"))
    )
