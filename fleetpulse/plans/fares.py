"""Trips whose fare or distance is far outside what is usual on their route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.plans.operations import DROPOFF, PICKUP

MEASURES = {"fare": "fare", "miles": "trip_miles"}
#: What a reviewer needs to see of a trip.
COLUMNS = [
    "unique_key",
    "taxi_id",
    "trip_start_timestamp",
    PICKUP,
    DROPOFF,
    "fare",
    "trip_miles",
    "fare_outside",
    "miles_outside",
]
#: Ranks from a sketch of this size are off by less than 0.5 % of its values.
SKETCH_SIZE = 800


def route_summaries(clean: DataFrame) -> DataFrame:
    """One row per route, in its direction: a quantile sketch of each measure.

    The sketches can be merged, so later trips add to stored summaries.
    """
    routed = clean.filter(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())
    return routed.groupBy(PICKUP, DROPOFF).agg(
        *[F.kll_sketch_agg_double(c, SKETCH_SIZE).alias(m) for m, c in MEASURES.items()]
    )


def add_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored summaries with those of further trips."""
    return stored.unionByName(new).groupBy(PICKUP, DROPOFF).agg(
        *[F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES]
    )


def usual_ranges(summaries: DataFrame, reach: float = 3.0, at_least: int = 20) -> DataFrame:
    """Lowest and highest usual value of each measure on a route.

    They lie `reach` times the middle half's width outside it. Routes with fewer than
    `at_least` values have no range.
    """

    def bounds(measure: str) -> list[Column]:
        # Quantiles of a sketch without values would fail.
        enough = F.kll_sketch_get_n_double(measure) >= at_least
        low, high = (F.when(enough, F.kll_sketch_get_quantile_double(measure, F.lit(q))) for q in (0.25, 0.75))
        width = reach * (high - low)
        return [(low - width).alias(f"_{measure}_from"), (high + width).alias(f"_{measure}_to")]

    return summaries.select(PICKUP, DROPOFF, *[b for m in MEASURES for b in bounds(m)])


def implausible_trips(trips: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows with a value outside their route's usual range, identical rows once.

    There is at most one range per pair of areas, so the ranges go to all tasks and
    the trips stay where they are; only the rows found are compared with each other.
    """
    outside = {
        f"{m}_outside": F.coalesce((F.col(c) < F.col(f"_{m}_from")) | (F.col(c) > F.col(f"_{m}_to")), F.lit(False))
        for m, c in MEASURES.items()
    }
    found = trips.join(F.broadcast(ranges), [PICKUP, DROPOFF]).withColumns(outside).filter(" OR ".join(outside))
    return found.select(*trips.columns, *outside).distinct()
