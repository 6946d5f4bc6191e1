"""Dates on which an area's demand moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import event_date

AREA = "pickup_community_area"
#: Costs this close, relative to the whole series' one, count as equal.
TOLERANCE = 1e-12


def best_cuts(series: np.ndarray, shortest: int) -> list[int]:
    """Starts of the later spans that make a daily series' cost least.

    The cost is the squared deviation of all days from their span's mean, plus, for
    each cut, the mean squared step between neighbouring days times the logarithm of
    the number of days. Spans have `shortest` days or more. Of equal costs the fewest
    cuts win, then the earliest.
    """
    days = len(series)
    if days < 2 * shortest:
        return []
    price = float(np.mean(np.diff(series) ** 2) * np.log(days))
    # Counts less a whole number near their mean keep the sums exact and small.
    level = series - round(float(series.mean()))
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (level, level**2))
    same = TOLERANCE * max(1.0, float(squares[-1]))
    best, cuts = np.full(days + 1, np.inf), [()] * (days + 1)
    for end in range(shortest, days + 1):
        starts = np.array([0, *range(shortest, end - shortest + 1)])
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = spread + np.where(starts > 0, best[starts] + price, 0.0)
        least = costs.min()
        ways = [(*cuts[s], int(s)) if s else () for s in starts[costs <= least + same]]
        best[end], cuts[end] = least, min(ways, key=lambda way: (len(way), way))
    return list(cuts[days])


def demand_change_points(clean: DataFrame, shortest: int = 28) -> DataFrame:
    """One row per area and lasting change of its daily trips, with the levels around it.

    Spark counts the trips; one area's series has one number per day of the data, and
    each is cut in a task of its own. Days without trips count as 0.
    """
    daily = clean.groupBy(AREA, event_date("trip_start_timestamp").alias("day")).agg(
        F.count_distinct("unique_key").alias("trips")
    )
    span = clean.agg(
        F.min(event_date("trip_start_timestamp")).alias("first_day"), F.max(event_date("trip_start_timestamp")).alias("last_day")
    )

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        first = pd.Timestamp(rows["first_day"].iloc[0])
        series = np.zeros((pd.Timestamp(rows["last_day"].iloc[0]) - first).days + 1)
        series[(pd.to_datetime(rows["day"]) - first).dt.days] = rows["trips"]
        edges = [0, *best_cuts(series, shortest), len(series)]
        levels = [series[a:b].mean() for a, b in zip(edges, edges[1:], strict=False)]
        return pd.DataFrame(
            {
                AREA: pd.Series([rows[AREA].iloc[0]] * (len(levels) - 1), dtype="Float64").astype("Int64"),
                # Without a change the column is empty and would else count as numbers.
                "change_date": pd.Series([(first + pd.Timedelta(days=e)).date() for e in edges[1:-1]], dtype="object"),
                "trips_before": levels[:-1],
                "trips_after": levels[1:],
            }
        )

    schema = f"{AREA} bigint, change_date date, trips_before double, trips_after double"
    found = daily.crossJoin(F.broadcast(span)).groupBy(AREA).applyInPandas(cut, schema)
    change = F.try_divide(F.col("trips_after") - F.col("trips_before"), F.col("trips_before"))
    return found.withColumn("pct_change", change)
