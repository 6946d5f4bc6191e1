"""Whether overworking itself pays: overworkers against similar taxis that rest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import ratio
from fleetpulse.plans.leaderboards import sessions_in_period
from fleetpulse.sources.workspace import checkpointed

TRAITS = ["active_days", "miles_per_trip", "tips_pct_of_fare"]
MEASURES = [*TRAITS, "total_revenue", "revenue_per_active_day"]


def _compared_taxis(earners: DataFrame, sessions: DataFrame, scores: DataFrame, shared: DataFrame) -> DataFrame:
    """Taxis on the leaderboard that worked in the period and have one driver."""
    active = sessions_in_period(sessions).select("taxi_id").distinct()
    overworkers = scores.select("taxi_id", F.lit(True).alias("_scored"))
    return (
        earners.select("taxi_id", *MEASURES)
        .join(active, "taxi_id", "left_semi")
        .join(shared, "taxi_id", "left_anti")
        .join(overworkers, "taxi_id", "left")
        .withColumn("overworks", F.col("_scored").isNotNull())
        .drop("_scored")
    )


def scaled_traits(taxis: DataFrame, traits: list[str]) -> DataFrame:
    """Fill nulls with the trait's mean and add `x_<trait>`: mean 0, deviation 1.

    A trait that is the same for all taxis becomes 0.
    """
    means = taxis.agg(*[F.avg(t).alias(f"_mean_{t}") for t in traits])
    filled = taxis.crossJoin(F.broadcast(means)).withColumns({t: F.coalesce(t, f"_mean_{t}") for t in traits})
    spread = filled.agg(
        *[F.when(F.min(t) < F.max(t), F.stddev_pop(t)).alias(f"_deviation_{t}") for t in traits]
    )
    scaled = {f"x_{t}": F.coalesce((F.col(t) - F.col(f"_mean_{t}")) / F.col(f"_deviation_{t}"), F.lit(0.0)) for t in traits}
    rows = filled.crossJoin(F.broadcast(spread)).withColumns(scaled)
    return rows.drop(*[f"_{k}_{t}" for k in ("mean", "deviation") for t in traits])


def _log_odds(traits: list[str], weights: np.ndarray) -> Column:
    total = F.lit(float(weights[0]))
    for trait, weight in zip(traits, weights[1:], strict=True):
        total = total + F.col(f"x_{trait}") * float(weight)
    return total


def fit_log_odds(taxis: DataFrame, traits: list[str], rounds: int = 50) -> np.ndarray:
    """Intercept and weights of the log-odds that a taxi overworks.

    They minimise half the sum of squared weights minus the log-likelihood. Each
    Newton round is one aggregate over all taxis; only its sums, some twenty
    numbers, reach the driver.
    """
    x = [F.lit(1.0), *[F.col(f"x_{t}") for t in traits]]
    size = len(x)
    penalty = np.diag([0.0] + [1.0] * len(traits))
    weights, step, best = np.zeros(size), np.zeros(size), np.inf
    for _ in range(rounds):
        z = _log_odds(traits, weights + step)
        chance = 1 / (1 + F.exp(-z))
        y = F.col("overworks").cast("double")
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z
        pairs = [(i, j) for i in range(size) for j in range(i, size)]
        sums = taxis.agg(
            F.sum(loss),
            *[F.sum((chance - y) * c) for c in x],
            *[F.sum(chance * (1 - chance) * x[i] * x[j]) for i, j in pairs],
        ).first()
        total = sums[0] + ((weights + step)[1:] ** 2).sum() / 2
        if total > best * (1 + 1e-12):
            step = step / 2
            continue
        weights, best = weights + step, total
        slope = np.array(sums[1 : size + 1]) + penalty @ weights
        curve = penalty.copy()
        for (i, j), value in zip(pairs, sums[size + 1 :], strict=True):
            curve[i, j] += value
            curve[j, i] = curve[i, j]
        step = -np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-10:
            return weights + step
    return weights


def overwork_effect(earners: DataFrame, sessions: DataFrame, scores: DataFrame, shared: DataFrame) -> DataFrame:
    """Traits and revenue of overworkers against resting taxis that resemble them.

    A resting taxi weighs as much as its traits make it likely to overwork, over
    how likely they make it to rest, so that the weighted resting taxis have the
    overworkers' traits. What revenue then still differs is not due to those.
    No rows if either group is empty.
    """
    taxis = checkpointed(scaled_traits(_compared_taxis(earners, sessions, scores, shared), TRAITS))
    groups = {r.overworks for r in taxis.select("overworks").distinct().collect()}
    weights = fit_log_odds(taxis, TRAITS) if len(groups) == 2 else np.zeros(len(TRAITS) + 1)
    odds = F.when(~F.col("overworks"), F.exp(_log_odds(TRAITS, weights)))

    def resting_mean(measure: str) -> Column:
        known = F.when(F.col(measure).isNotNull(), odds)
        return F.sum(F.col(measure) * odds) / F.sum(known)

    means = taxis.agg(
        *[F.avg(F.when(F.col("overworks"), F.col(m))).alias(f"over_{m}") for m in MEASURES],
        *[resting_mean(m).alias(f"rest_{m}") for m in MEASURES],
    )
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"over_{m}").alias("overworker_mean"), F.col(f"rest_{m}").alias("resting_mean")) for m in MEASURES])
    found = means.select(F.inline(rows)).withColumn("ratio", ratio("overworker_mean", "resting_mean"))
    return found if len(groups) == 2 else found.limit(0)
