"""The weighted comparison of overworkers with resting taxis."""

import math

import numpy as np
import pytest

from fleetpulse import jobs
from fleetpulse.plans import effects, operations

SCHEMA = "taxi_id string, active_days long, miles_per_trip double, tips_pct_of_fare double, total_revenue double, revenue_per_active_day double"


def plain_effect(taxis):
    """The same comparison with numpy, minimising by small steps down the slope."""
    over = np.array([t[0] for t in taxis])
    values = np.array([[np.nan if v is None else v for v in t[1:]] for t in taxis], float)
    traits = values[:, :3]
    traits[:] = np.where(np.isnan(traits), np.nanmean(traits, axis=0), traits)
    spread = np.ptp(traits, axis=0)
    x = np.where(spread > 0, (traits - traits.mean(axis=0)) / np.where(spread > 0, traits.std(axis=0), 1), 0)
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(4)
    for _ in range(200_000):
        slope = x.T @ (1 / (1 + np.exp(-x @ w)) - over) + np.array([0, *w[1:]])
        if np.abs(slope).max() < 1e-11:
            break
        w -= slope * 2 / len(x)
    odds = np.exp(x @ w)[~over]
    return [(values[over, i].mean(), (values[~over, i] * odds).sum() / odds.sum()) for i in range(5)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effect_equals_plain_minimisation(spark, data_dir, folder):
    t = jobs.TripTables(spark, f"{data_dir}/{folder}", materialize=("clean", "sessions"))
    parts = t.earners, t.sessions, t.overworkers, operations.overlapping_taxis(t.clean)
    rows = effects._compared_taxis(*parts).select("overworks", *effects.MEASURES).collect()
    found = effects.overwork_effect(*parts).collect()
    if len({r.overworks for r in rows}) < 2:
        assert found == []
        return
    assert [r.measure for r in found] == effects.MEASURES
    for r, (over, rest) in zip(found, plain_effect([tuple(r) for r in rows]), strict=True):
        assert math.isclose(r.overworker_mean, over, rel_tol=1e-9)
        assert math.isclose(r.resting_mean, rest, rel_tol=1e-7)
        assert math.isclose(r.ratio, over / rest, rel_tol=1e-7)


def compare(spark, taxis, overworkers, shared=()):
    """Made-up taxis, all with a session in the period."""
    earners = spark.createDataFrame(taxis, SCHEMA)
    sessions = earners.selectExpr("taxi_id", "TIMESTAMP_NTZ'2023-03-01 08:00' AS session_start_timestamp")
    scores, ids = (spark.createDataFrame([(t,) for t in x], "taxi_id string") for x in (overworkers, shared))
    return [tuple(r) for r in effects.overwork_effect(earners, sessions, scores, ids).collect()]


def test_taxis_with_equal_traits_weigh_the_same(spark):
    taxis = [("a", 10, 2.0, None, 900.0, 90.0), ("b", 10, 2.0, None, 100.0, 10.0), ("c", 10, 2.0, None, 500.0, 50.0)]
    taxis.append(("many drivers", 99, 9.0, 0.5, 9999.0, 999.0))
    found = compare(spark, taxis, ["a"], ["many drivers"])
    assert found[0] == ("active_days", 10.0, 10.0, 1.0)
    assert found[2] == ("tips_pct_of_fare", None, None, None)
    assert [round(x, 9) for x in found[3][1:]] == [900.0, 300.0, 3.0]
    assert compare(spark, taxis, []) == []
    assert compare(spark, taxis[:1], ["a"]) == []
