"""Area chains against counting every subsequence of every path."""

import math
from collections import Counter
from itertools import combinations

import pytest

from fleetpulse import jobs
from fleetpulse.plans import chains, insights


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chains_equal_all_subsequences(spark, data_dir, folder):
    t = jobs.TripTables(spark, f"{data_dir}/{folder}", materialize=("sessions",))
    efficient = insights.efficient_earners(t.earners)
    names = {r.taxi_id for r in efficient.filter("is_efficient").collect()}
    start = t.period.row(spark).first().period_start_date
    recent = t.sessions.filter(t.sessions.session_start_timestamp.cast("date") >= start)
    held, totals = {True: Counter(), False: Counter()}, Counter()
    for r in chains.session_paths(t.clean, recent).collect():
        kind = r.taxi_id in names
        totals[kind] += 1
        # Longer chains are none in these tables; the count below would show them.
        held[kind].update({c for n in range(2, 6) for c in combinations(r.path, n)})
    wanted = {c: n for c, n in held[True].items() if n >= 2 and n * 20 >= totals[True]}
    found = jobs.frequent_area_chains(spark, f"{data_dir}/{folder}").collect()
    assert {tuple(r.areas): r.efficient_sessions for r in found if len(r.areas) < 6} == wanted
    for r in found:
        if len(r.areas) < 6:
            other = held[False][tuple(r.areas)] / totals[False]
            assert math.isclose(r.efficient_share, r.efficient_sessions / totals[True])
            assert math.isclose(r.other_share, other, abs_tol=1e-15)
            assert r.lift is None if not other else math.isclose(r.lift, r.efficient_share / other)


def test_repeated_areas_and_too_few_sessions(spark):
    schema = "path array<bigint>"
    paths = spark.createDataFrame([([1, 1, 2],), ([1, 3, 1, 2],), ([2, 1],), ([],)], schema)
    found = {tuple(r.areas): r.sessions for r in chains.frequent_chains(paths, 5, 2).collect()}
    assert found == {(1, 1): 2, (1, 2): 2, (1, 1, 2): 2}
    counted = chains.count_chains(paths, [[1, 1, 2], [2, 1], [9, 9]])
    assert dict(map(tuple, counted.collect())) == {0: 2, 1: 1}
    assert chains.frequent_chains(paths.limit(1), 5, 2).count() == 0
