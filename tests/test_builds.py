"""Gated builds skip what depends on a failed check; full builds report."""

import os

from fleetpulse.plans import builds
from fleetpulse.sources.readers import load_holiday_calendar, read_trips
from fleetpulse.sources.store import TableStore
from tests.rows import calendar_df, trip, trips_df


def _warehouse(spark, scratch, name):
    return builds.Warehouse(spark, TableStore(spark, os.path.join(scratch, name)))


def test_failed_staging_check_blocks_everything_downstream(spark, scratch, data_dir):
    folder = f"{data_dir}/odd"
    wh = _warehouse(spark, scratch, "gated")
    out = builds.gated_build(
        wh,
        read_trips(spark, f"{folder}/taxi_trips.parquet"),
        load_holiday_calendar(spark, f"{folder}/holiday_calendar.parquet"),
    )
    rows = {r.relation: r for r in out.collect()}
    assert rows["holiday_calendar"].status == "built" and rows["holiday_calendar"].failed_checks == 0
    assert rows["clean_trips"].status == "built" and rows["clean_trips"].failed_checks >= 1
    for name in ["taxi_daily_metrics", "work_sessions", "earner_leaderboard", "overworker_scores", "holiday_impact"]:
        assert (rows[name].status, rows[name].row_count, rows[name].failed_checks) == ("skipped", None, None)
        assert not wh.store.exists(builds.LINEAGE[name][0], name)


def test_clean_inputs_build_every_relation(spark, scratch):
    # Made-up trips: unique keys, known ends, one taxi working across a holiday.
    rows = [
        trip(key=f"k{i}", taxi="T1", start=f"2024-07-{d:02d} {h:02d}:00", end=f"2024-07-{d:02d} {h:02d}:30")
        for i, (d, h) in enumerate([(d, h) for d in range(1, 6) for h in (6, 9, 14)])
    ]
    calendar = calendar_df(spark, [("2024-07-04", "Independence Day")])
    out = builds.gated_build(_warehouse(spark, scratch, "all"), trips_df(spark, rows), calendar)
    got = {r.relation: (r.status, r.failed_checks) for r in out.collect()}
    assert all(status == "built" and failed == 0 for status, failed in got.values()), got
    assert len(got) == 7
