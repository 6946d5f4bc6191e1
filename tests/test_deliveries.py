"""A later delivery carried through every stored relation, and the dashboard tables."""

import pytest

from fleetpulse import jobs
from fleetpulse.plans import builds, daily
from fleetpulse.sources.store import TableStore
from tests.rows import calendar_df, trip, trips_df


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def warehouse(spark, scratch):
    wh = builds.Warehouse(spark, TableStore(spark, scratch))
    raw = [
        trip("k1", "A"),
        trip("k2", "A", "2023-03-02 08:00", "2023-03-02 08:10"),
        trip("k3", "B", "2023-03-02 09:00", "2023-03-02 09:10"),
    ]
    builds.store_first_build(wh, trips_df(spark, raw), calendar_df(spark, [("2023-03-02", "Spring day")]))
    return wh


# A correction that moves k2 to another day, a late trip and an exact re-send.
DELIVERY = [
    trip("k2", "A", "2023-03-03 08:00", "2023-03-03 08:10"),
    trip("k4", "C", "2023-03-01 10:00", "2023-03-01 10:10"),
    trip("k1", "A"),
    trip("k1", "A"),
]


def test_untouched_parts_keep_their_files(spark, warehouse):
    parted = ["clean_trips", "taxi_daily_metrics", "work_sessions"]

    def folders():
        return {n: set(warehouse.store.paths(builds.LINEAGE[n][0], n)) for n in parted}

    late = trips_df(spark, [trip("k9", "Z", "2023-05-01 08:00", "2023-05-01 08:10")])
    before = folders()
    builds.apply_trip_delivery(warehouse, late)
    after = folders()
    assert all(before[n] <= after[n] and len(after[n] - before[n]) == 1 for n in parted)
    builds.apply_trip_delivery(warehouse, late)
    assert folders() == after


def test_dashboard_stores_five_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = {r.dataset: r.row_count for r in jobs.refresh_dashboard_data(spark, tables).collect()}
    assert len(rows) == 5
    assert rows["top_tip_earners"] == jobs.top_tip_earners(spark, tables).count()
    store = jobs.project_warehouse(spark, tables).store
    assert store.read(builds.DASHBOARD, "holiday_impact").count() == rows["holiday_impact"]
