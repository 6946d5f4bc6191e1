"""Cleaning and taxi-day totals on small made-up rows with known answers."""

from pyspark.sql import functions as F

from fleetpulse.plans import cleaning, daily
from tests.rows import calendar_df, trip, trips_df


def _cleaning_cases(spark):
    rows = [
        trip(key=" k1 ", taxi=" T1 "),
        trip(key="k1"),
        trip(key="k1", fare=11.0),
        trip(key="  "),
        trip(key="k2", taxi=None),
        trip(key="k3", start=None),
        trip(key="k4", trip_seconds=30),
        trip(key="k5", trip_seconds=None),
        trip(key="k6", trip_seconds=31),
        trip(key="k7", fare=None, tips=None, tolls=None, extras=None),
        trip(key="k8", fare=-5.0),
        trip(key="k9", fare=None),
        trip(key="k10", end=None),
        trip(key="\tk11", taxi="T1\t", fare=0.0, tips=0.0, tolls=0.0, extras=0.0),
    ]
    return trips_df(spark, rows)


def test_rows_that_survive_cleaning(spark):
    clean = cleaning.clean_trips(_cleaning_cases(spark))
    got = sorted((r.unique_key, r.taxi_id, r.fare) for r in clean.collect())
    assert got == [
        ("k1", "T1", 10.0),
        ("k1", "T1", 11.0),
        ("k10", "T1", 10.0),
        ("k6", "T1", 10.0),
        ("k9", "T1", 0.0),
    ]


def test_daily_totals_count_keys_but_sum_rows(spark):
    clean = cleaning.clean_trips(_cleaning_cases(spark))
    day = daily.taxi_daily_metrics(clean, calendar_df(spark, [("2023-03-01", " Spring day ")])).collect()
    assert len(day) == 1
    d = day[0]
    assert d.total_trips == 4
    assert d.total_fare == 41.0
    assert d.total_revenue == 51.0
    assert d.revenue_per_trip == 12.75
    assert d.day_of_week == "Wednesday"
    assert (d.is_holiday, d.holiday_name) == (1, "SPRING DAY")
    assert d.last_trip_end_datetime.hour == 8


def test_company_normalisation_and_pick(spark):
    names = {
        " Blue-Line Cab, Inc. ": "BLUELINE CAB INC",
        "12 - Oak Cab": "12  OAK CAB",
        "Cab .": "CAB ",
        "***": "",
        "\tCafé Corner Cabs ": "CAF CORNER CABS",
        None: None,
    }
    rows = [trip(key=f"c{i}", company=name) for i, name in enumerate(names)]
    clean = cleaning.clean_trips(trips_df(spark, rows))
    got = {r.unique_key: r.taxi_company for r in clean.collect()}
    assert sorted(got.values(), key=str) == sorted(names.values(), key=str)
    day = daily.taxi_daily_metrics(clean, calendar_df(spark, [])).collect()[0]
    assert day.taxi_company == ""


def test_repeating_input_rows_changes_nothing(spark, data_dir):
    from fleetpulse.sources.readers import read_trips

    raw = read_trips(spark, f"{data_dir}/odd/taxi_trips.parquet")
    once = cleaning.clean_trips(raw)
    twice = cleaning.clean_trips(raw.unionByName(raw).repartition(7))
    assert once.exceptAll(twice).count() == 0
    assert twice.exceptAll(once).count() == 0


def test_rejection_reasons_cover_every_raw_row(spark):
    raw = _cleaning_cases(spark)
    summary = {r.reason: r.raw_rows for r in cleaning.rejected_trip_summary(raw).collect()}
    assert summary == {
        "kept": 6,
        "blank_unique_key": 1,
        "blank_taxi_id": 1,
        "missing_start": 1,
        "short_trip": 2,
        "no_charge": 3,
    }
    assert sum(summary.values()) == raw.count()


def test_conflicting_keys_name_the_differing_columns(spark):
    clean = cleaning.clean_trips(_cleaning_cases(spark))
    rows = cleaning.conflicting_trip_keys(clean).collect()
    assert [(r.unique_key, r.versions, r.taxi_ids, r.differing_columns) for r in rows] == [
        ("k1", 2, 1, ["fare"])
    ]


def test_raw_checks_compare_keys_as_stored(spark):
    checks = {
        (r.column_name, r.check_name): r.failures
        for r in cleaning.raw_trip_checks(_cleaning_cases(spark)).collect()
    }
    assert checks[("unique_key", "unique")] == 1
    assert checks[("taxi_id", "not_null")] == 1
    assert checks[("trip_seconds", "not_null")] == 1


def test_trip_revenue_ignores_reported_total(spark):
    clean = cleaning.clean_trips(trips_df(spark, [trip(tolls=1.5, extras=1.0)]))
    r = cleaning.trip_revenue(clean).collect()[0]
    assert (r.revenue, r.driver_earnings) == (14.5, 12.0)
    assert clean.select(F.col("trip_total")).first()[0] == 99.0


def test_only_rows_with_a_repeated_key_are_moved(spark):
    # Made-up trips in one partition: k7 comes twice as it is, k9 in two versions.
    keys = [f"k{i}" for i in range(100)] + ["k7", "k9"]
    rows = [trip(k, tips=float(i == 101)) for i, k in enumerate(keys)]
    found = [r.unique_key for r in cleaning.dedupe_rows(cleaning.valid_trips(trips_df(spark, rows).coalesce(1))).collect()]
    assert found[:98] == [k for k in keys if k not in ("k7", "k9")]
    assert sorted(found[98:]) == ["k7", "k9", "k9"]
