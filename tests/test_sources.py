"""Readers, the calendar seed and the versioned table store."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.sources.readers import load_holiday_calendar, read_trips
from fleetpulse.sources.schemas import TRIP_SCHEMA
from fleetpulse.sources.store import TableStore, publish_view


def _write_csv(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_calendar_csv_with_quotes_and_crlf(spark, scratch):
    # A made-up seed: header, a quoted comma, padding and Windows line ends.
    text = 'holiday_date,holiday_name\r\n2024-07-04,Independence Day\r\n2024-06-21,"River Day, Observed"\r\n2024-07-15,  Midsummer Holiday \r\n'
    path = _write_csv(scratch, "seed.csv", text)
    cal = load_holiday_calendar(spark, path)
    assert [f.dataType.simpleString() for f in cal.schema.fields] == ["date", "string"]
    names = sorted(r.holiday_name for r in cal.collect())
    assert names == ["  Midsummer Holiday ", "Independence Day", "River Day, Observed"]


def test_repeated_calendar_date_is_refused(spark, scratch):
    text = "holiday_date,holiday_name\n2024-01-01,New Year\n2024-01-01,Another\n"
    path = _write_csv(scratch, "dup.csv", text)
    with pytest.raises(Exception, match="repeats date 2024-01-01"):
        load_holiday_calendar(spark, path).collect()


def test_calendar_parquet_loads_as_stored(spark, data_dir):
    cal = load_holiday_calendar(spark, f"{data_dir}/sf0.01/holiday_calendar.parquet")
    names = {r.holiday_name for r in cal.collect()}
    assert "  Midsummer Holiday " in names and "River Day, Observed" in names


def test_trips_read_with_declared_schema(spark, data_dir):
    raw = read_trips(spark, f"{data_dir}/sf0.001/taxi_trips.parquet")
    assert raw.schema == TRIP_SCHEMA


def test_scan_pushes_filters_and_prunes_columns(spark, data_dir):
    raw = read_trips(spark, f"{data_dir}/sf0.001/taxi_trips.parquet")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        raw.filter(F.col("trip_seconds") > 30).select("taxi_id").explain()
    plan = out.getvalue()
    assert "PushedFilters: [IsNotNull(trip_seconds), GreaterThan(trip_seconds,30)]" in plan
    assert "ReadSchema: struct<taxi_id:string,trip_seconds:bigint>" in plan


def test_store_versions_replace_contents(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    assert store.paths("mart", "t") is None
    store.write(spark.range(3), "mart", "t")
    first = store.paths("mart", "t")
    store.write(spark.range(5), "mart", "t")
    assert store.read("mart", "t").count() == 5
    assert store.paths("mart", "t") != first
    # The earlier version is untouched; readers simply no longer see it.
    assert spark.read.parquet(*first).count() == 3


def test_failed_write_keeps_previous_version(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    store.write(spark.range(4), "mart", "t")
    failing = spark.range(10).select(F.raise_error(F.lit("stop")).alias("x"))
    with pytest.raises(Exception):
        store.write(failing, "mart", "t")
    assert store.read("mart", "t").count() == 4


def test_replacing_parts_leaves_the_others_in_place(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    part = (F.col("id") % 3).cast("string")
    store.commit("mart", "t", store.write_parts(spark.range(9), "mart", "t", part))
    before = set(store.paths("mart", "t"))
    fresh = spark.createDataFrame([(10,)], "id long")
    store.commit("mart", "t", store.write_parts(fresh, "mart", "t", part, replaced=["1", "2"]))
    reader = TableStore(spark, store.root)
    assert sorted(r.id for r in reader.read("mart", "t").collect()) == [0, 3, 6, 10]
    assert [r.id for r in reader.read("mart", "t", ["1"]).collect()] == [10]
    assert reader.read("mart", "t", ["2"]).count() == 0
    assert len(before & set(reader.paths("mart", "t"))) == 1


def test_a_table_in_parts_may_become_empty(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    part = F.col("id").cast("string")
    store.commit("mart", "t", store.write_parts(spark.range(1), "mart", "t", part))
    store.commit("mart", "t", store.write_parts(spark.range(0), "mart", "t", part, replaced=["0"]))
    assert store.read("mart", "t").columns == ["id"] and store.row_count("mart", "t") == 0


def test_publish_view_stores_nothing(spark):
    publish_view(spark.range(2), "two_rows")
    assert spark.table("two_rows").count() == 2


def test_hex_keys_are_stored_in_little_more_than_half_their_length(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    keys = spark.range(0, 20_000, 1, 1).select(F.sha1(F.col("id").cast("string")).alias("key"))
    store.commit("mart", "t", store.write_parts(keys, "mart", "t", F.lit("all")))
    store.write(keys, "mart", "u")
    for folder in [*store.paths("mart", "t"), *store.paths("mart", "u")]:
        size = sum(f.stat().st_size for f in os.scandir(folder) if f.name.endswith(".parquet"))
        assert size < 0.7 * 40 * 20_000
