"""Distributed ranks give the same ranks as a whole-relation window."""

import contextlib
import io
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.operators.ranking import _salted, _tagged_values, dense_ranks_desc, percent_rank_asc


def _values(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a = None if rng.random() < 0.05 else float(rng.randint(0, 300))  # many ties
        b = rng.choice([0.0, -0.0, 1.5, None, rng.random()])
        rows.append((f"id{i}", a, b))
    return spark.createDataFrame(rows, "id string, a double, b double").repartition(5)


def test_dense_ranks_match_window(spark):
    df = _values(spark)
    got = dense_ranks_desc(df, [("a", "ra"), ("b", "rb")])
    want = df.select(
        "id",
        F.dense_rank().over(Window.orderBy(F.col("a").desc_nulls_last())).cast("int").alias("ra"),
        F.dense_rank().over(Window.orderBy(F.col("b").desc_nulls_last())).cast("int").alias("rb"),
    )
    got = got.select("id", "ra", "rb")
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_percent_rank_matches_window(spark):
    df = _values(spark)
    got = percent_rank_asc(df, "a", "p").select("id", "p")
    want = df.select("id", F.percent_rank().over(Window.orderBy(F.col("a").asc_nulls_first())).alias("p"))
    joined = got.join(want.withColumnRenamed("p", "q"), "id")
    assert joined.count() == df.count()
    assert joined.filter(F.abs(F.col("p") - F.col("q")) > 1e-12).count() == 0


def test_single_row_percentile_is_zero(spark):
    df = spark.createDataFrame([("x", 3.0)], "id string, a double")
    assert percent_rank_asc(df, "a", "p").first().p == 0.0


def test_ranks_never_use_one_partition(spark):
    df = _values(spark, n=500)
    ranked = dense_ranks_desc(df, [("a", "ra")])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ranked.explain()
    assert "SinglePartition" not in out.getvalue()


def test_ranks_within_groups_match_window(spark):
    df = _values(spark, n=900).withColumn("g", F.when(F.rand(3) < 0.9, (F.rand(4) * 4).cast("int"))).cache()
    got = percent_rank_asc(dense_ranks_desc(df, [("a", "ra"), ("b", "rb")], within="g"), "a", "p", within="g")
    groups = Window.partitionBy("g")
    want = df.select(
        "id",
        F.dense_rank().over(groups.orderBy(F.col("a").desc_nulls_last())).alias("ra"),
        F.dense_rank().over(groups.orderBy(F.col("b").desc_nulls_last())).alias("rb"),
        F.percent_rank().over(groups.orderBy(F.col("a").asc_nulls_first())).alias("p"),
    )
    assert sorted(got.select("id", "ra", "rb", "p").collect()) == sorted(want.collect())


def test_a_value_that_most_rows_share_is_joined_under_many_keys(spark):
    df = spark.range(2000).select(F.when(F.col("id") % 3 > 0, 7.0).otherwise(F.col("id") * 1.0).alias("a"))
    salted = _salted(df)
    values = _tagged_values(salted, ["a"], None).filter("_v = 7").first()
    assert values["_n"] == 1333 and bin(values["_salts"] & (2**64 - 1)).count("1") == 64
