"""Skew-safe building blocks equal their plain single-window definitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ticketflow.operators import common
from ticketflow.operators.commandlog import prior_max


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: one group holds most rows, others are small; ties in the
    # ordering column are broken by the unique id.
    rnd = random.Random(7)
    rows = []
    for i in range(1, 1201):
        g = 1 if i % 3 else rnd.randint(2, 40)
        rows.append((i, g, rnd.randint(0, 50), rnd.choice([None, "a", "b", "c"])))
    return spark.createDataFrame(rows, "id long, g long, t long, v string")


def test_number_within_matches_window(skewed, many_ranges):
    got = common.number_within(skewed, "g", (("t", True), ("id", True)))
    want = skewed.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("t").desc(), F.col("id").desc())).cast("int"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_rows_of_one_minute_are_spread_evenly(spark, many_ranges):
    minute = spark.range(8000).select(F.lit(1).alias("g"), F.lit(0).alias("t"), "id")
    sizes = [r["count"] for r in common.even_ranges(minute, F.col("g"), F.col("t"), F.col("id")).groupBy("_slice").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2000


def test_rows_without_a_group_are_numbered_together(spark, many_ranges):
    rows = spark.range(500).select(F.lit(None).cast("long").alias("g"), "id")
    got = common.number_within(rows, "g", (("id", False),))
    assert got.where("position != id + 1").count() == 0


def test_last_before_matches_window(skewed, many_ranges):
    got = common.last_before(skewed, "g", ["id"], ["v"])
    want = skewed.withColumn("v_before", F.last("v", ignorenulls=True).over(
        Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_top_k_within_matches_window(skewed, many_ranges):
    got = common.top_k_within(skewed, "g", [F.col("t").desc(), F.col("id").desc()], 3,
                              salt_by="id", salts=5)
    want = (skewed.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("t").desc(), F.col("id").desc())))
        .where("position <= 3"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_dense_number_matches_row_number(skewed, many_ranges):
    got = common.dense_number(skewed, ["id"], F.lit(100), name="n")
    want = skewed.withColumn("n", (F.row_number().over(Window.orderBy("id")) + 100).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_prior_max_matches_window(skewed, many_ranges):
    got = prior_max(skewed, "id", "t", "prior")
    want = skewed.withColumn("prior", F.max("t").over(
        Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
