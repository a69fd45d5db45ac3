"""Chained calculations against the plain pass-by-pass fixpoint."""

import os

import pytest
from pyspark.sql import functions as F

from tagcalc.operators import simple
from tagcalc.operators.catalog import simple_definitions
from tagcalc.operators.daily import daily_values
from tagcalc.plans import runs
from tests.fixtures import catalog, golden_readings


def _every_pass_in_full(tags, readings):
    """Each pass recomputes every calculation; stop on an equal pass."""
    base = daily_values(readings).cache()
    limit = simple_definitions(tags).count() + 1
    prev = simple.simple_calcs_from_daily(tags, base).cache()
    passes = 1
    while passes < limit:
        extra = prev.select(F.col("calc_tag").alias("tag"), "day", "value")
        daily = base.unionByName(extra).groupBy("tag", "day").agg(F.max("value").alias("value"))
        cur = simple.simple_calcs_from_daily(tags, daily).cache()
        passes += 1
        same = cur.exceptAll(prev).isEmpty() and prev.exceptAll(cur).isEmpty()
        prev = cur
        if same:
            break
    return prev.withColumn("passes", F.lit(passes))


def _check(tags, readings):
    got = runs.chained_calculations(tags, readings)
    want = _every_pass_in_full(tags, readings)
    assert got.count() == got.select("calc_tag", "day").distinct().count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    return got


def test_chain_three_deep_with_a_cycle(spark):
    tags = catalog(
        spark,
        [
            ("X", "+", "A,B"),
            ("Y", "-", "X,C"),
            ("Z", "Sum", "Y,A"),
            ("W", "Sum", "W,C"),  # reads its own results: changes every pass
            ("V", "*", "A,C"),
        ],
    )
    got = _check(tags, golden_readings(spark))
    assert {r.passes for r in got.collect()} == {6}


def test_chain_that_settles(spark):
    tags = catalog(spark, [("X", "+", "A,B"), ("Y", "Sum", "X,C"), ("A", "Sum", "C")])
    got = _check(tags, golden_readings(spark))
    assert {r.passes for r in got.collect()} == {4}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chained_over_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    tags = spark.read.parquet(os.path.join(path, "tag_catalog.parquet"))
    readings = spark.read.parquet(os.path.join(path, "tag_readings.parquet"))
    _check(tags, readings)
