"""Recompute of late-touched days against its plain definition."""

import os

import pytest
from pyspark.sql import functions as F

from tagcalc.functions.exprs import day_of
from tagcalc.operators import simple
from tagcalc.operators.catalog import calc_operands, simple_definitions
from tagcalc.plans import runs

CUTOFF = "2024-06-01 00:00:00"


def _all_then_filter(tags, readings, cutoff):
    """Every simple result over all history, then the touched pairs only."""
    everything = simple.simple_calcs(tags, readings)
    recent = readings.where(F.col("received_at") >= F.to_timestamp_ntz(F.lit(cutoff))).select(
        "tag", day_of(F.col("ts")).alias("day")
    )
    reporting = readings.select("tag").distinct()
    kept = calc_operands(simple_definitions(tags)).join(reporting, "tag", "left_semi")
    touched = recent.join(kept, "tag").select("calc_tag", "day").distinct()
    return everything.join(touched, ["calc_tag", "day"], "left_semi")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_days_equal_full_run_cut_to_touched_pairs(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    tags = spark.read.parquet(os.path.join(path, "tag_catalog.parquet"))
    readings = spark.read.parquet(os.path.join(path, "tag_readings.parquet"))
    got = runs.late_day_results(tags, readings, CUTOFF)
    want = _all_then_filter(tags, readings, CUTOFF)
    assert got.count() == got.select("calc_tag", "day").distinct().count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    assert want.count() > 0 or folder == "odd"
