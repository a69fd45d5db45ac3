"""Percentiles of readings over any range of dates from stored daily sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcalc.functions.exprs import day_of, finite_or_null

# Keeps ranks within about 0.4% of the readings, however many sketches are merged.
SKETCH_SIZE = 800
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_sketches(readings: DataFrame) -> DataFrame:
    """A quantile sketch of each tag's finite readings of a date, for
    `percentiles_between`.  Store it once and add a day's rows as it ends.

    Columns: tag, day, readings, sketch.
    """
    finite = readings.select("tag", day_of(F.col("ts")).alias("day"), finite_or_null(F.col("value")).alias("value")).where("value is not null")
    return finite.groupBy("tag", "day").agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def percentiles_between(sketches: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Percentiles per tag over the dates from from_day to to_day, both
    included, without a look at the readings.

    Columns: tag, readings (exact), p05, p50, p95.
    """
    days = sketches.where(F.col("day").between(F.to_date(F.lit(from_day)), F.to_date(F.lit(to_day))))
    merged = days.groupBy("tag").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("tag", "readings", *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()])
