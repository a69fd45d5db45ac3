"""Reduction of raw readings to one value per tag and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcalc.functions.exprs import day_of, finite_or_null


def daily_values(readings: DataFrame) -> DataFrame:
    """The day's peak reading per tag.

    One row per (tag, day) with at least one reading; value is the largest
    finite reading, NULL when every reading is NULL, NaN or infinite (the
    day is still listed).  Re-sent copies and corrections are all readings.
    `max` is partially aggregated before the shuffle, so a tag that holds a
    large share of the rows is collapsed map-side and causes no skew.

    Columns: tag, day, value.
    """
    return readings.groupBy(F.col("tag"), day_of(F.col("ts")).alias("day")).agg(
        F.max(finite_or_null(F.col("value"))).alias("value")
    )


def reading_window(readings: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Readings whose date lies in [from_day, to_day]; the bound on `ts` is
    a plain range, so it is pushed into the Parquet scan."""
    lo = F.to_timestamp_ntz(F.lit(from_day))
    hi = F.to_timestamp_ntz(F.date_add(F.to_date(F.lit(to_day)), 1).cast("string"))
    return readings.where((F.col("ts") >= lo) & (F.col("ts") < hi))
