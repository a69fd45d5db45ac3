"""Readings in the plant's standard units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def convert_reading_units(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Convert every reading by the unit its tag reported in when it was taken.

    A tag's few changes of unit travel as one list, so readings are neither
    sorted nor multiplied.  Readings before a tag's first known unit keep their
    value and have no unit.

    Columns: tag, ts, value, received_at, unit.
    """
    change = F.struct("since", "change_id", "unit", "factor", "shift")
    units = changes.groupBy("tag").agg(F.sort_array(F.collect_list(change), asc=False).alias("units"))
    then = F.get(F.filter("units", lambda u: u["since"] <= F.col("ts")), F.lit(0))
    found = readings.join(units, "tag", "left").withColumn("then", then)
    value = F.when(F.col("then").isNull(), F.col("value")).otherwise(F.col("value") * F.col("then.factor") + F.col("then.shift"))
    return found.select("tag", "ts", value.alias("value"), "received_at", "then.unit")
