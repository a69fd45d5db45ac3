"""Monitoring and cleaning of the raw readings feed.

All of these aggregate before they shuffle (partial aggregation), so the
busiest tag, which may hold a large share of the rows, is collapsed in each
task before any data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagcalc.functions.exprs import day_of, finite_or_null, midnight
from tagcalc.operators.catalog import CALC_CLASS, operand_items
from tagcalc.operators.daily import daily_values

_DAY_SECONDS = 86400


def _late(readings_ts="ts", received="received_at"):
    """received_at more than 24 hours after ts."""
    return F.col(received) > F.col(readings_ts) + F.expr("INTERVAL 24 HOURS")


def daily_reading_stats(readings: DataFrame) -> DataFrame:
    """Per (tag, day): rows, NULLs, non-finite values, finite range, late
    arrivals and exact copies.

    Columns: tag, day, rows, nulls, nonfinite, low, high, late, copies.
    """
    v = F.col("value")
    fin = finite_or_null(v)
    # Exact copies: rows minus distinct rows, counted per group of identical
    # rows first so that no group of the day is collected in one task.
    per_row = readings.groupBy("tag", "ts", "value", "received_at").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("tag", day_of(F.col("ts")).alias("day")).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(v.isNotNull() & fin.isNull(), F.col("n")).otherwise(0)).alias("nonfinite"),
        F.min(fin).alias("low"),
        F.max(fin).alias("high"),
        F.sum(F.when(_late(), F.col("n")).otherwise(0)).alias("late"),
        F.sum(F.col("n") - 1).alias("copies"),
    )


def tag_day_coverage(readings: DataFrame) -> DataFrame:
    """Per tag: first and last day, active days, gap days, longest gap and
    days whose daily value is NULL.

    Columns: tag, first_day, last_day, active_days, gap_days, longest_gap,
    null_days.
    """
    daily = readings.groupBy("tag", day_of(F.col("ts")).alias("day")).agg(
        F.max(finite_or_null(F.col("value"))).alias("value")
    )
    w = Window.partitionBy("tag").orderBy("day")
    gaps = daily.withColumn(
        "gap", F.coalesce(F.datediff("day", F.lag("day").over(w)) - 1, F.lit(0))
    )
    return gaps.groupBy("tag").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.sum("gap").cast("int").alias("gap_days"),
        F.max("gap").cast("int").alias("longest_gap"),
        F.count(F.when(F.col("value").isNull(), 1)).cast("int").alias("null_days"),
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per (tag, ts): the latest-arriving reading wins, the largest
    value among ties (NULL last); NaN and infinities become NULL.

    A max over a struct ordered (received_at, value-present, value) picks
    the winner in one partially aggregated pass, with no sort per group.
    Columns: tag, ts, value, received_at, copies.
    """
    v = F.col("value")
    key = F.struct(
        F.col("received_at").alias("r"),
        v.isNotNull().alias("has"),
        F.coalesce(v, F.lit(0.0)).alias("v"),
        v.alias("value"),
    )
    best = readings.groupBy("tag", "ts").agg(F.max(key).alias("w"), F.count(F.lit(1)).alias("copies"))
    return best.select(
        "tag",
        "ts",
        finite_or_null(F.col("w.value")).alias("value"),
        F.col("w.r").alias("received_at"),
        "copies",
    )


def late_readings(readings: DataFrame) -> DataFrame:
    """Readings received more than 24 hours after ts, per tag and arrival day.

    Columns: tag, arrival_day, late, oldest_day, max_delay_hours.
    """
    # Zone-free difference of two timestamp_ntz values, in hours.
    delay_h = F.expr("timestampdiff(MICROSECOND, ts, received_at)") / 3.6e9
    return (
        readings.where(_late())
        .groupBy("tag", day_of(F.col("received_at")).alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("late"),
            F.min(day_of(F.col("ts"))).alias("oldest_day"),
            F.max(delay_h).alias("max_delay_hours"),
        )
    )


def nonfinite_readings(readings: DataFrame, limit: float = 1e11) -> DataFrame:
    """Readings whose value is NaN, infinite or beyond +-limit.

    Columns: tag, ts, value, received_at, kind.
    """
    v = F.col("value")
    kind = (
        F.when(F.isnan(v), "nan")
        .when(F.abs(v) == float("inf"), "infinite")
        .when(F.abs(v) > F.lit(limit), "too_large")
    )
    return readings.select("tag", "ts", "value", "received_at", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )


def _distinct_catalog_tags(tags: DataFrame) -> DataFrame:
    return tags.select(F.col("tag").alias("catalog_tag")).distinct()


def _norm(c):
    return F.lower(F.trim(c))


def orphan_readings(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Reading tags without an exact catalog entry, with counts and a near
    match (equal after trimming spaces and ignoring case) when unique.

    Columns: tag, readings, first_ts, last_ts, near_tag.
    """
    per_tag = readings.groupBy("tag").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    cat = _distinct_catalog_tags(tags)
    orphans = per_tag.join(cat, per_tag["tag"] == cat["catalog_tag"], "left_anti")
    near = (
        cat.groupBy(_norm(F.col("catalog_tag")).alias("_norm"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("catalog_tag").alias("_near"))
        .select("_norm", F.when(F.col("_n") == 1, F.col("_near")).alias("near_tag"))
    )
    return (
        orphans.withColumn("_norm", _norm(F.col("tag")))
        .join(near, "_norm", "left")
        .select("tag", "readings", "first_ts", "last_ts", "near_tag")
    )


def tag_text_variants(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Reading tags with no exact catalog match that equal a catalog tag
    after trimming spaces and lower-casing.

    Columns: reading_tag, catalog_tag, readings.
    """
    per_tag = readings.groupBy(F.col("tag").alias("reading_tag")).agg(F.count(F.lit(1)).alias("readings"))
    cat = _distinct_catalog_tags(tags)
    unmatched = per_tag.join(cat, per_tag["reading_tag"] == cat["catalog_tag"], "left_anti")
    return (
        unmatched.withColumn("_norm", _norm(F.col("reading_tag")))
        .join(cat.withColumn("_norm", _norm(F.col("catalog_tag"))), "_norm")
        .select("reading_tag", "catalog_tag", "readings")
    )


def top_busy_tags(readings: DataFrame, k: int = 20) -> DataFrame:
    """The k tags with the most readings, ranked by count then tag.

    Columns: rank, tag, readings, share.
    """
    per_tag = readings.groupBy("tag").agg(F.count(F.lit(1)).alias("readings"))
    # The table's row count, evaluated once as a scalar subquery.
    total = readings.agg(F.count(F.lit(1))).scalar()
    top = per_tag.orderBy(F.col("readings").desc(), F.col("tag").asc()).limit(k)
    w = Window.orderBy(F.col("readings").desc(), F.col("tag").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "tag",
        "readings",
        (F.col("readings") / total).alias("share"),
    )


def approx_reporting_tags_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting tags per day (HyperLogLog++, relative
    standard deviation `rsd`) and the exact row count.

    Columns: day, tags, readings.
    """
    return readings.groupBy(day_of(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("tag", rsd).cast("double").alias("tags"),
        F.count(F.lit(1)).alias("readings"),
    )


def thin_old_readings(readings: DataFrame, before: str) -> DataFrame:
    """The readings with those dated before `before` replaced by one a tag and
    day: the day's peak at midnight, with the latest arrival.  Daily values,
    and so all calculations, stay the same.

    Columns: tag, ts, value, received_at.
    """
    limit = F.to_timestamp_ntz(F.lit(before))
    old = readings.where(F.col("ts") < limit).groupBy("tag", day_of(F.col("ts")).alias("day")).agg(
        F.max(finite_or_null(F.col("value"))).alias("value"), F.max("received_at").alias("received_at")
    )
    recent = readings.where(F.col("ts") >= limit).select("tag", "ts", "value", "received_at")
    return recent.unionByName(old.select("tag", midnight(F.col("day")).alias("ts"), "value", "received_at"))


def repair_reading_tags(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """The readings with tags that differ from exactly one catalog tag only in
    case or outer spaces spelt as in the catalog.  All others stay.

    Columns: tag, ts, value, received_at, received_tag.
    """
    spellings = tags.groupBy(_norm(F.col("tag")).alias("_norm")).agg(F.collect_set("tag").alias("_tags"))
    listed = F.array_contains("_tags", F.col("received_tag"))
    tag = F.when(~listed & (F.size("_tags") == 1), F.col("_tags")[0]).otherwise(F.col("received_tag"))
    received = readings.withColumnRenamed("tag", "received_tag").withColumn("_norm", _norm(F.col("received_tag")))
    return received.join(spellings, "_norm", "left").select(tag.alias("tag"), "ts", "value", "received_at", "received_tag")


def operand_value_outliers(readings: DataFrame, tags: DataFrame, k: float = 3.0) -> DataFrame:
    """Daily operand values more than `k` interquartile ranges outside the
    quartiles of the tag's daily values.

    Columns: tag, day, value, low, high, calculations (that list the operand).
    """
    listed = operand_items(tags.where(F.col("tag_class") == CALC_CLASS))
    used = listed.groupBy("tag").agg(F.count_distinct("calc_tag").alias("calculations"))
    days = daily_values(readings).where("value is not null").join(used, "tag")
    # A window holds one tag's days, not its readings.
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(Window.partitionBy("tag"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    rows = days.withColumn("_q", quartiles).withColumns({"low": q1 - k * (q3 - q1), "high": q3 + k * (q3 - q1), "_slack": 1e-9 * F.greatest(F.abs(q1), F.abs(q3))})
    outside = (F.col("value") < F.col("low") - F.col("_slack")) | (F.col("value") > F.col("high") + F.col("_slack"))
    return rows.where(outside).select("tag", "day", "value", "low", "high", "calculations")
