"""Alignment of each calculation's operands on its days.

Gap filling does not expand every reading to every day of its
calculation: the readings are first reduced to daily values, joined once to the (small) operand table, and grouped per
(calc_tag, day) into a map from operand tag to value.  The NULL-filled grid
is then read off that map against the calculation's operand list, so no
readings x days product is ever built and no join with the daily values
is repeated.

Shuffles: daily aggregation on (tag, day); the join to the operands (a
broadcast when adaptive execution sees a small operand table, a sort-merge
join otherwise); one grouping on (calc_tag, day).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcalc.operators.catalog import calc_operands, simple_definitions
from tagcalc.operators.daily import daily_values, reading_window


def reporting_tags(daily: DataFrame) -> DataFrame:
    """Tags with at least one reading (a NULL value counts)."""
    return daily.select("tag").distinct()


def kept_operands(operands: DataFrame, daily: DataFrame) -> DataFrame:
    """Operands that have any reading; the others are dropped."""
    return operands.join(reporting_tags(daily), "tag", "left_semi")


@dataclass
class CalcDays:
    """Per-(calc_tag, day) operand values of a set of definitions.

    info: calc_tag, calc_type, kept (array<struct<pos, tag>> by pos), n_kept
    days: calc_tag, day, vals (map<tag, value> of the operands reporting that day)
    """

    info: DataFrame
    days: DataFrame

    def groups(self) -> DataFrame:
        """calc_tag, calc_type, day, ops: every kept operand's (pos, value) in
        ascending pos, NULL where it has no value that day."""
        ops = F.transform(
            F.col("kept"),
            lambda k: F.struct(
                k["pos"].alias("pos"), F.try_element_at(F.col("vals"), k["tag"]).alias("value")
            ),
        )
        return self.days.join(self.info, "calc_tag").select(
            "calc_tag", "calc_type", "day", ops.alias("ops")
        )

    def grid(self) -> DataFrame:
        """The aligned grid: one row per (calc_tag, kept operand, day)."""
        cells = F.transform(
            F.col("kept"),
            lambda k: F.struct(
                k["tag"].alias("tag"),
                k["pos"].alias("pos"),
                F.try_element_at(F.col("vals"), k["tag"]).alias("value"),
            ),
        )
        return (
            self.days.join(self.info, "calc_tag")
            .select("calc_tag", "calc_type", "day", F.explode(cells).alias("c"))
            .select("calc_tag", "calc_type", "c.tag", "c.pos", "day", "c.value")
        )


def calc_days(
    defs: DataFrame,
    daily: DataFrame,
    drop_silent: bool = True,
    reporting: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> CalcDays:
    """Operand values per calculation and day for definitions (tag, calc_type,
    params).  With `drop_silent`, operands that never report are dropped;
    otherwise they stay, NULL on every day.

    Which operands report is read off the grouped operand values, whose
    shuffle is reused, so the readings are scanned and shuffled once.  An incremental
    caller passes `pairs` (calc_tag, day) to compute only those days, and
    then `reporting` (tag) for the tags that report anywhere in history.
    """
    operands = calc_operands(defs, ["calc_type"])
    joined = daily.join(operands.select("calc_tag", "tag"), "tag")
    if pairs is not None:
        if drop_silent and reporting is None:
            raise ValueError("restricting to pairs needs the reporting tags of all history")
        joined = joined.join(pairs, ["calc_tag", "day"], "left_semi")
    days = joined.groupBy("calc_tag", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias("vals")
    )
    if drop_silent:
        if reporting is not None:
            operands = operands.join(reporting.select("tag").distinct(), "tag", "left_semi")
        else:
            present = days.select("calc_tag", F.explode(F.map_keys("vals")).alias("tag")).distinct()
            operands = operands.join(present, ["calc_tag", "tag"], "left_semi")
    info = operands.groupBy("calc_tag", "calc_type").agg(
        F.array_sort(F.collect_list(F.struct("pos", "tag"))).alias("kept"),
        F.count(F.lit(1)).cast("int").alias("n_kept"),
    )
    return CalcDays(info, days)


def simple_calc_days(tags: DataFrame, readings: DataFrame) -> CalcDays:
    return calc_days(simple_definitions(tags), daily_values(readings))


def day_spine(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Days of each simple calculation: those on which an operand reports.

    Columns: calc_tag, day.
    """
    return simple_calc_days(tags, readings).days.select("calc_tag", "day")


def align_operands(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Gap-filled grid of the simple calculations.

    Columns: calc_tag, calc_type, tag, pos, day, value.
    """
    return simple_calc_days(tags, readings).grid()


def align_operands_null_fill(
    tags: DataFrame, readings: DataFrame, from_day: str, to_day: str
) -> DataFrame:
    """Gap-filled grid over a date window that keeps silent operands as NULL.

    Only readings dated in [from_day, to_day] count, so results do not
    depend on history outside the window.
    """
    daily = daily_values(reading_window(readings, from_day, to_day))
    return calc_days(simple_definitions(tags), daily, drop_silent=False).grid()


def calc_groups(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Per simple calculation and day: ops in written order, head and n.

    Columns: calc_tag, calc_type, day, ops, head, n.
    """
    g = simple_calc_days(tags, readings).groups()
    return g.select(
        "calc_tag",
        "calc_type",
        "day",
        "ops",
        F.col("ops")[0]["value"].alias("head"),
        F.size("ops").alias("n"),
    )


def missing_operand_days(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Calculation days on which some kept operand has no value.

    Columns: calc_tag, day, missing, present.
    """
    g = simple_calc_days(tags, readings).groups()
    missing = F.size(F.filter("ops", lambda o: o["value"].isNull()))
    return (
        g.select("calc_tag", "day", missing.alias("missing"), (F.size("ops") - missing).alias("present"))
        .where(F.col("missing") > 0)
        .select("calc_tag", "day", F.col("missing").cast("int"), F.col("present").cast("int"))
    )


def bad_denominator_days(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Days of '/' calculations whose divisors include a NULL or a zero.

    Columns: calc_tag, day, zero_divisors, null_divisors.
    """
    defs = simple_definitions(tags).where(F.col("calc_type") == "/")
    g = calc_days(defs, daily_values(readings)).groups()
    divisors = F.filter("ops", lambda o, i: i > 0)
    zeros = F.size(F.filter(divisors, lambda o: o["value"] == 0.0))
    nulls = F.size(F.filter(divisors, lambda o: o["value"].isNull()))
    return (
        g.select("calc_tag", "day", zeros.cast("int").alias("zero_divisors"), nulls.cast("int").alias("null_divisors"))
        .where((F.col("zero_divisors") > 0) | (F.col("null_divisors") > 0))
    )


def operand_coverage(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Completeness of each simple calculation's inputs across its days.

    Columns: calc_tag, days, complete_days, kept_operands, dropped_operands,
    first_day, last_day.
    """
    defs = simple_definitions(tags)
    daily = daily_values(readings)
    cd = calc_days(defs, daily)
    g = cd.groups()
    complete = ~F.exists("ops", lambda o: o["value"].isNull())
    per_calc = g.groupBy("calc_tag").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.count(F.when(complete, 1)).cast("int").alias("complete_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    kept = cd.info.select("calc_tag", F.explode("kept.tag").alias("tag"))
    dropped = (
        calc_operands(defs).join(kept, ["calc_tag", "tag"], "left_anti")
        .groupBy("calc_tag")
        .agg(F.count(F.lit(1)).cast("int").alias("dropped_operands"))
    )
    return (
        per_calc.join(cd.info.select("calc_tag", F.col("n_kept").alias("kept_operands")), "calc_tag")
        .join(dropped, "calc_tag", "left")
        .select(
            "calc_tag",
            "days",
            "complete_days",
            "kept_operands",
            F.coalesce("dropped_operands", F.lit(0)).alias("dropped_operands"),
            "first_day",
            "last_day",
        )
    )
