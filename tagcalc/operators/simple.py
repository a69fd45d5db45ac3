"""The seven n-ary calculation types.

Each maps a group's `ops` (every kept operand's (pos, value) in written
order, NULL where it has no value) to one double.  Folds run in written
order with `aggregate`, so floating-point results are repeatable and do not
depend on partitioning.

    '+'           strict sum: NULL if any value is NULL
    'Sum'         sum with NULL read as 0 (all NULL gives 0)
    '-'           strict v1 minus the operands listed after the first place
    'Difference'  v1 minus the other operands, with NULL read as 0
    '*'           strict product: NULL if any value is NULL, even beside 0
    'Product'     product with NULL read as 1 (all NULL gives 1)
    '/'           v1 over the product of the operands listed after the first
                  place: NULL if any value is NULL or the product is 0; divided
                  once, not step by step

v1 is the kept operand with the lowest number, even when it is NULL that
day.  If the operand in the first place was dropped, v1 itself is listed
after the first place, so '-' also subtracts it and '/' also divides by it.
Non-finite results become NULL and -0 becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcalc.functions.exprs import clean_result, midnight
from tagcalc.operators.align import CalcDays, calc_days
from tagcalc.operators.catalog import simple_definitions
from tagcalc.operators.daily import daily_values, reading_window

# The calculation types of the simple path, compared exactly.
SIMPLE_TYPES = ["+", "Sum", "-", "Difference", "*", "Product", "/"]
# Strict type -> its lenient counterpart.
LENIENT_OF = {"+": "Sum", "-": "Difference", "*": "Product"}


def _fold(arr: Column, seed: Column, step) -> Column:
    return F.aggregate(arr, seed, step)


def simple_value(calc_type: Column | str, ops: Column | str = "ops") -> Column:
    """Result of a calculation of the given type over `ops` (not yet cleaned)."""
    ops = F.col(ops) if isinstance(ops, str) else ops
    t = F.lit(calc_type) if isinstance(calc_type, str) else calc_type
    zero, one = F.lit(0.0), F.lit(1.0)
    head = ops[0]["value"]
    others = F.filter(ops, lambda o, i: i > 0)
    after_first = F.filter(ops, lambda o: o["pos"] > 1)
    any_null = F.exists(ops, lambda o: o["value"].isNull())

    def strict(c: Column) -> Column:
        return F.when(~any_null, c)

    return (
        F.when(t == "+", strict(_fold(ops, zero, lambda a, o: a + o["value"])))
        .when(t == "Sum", _fold(ops, zero, lambda a, o: a + F.coalesce(o["value"], zero)))
        .when(t == "-", strict(_fold(after_first, head, lambda a, o: a - o["value"])))
        .when(
            t == "Difference",
            _fold(others, F.coalesce(head, zero), lambda a, o: a - F.coalesce(o["value"], zero)),
        )
        .when(t == "*", strict(_fold(ops, one, lambda a, o: a * o["value"])))
        .when(t == "Product", _fold(ops, one, lambda a, o: a * F.coalesce(o["value"], one)))
        .when(
            t == "/",
            strict(head / F.nullif(_fold(after_first, one, lambda a, o: a * o["value"]), zero)),
        )
    )


def compute_simple(cd: CalcDays) -> DataFrame:
    """calc_tag, day, value for every group of known type."""
    raw = cd.groups().select("calc_tag", "day", simple_value(F.col("calc_type")).alias("_raw"))
    return raw.select("calc_tag", "day", clean_result(F.col("_raw")).alias("value"))


def _typed_definitions(tags: DataFrame, types: list[str] | None) -> DataFrame:
    return simple_definitions(tags).where(F.col("calc_type").isin(types or SIMPLE_TYPES))


def simple_calcs(tags: DataFrame, readings: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Run every simple calculation (or those of `types`) over all history.

    Unknown types give no rows.  Columns: calc_tag, day, value.
    """
    defs = _typed_definitions(tags, types)
    return compute_simple(calc_days(defs, daily_values(readings)))


def simple_calcs_from_daily(
    tags: DataFrame,
    daily: DataFrame,
    reporting: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """As `simple_calcs`, from precomputed daily values (tag, day, value);
    optionally only for (calc_tag, day) `pairs`, given the tags `reporting`
    anywhere in history."""
    cd = calc_days(_typed_definitions(tags, None), daily, reporting=reporting, pairs=pairs)
    return compute_simple(cd)


def simple_calcs_in_range(
    tags: DataFrame, readings: DataFrame, from_day: str, to_day: str
) -> DataFrame:
    """Simple calculations over a date window only.

    Operands that do not report in the window stay in the calculation as
    NULL instead of being dropped, so v1 is always the first listed operand
    and results depend only on readings inside the window.
    """
    daily = daily_values(reading_window(readings, from_day, to_day))
    cd = calc_days(_typed_definitions(tags, None), daily, drop_silent=False)
    return compute_simple(cd)


def strict_lenient_gaps(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Days where a strict result ('+', '-', '*') is NULL but its lenient
    counterpart over the same operands gives a number.

    Columns: calc_tag, day, strict_type, lenient_value.
    """
    defs = _typed_definitions(tags, list(LENIENT_OF))
    g = calc_days(defs, daily_values(readings)).groups()
    lenient_type = F.lit(None).cast("string")
    for strict_t, lenient_t in LENIENT_OF.items():
        lenient_type = F.when(F.col("calc_type") == strict_t, F.lit(lenient_t)).otherwise(lenient_type)
    raw = g.select(
        "calc_tag",
        "day",
        F.col("calc_type").alias("strict_type"),
        simple_value(F.col("calc_type")).alias("_strict"),
        simple_value(lenient_type).alias("_lenient"),
    )
    out = raw.select(
        "calc_tag",
        "day",
        "strict_type",
        clean_result(F.col("_strict")).alias("_strict"),
        clean_result(F.col("_lenient")).alias("lenient_value"),
    )
    return out.where(F.col("_strict").isNull() & F.col("lenient_value").isNotNull()).drop("_strict")


def as_sink_rows(results: DataFrame, tag_col: str = "calc_tag") -> DataFrame:
    """Results in the results-table layout: tag, ts (midnight), value."""
    return results.select(
        F.col(tag_col).alias("tag"), midnight(F.col("day")).alias("ts"), F.col("value")
    )
