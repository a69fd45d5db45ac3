"""Catalog operators: definitions per path, conflicts, routing and operands.

The catalog is small next to the readings, but nothing here assumes it fits
on one machine: every step is a grouping or a join that Spark partitions.
Tags are compared exactly (case, spaces and Unicode form all matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcalc.functions.exprs import split_items, trim_spaces

DEFINITION_COLUMNS = ["tag", "tag_class", "calc_type", "params", "formula"]

# Class that marks a derived series; compared exactly.
CALC_CLASS = "Calc"
# Type that sends a calculation down the formula path.
CUSTOM_TYPE = "Custom"


def is_calc(df: DataFrame | None = None):
    return F.col("tag_class") == F.lit(CALC_CLASS)


def simple_rows():
    """Rows the simple path runs: class exactly 'Calc' and no formula."""
    return (F.col("tag_class") == CALC_CLASS) & F.col("formula").isNull()


def formula_rows():
    """Rows the formula path evaluates: 'Calc', type 'Custom', a formula."""
    return (
        (F.col("tag_class") == CALC_CLASS)
        & (F.col("calc_type") == CUSTOM_TYPE)
        & F.col("formula").isNotNull()
    )


def distinct_definitions(tags: DataFrame) -> DataFrame:
    """Catalog rows with exact copies collapsed (NULL equals NULL)."""
    return tags.select(*DEFINITION_COLUMNS).distinct()


def _single_definitions(rows: DataFrame) -> DataFrame:
    """One row per tag whose rows are all identical; conflicting tags drop out.

    A single grouping by tag counts distinct definitions and keeps one of
    them, so copies and conflicts are settled in one shuffle.
    """
    d = F.struct(*[F.col(c) for c in DEFINITION_COLUMNS[1:]])
    return (
        rows.groupBy("tag")
        .agg(F.count_distinct(d).alias("_defs"), F.any_value(d).alias("_d"))
        .where(F.col("_defs") == 1)
        .select("tag", *[F.col(f"_d.{c}").alias(c) for c in DEFINITION_COLUMNS[1:]])
    )


def simple_definitions(tags: DataFrame) -> DataFrame:
    """Definitions of the simple path: one row per calc tag.

    Columns: tag, calc_type, params.
    """
    return _single_definitions(tags.where(simple_rows())).select("tag", "calc_type", "params")


def formula_definitions(tags: DataFrame) -> DataFrame:
    """Definitions of the formula path: one row per calc tag.

    Columns: tag, params, formula_compact (the formula with every U+0020
    removed and nothing else changed).
    """
    return _single_definitions(tags.where(formula_rows())).select(
        "tag", "params", F.replace(F.col("formula"), F.lit(" "), F.lit("")).alias("formula_compact")
    )


def catalog_conflicts(tags: DataFrame) -> DataFrame:
    """Every distinct definition of each tag that is defined in more than one way.

    Columns: tag, tag_class, calc_type, params, formula, copies.
    """
    defs = tags.groupBy(*DEFINITION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    multi = defs.groupBy("tag").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("tag")
    return defs.join(multi, "tag", "left_semi")


def load_tag_catalog(tags: DataFrame) -> DataFrame:
    """Validated catalog: one row per tag with the path it takes.

    route is 'conflict' (two or more different rows; definition columns
    NULL), 'simple', 'formula', 'ignored' (class 'Calc' but neither path,
    such as a simple type with formula ''), or 'input' for any other class.
    """
    d = F.struct(*[F.col(c) for c in DEFINITION_COLUMNS[1:]])
    grouped = tags.groupBy("tag").agg(
        F.count_distinct(d).alias("_defs"), F.any_value(d).alias("_d")
    )
    conflict = F.col("_defs") > 1
    cols = [F.when(~conflict, F.col(f"_d.{c}")).alias(c) for c in DEFINITION_COLUMNS[1:]]
    out = grouped.select("tag", "_defs", "_d", *cols)
    route = (
        F.when(conflict, "conflict")
        .when((F.col("tag_class") == CALC_CLASS) & F.col("formula").isNull(), "simple")
        .when(
            (F.col("tag_class") == CALC_CLASS)
            & (F.col("calc_type") == CUSTOM_TYPE)
            & F.col("formula").isNotNull(),
            "formula",
        )
        .when(F.col("tag_class") == CALC_CLASS, "ignored")
        .otherwise("input")
    )
    return out.select(*DEFINITION_COLUMNS, route.alias("route"))


def operand_items(defs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split `params` into (item, pos) rows: pos counts from 1 in written
    order, empty items included in the count; items are trimmed of spaces
    and empty ones dropped.  NULL params give no rows.
    """
    keep = keep or []
    exploded = defs.select(
        F.col("tag").alias("calc_tag"),
        *keep,
        F.posexplode(split_items(F.col("params"))).alias("_i", "_item"),
    )
    return exploded.select(
        "calc_tag", *keep, trim_spaces(F.col("_item")).alias("tag"), (F.col("_i") + 1).alias("pos")
    ).where(F.col("tag") != "")


def calc_operands(defs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Numbered operands of each definition, one row per distinct operand.

    A repeated operand keeps its lowest number.  `keep` carries extra
    definition columns (such as calc_type) through.
    Columns: calc_tag, *keep, tag, pos.
    """
    keep = keep or []
    items = operand_items(defs, keep)
    return items.groupBy("calc_tag", *keep, "tag").agg(F.min("pos").alias("pos"))


def calc_operands_of_catalog(tags: DataFrame) -> DataFrame:
    """Operands of the simple definitions: calc_tag, tag, pos."""
    return calc_operands(simple_definitions(tags)).select("calc_tag", "tag", "pos")
