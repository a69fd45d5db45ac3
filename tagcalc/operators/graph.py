"""Dependency graph between tags, from operand lists and formula names.

Graph walks are iterative joins over the (catalog-sized) edge table: one
join per level of depth, each result checkpointed so that lineage stays
short.  Nothing is collected to the driver except a row count per
iteration to detect convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcalc.operators.catalog import CALC_CLASS, distinct_definitions, operand_items
from tagcalc.operators.formula import NUMBER
from tagcalc.session import cut_lineage

# Names in a formula: maximal runs of characters other than space and
# ( ) + - * /, with a number (exponent sign included) read whole.
_GRAPH_TOKEN = NUMBER + r"(?![^ ()+*/-])|[ ()+*/-]|[^ ()+*/-]+"


def formula_names(formula) -> F.Column:
    toks = F.regexp_extract_all(formula, F.lit(_GRAPH_TOKEN), 0)
    return F.array_distinct(
        F.filter(toks, lambda t: ~t.rlike(r"^[ ()+*/-]$") & ~t.rlike("^" + NUMBER + "$"))
    )


def tag_kinds(tags: DataFrame) -> DataFrame:
    """target, target_kind: 'calc' for a tag with a row of class exactly
    'Calc', 'input' for any other catalog tag."""
    return tags.groupBy(F.col("tag").alias("target")).agg(
        F.when(F.max((F.col("tag_class") == CALC_CLASS).cast("int")) == 1, "calc")
        .otherwise("input")
        .alias("target_kind")
    )


def dependency_edges(tags: DataFrame) -> DataFrame:
    """Which calc tag reads which tag, via its operand list or its formula.

    Columns: calc_tag, target, via, target_kind.
    """
    rows = distinct_definitions(tags).where(F.col("tag_class") == CALC_CLASS)
    by_params = (
        operand_items(rows).select("calc_tag", F.col("tag").alias("target"), F.lit("params").alias("via"))
    )
    by_formula = rows.select(
        F.col("tag").alias("calc_tag"), F.explode(formula_names(F.col("formula"))).alias("target"), F.lit("formula").alias("via")
    )
    edges = by_params.unionByName(by_formula).distinct()
    return edges.join(tag_kinds(tags), "target", "left").select(
        "calc_tag", "target", "via", F.coalesce("target_kind", F.lit("unknown")).alias("target_kind")
    )


def downstream_calculations(tags: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Every calculation reachable from each tag, with the shortest depth.

    A breadth-first walk: each step extends the newest pairs by one edge and
    keeps the pairs not reached before, until no new pair appears.
    Columns: tag, calc_tag, depth.
    """
    edges = edges if edges is not None else dependency_edges(tags)
    step = cut_lineage(edges.select(F.col("target").alias("tag"), "calc_tag").distinct())
    reach = step.withColumn("depth", F.lit(1))
    frontier = reach
    depth = 1
    while True:
        depth += 1
        nxt = (
            frontier.select("tag", F.col("calc_tag").alias("_via"))
            .join(step.select(F.col("tag").alias("_via"), "calc_tag"), "_via")
            .select("tag", "calc_tag")
            .distinct()
            .join(reach, ["tag", "calc_tag"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reach = cut_lineage(reach.unionByName(nxt))
        frontier = nxt
    return reach.select("tag", "calc_tag", F.col("depth").cast("int"))


def dependency_levels(tags: DataFrame) -> DataFrame:
    """Run order of calc tags: level 1 reads only inputs, level k+1 reads a
    calc of level k at most.  Tags on a cycle or downstream of one get a
    NULL level; on_cycle marks those that lie on a cycle themselves.

    Columns: calc_tag, level, on_cycle.
    """
    edges = cut_lineage(dependency_edges(tags))
    calcs = tags.where(F.col("tag_class") == CALC_CLASS).select(F.col("tag").alias("calc_tag")).distinct()
    calc_edges = edges.where(F.col("target_kind") == "calc").select("calc_tag", "target").distinct()
    levels = calcs.join(calc_edges, "calc_tag", "left_anti").withColumn("level", F.lit(1))
    levels = cut_lineage(levels)
    while True:
        pending = calcs.join(levels, "calc_tag", "left_anti")
        scored = (
            calc_edges.join(pending, "calc_tag", "left_semi")
            .join(levels.select(F.col("calc_tag").alias("target"), F.col("level").alias("_tl")), "target", "left")
            .groupBy("calc_tag")
            .agg(
                (F.count("_tl") == F.count(F.lit(1))).alias("_ready"),
                (F.max("_tl") + 1).alias("level"),
            )
            .where("_ready")
            .select("calc_tag", "level")
        )
        scored = cut_lineage(scored)
        if scored.isEmpty():
            break
        levels = cut_lineage(levels.unionByName(scored))
    # A cycle runs only through calcs that got no level, so the walk that
    # finds cycles covers just the edges among those, not the whole graph.
    unleveled = calcs.join(levels, "calc_tag", "left_anti")
    among = edges.join(unleveled, "calc_tag", "left_semi").join(
        unleveled.select(F.col("calc_tag").alias("target")), "target", "left_semi"
    )
    reach = downstream_calculations(tags, among)
    cyclic = reach.where(F.col("tag") == F.col("calc_tag")).select("calc_tag").distinct()
    return (
        calcs.join(levels, "calc_tag", "left")
        .join(cyclic.withColumn("on_cycle", F.lit(True)), "calc_tag", "left")
        .select("calc_tag", F.col("level").cast("int"), F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"))
    )
