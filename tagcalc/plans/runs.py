"""Calculation runs: what a run computes and how results are combined.

These build the rows a run writes; `tagcalc.plans.jobs` writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagcalc.functions.exprs import day_of, midnight
from tagcalc.operators import edits, flags, formula, history, simple
from tagcalc.operators.align import calc_days
from tagcalc.operators.catalog import calc_operands, formula_definitions, simple_definitions
from tagcalc.operators.daily import daily_values
from tagcalc.session import cut_lineage


def simple_results(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Every simple calculation over all history, in the results-table
    layout (tag, ts at midnight, value), NULL results included."""
    return simple.as_sink_rows(simple.simple_calcs(tags, readings))


def formula_results(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Every formula on each of its days: calc_tag, day, value, ordered."""
    return (
        formula.formula_calcs(tags, readings)
        .select("calc_tag", "day", "value")
        .orderBy("calc_tag", "day")
    )


def defined_on_both_paths(tags: DataFrame) -> DataFrame:
    """Tags with a simple and a formula definition: tag."""
    return simple_definitions(tags).join(formula_definitions(tags), "tag", "left_semi").select("tag")


def nightly_rows(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Simple and formula results together, in the results-table layout.

    Daily values are computed once and shared by both paths.  A tag that both
    paths define is in conflict and gives no rows, so (tag, ts) stays unique.
    """
    return rows_from_daily(tags, daily_values(readings))


def rows_from_daily(tags: DataFrame, daily: DataFrame) -> DataFrame:
    """As `nightly_rows`, from one value per tag and day (tag, day, value)."""
    tags = tags.join(defined_on_both_paths(tags), "tag", "left_anti")
    s = simple.simple_calcs_from_daily(tags, daily)
    f = formula.formula_calcs_from_daily(tags, daily).select("calc_tag", "day", "value")
    return simple.as_sink_rows(s.unionByName(f))


def trusted_results(tags: DataFrame, readings: DataFrame, reading_flags: DataFrame) -> DataFrame:
    """As `nightly_rows`, without the values of readings that are flagged bad.

    Columns: tag, ts, value, bad_readings (of the day, over all kept operands).
    """
    daily = cut_lineage(flags.trusted_daily_values(readings, reading_flags))
    definitions = simple_definitions(tags).select("tag", "params").unionByName(formula_definitions(tags).select("tag", "params"))
    bad = daily.where("bad_readings > 0").join(calc_operands(definitions), "tag").groupBy(F.col("calc_tag").alias("tag"), midnight(F.col("day")).alias("ts"))
    results = rows_from_daily(tags, daily.drop("bad_readings")).join(bad.agg(F.sum("bad_readings").alias("bad_readings")), ["tag", "ts"], "left")
    return results.select("tag", "ts", "value", F.coalesce("bad_readings", F.lit(0)).alias("bad_readings"))


def backfill_rows(tags: DataFrame, readings: DataFrame, results: DataFrame) -> DataFrame:
    """Results of simple definitions whose tag has no stored row at all."""
    stored = results.select("tag").distinct()
    new_tags = tags.join(stored, "tag", "left_anti")
    return simple_results(new_tags, readings)


def late_day_results(tags: DataFrame, readings: DataFrame, cutoff: str) -> DataFrame:
    """Simple results for the (calc_tag, day) pairs touched by readings that
    arrived at or after `cutoff`, computed over all readings.

    Only the touched pairs are computed: which operands are kept is read
    from the tags that report anywhere in history (a distinct on `tag`,
    partially aggregated map-side), and the readings are cut to the touched
    dates before the daily peak is taken, so a cutoff close to the present
    shuffles a few days of readings rather than all of history.

    Columns: calc_tag, day, value.
    """
    defs = simple_definitions(tags).where(F.col("calc_type").isin(simple.SIMPLE_TYPES))
    reporting = readings.select("tag").distinct()
    kept = calc_operands(defs).select("calc_tag", "tag").join(reporting, "tag", "left_semi")
    recent = (
        readings.where(F.col("received_at") >= F.to_timestamp_ntz(F.lit(cutoff)))
        .select("tag", day_of(F.col("ts")).alias("day"))
        .distinct()
    )
    touched = recent.join(kept, "tag").select("calc_tag", "day").distinct()
    # One row per calendar date, so the set stays small however much
    # history there is; adaptive execution broadcasts it when it is.
    touched_days = touched.select("day").distinct()
    on_touched_days = readings.join(touched_days, day_of(readings["ts"]) == touched_days["day"], "left_semi")
    cd = calc_days(defs, daily_values(on_touched_days), reporting=reporting, pairs=touched)
    return simple.compute_simple(cd)


def edited_results(tags: DataFrame, edit_log: DataFrame, readings: DataFrame, since: str) -> DataFrame:
    """Full-history simple results of the tags edited at or after `since`,
    using the catalog merged with all edits.  Sink layout."""
    merged = edits.apply_catalog_edits(tags, edit_log).drop("last_edit_id")
    edited = edits.edited_tags(edit_log, since)
    return simple_results(merged.join(edited, "tag", "left_semi"), readings)


def maintained_results(stored: DataFrame, merged: DataFrame, edit_log: DataFrame, readings: DataFrame) -> DataFrame:
    """The results store after a recompute under the `merged` catalog: new
    results win; of the other stored rows (tag, ts, value), those of tags that
    an edit names are gone.

    Columns: tag, ts, value, source ('new' or 'kept').
    """
    kept = stored.join(edit_log.select("tag").distinct(), "tag", "left_anti")
    return history.upsert_results(kept, nightly_rows(merged, readings))


def edit_effects(tags: DataFrame, edit_log: DataFrame, readings: DataFrame) -> DataFrame:
    """Results that differ between the catalog and the catalog merged with its
    edit log.  Only tags that an edit names can differ, so only those are
    computed.

    Columns: tag, ts, change ('added', 'removed', 'changed'), old_value,
    new_value.
    """
    edited = edit_log.select("tag").distinct()
    merged = edits.apply_catalog_edits(tags, edit_log).drop("last_edit_id")
    old = nightly_rows(tags.join(edited, "tag", "left_semi"), readings).select("tag", "ts", F.col("value").alias("old_value"), F.lit(True).alias("_old"))
    new = nightly_rows(merged.join(edited, "tag", "left_semi"), readings).select("tag", "ts", F.col("value").alias("new_value"), F.lit(True).alias("_new"))
    a, b = F.col("old_value"), F.col("new_value")
    differs = (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > 1e-9 * F.greatest(F.lit(1.0), F.abs(a), F.abs(b)), F.lit(False))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(differs, "changed")
    return old.join(new, ["tag", "ts"], "full_outer").select("tag", "ts", change.alias("change"), "old_value", "new_value").where("change is not null")


def dated_results(tags: DataFrame, edit_log: DataFrame, readings: DataFrame) -> DataFrame:
    """Simple results in which every day uses the definitions in force at its
    end.  Each definition that a tag ever had is computed as a calculation of
    its own and gives the days from its edit to the next one.

    Columns: tag, ts, value, edit_id (the edit that set the definition, NULL
    before a tag's first edit).
    """
    by_day = Window.partitionBy("tag").orderBy("since")
    last = F.max_by(F.struct("edit_id", F.lower("op").alias("op"), *edits.EDIT_DEFINITION), F.struct("edited_at", "edit_id"))
    edited = edit_log.groupBy("tag", day_of(F.col("edited_at")).alias("since")).agg(last.alias("e")).withColumn("until", F.lead("since").over(by_day))
    first = edited.groupBy("tag").agg(F.min("since").alias("until"))
    definitions = edited.where(F.col("e.op").isin("insert", "update")).select("tag", "since", "until", "e.edit_id", *[f"e.{c}" for c in edits.EDIT_DEFINITION])
    original = tags.join(first, "tag", "left").select("tag", F.lit(None).cast("date").alias("since"), "until", F.lit(None).cast("bigint").alias("edit_id"), *edits.EDIT_DEFINITION)
    # A name for each definition: its edit, then the tag.
    named = original.unionByName(definitions).withColumn("name", F.concat(F.coalesce(F.col("edit_id").cast("string"), F.lit("")), F.lit(":"), "tag"))
    spans = named.select(F.col("name").alias("calc_tag"), "tag", "since", "until", "edit_id").distinct()
    results = simple.simple_calcs(named.select(F.col("name").alias("tag"), *edits.EDIT_DEFINITION), readings)
    in_force = (F.col("since").isNull() | (F.col("day") >= F.col("since"))) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return results.join(spans, "calc_tag").where(in_force).select("tag", midnight(F.col("day")).alias("ts"), "value", "edit_id")


def _changed_calcs(prev: DataFrame, cur: DataFrame) -> DataFrame:
    """calc_tag of every calculation whose rows differ between two passes
    (a day added, dropped or with another value).  Keys are unique on both
    sides, so one full outer join on (calc_tag, day) finds them."""
    a, b = prev.alias("a"), cur.alias("b")
    joined = a.join(
        b, (F.col("a.calc_tag") == F.col("b.calc_tag")) & (F.col("a.day") == F.col("b.day")), "full_outer"
    )
    differs = F.col("a.calc_tag").isNull() | F.col("b.calc_tag").isNull() | ~F.col("a.value").eqNullSafe(F.col("b.value"))
    return joined.where(differs).select(F.coalesce("a.calc_tag", "b.calc_tag").alias("calc_tag")).distinct()


def chained_calculations(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Simple calculations over readings plus earlier results, pass by pass.

    Pass 1 runs over the readings; pass k+1 over the readings plus pass k's
    results as extra readings (midnight of their day).  The loop stops when
    a pass reproduces the previous one, or after (simple definitions + 1)
    passes.

    Passes are evaluated semi-naively: pass k+1 can differ from pass k only
    for calculations with an operand whose results changed in pass k, so
    only those are recomputed (on all their days, since a first-time
    operand changes which operands are kept).  A pass reads just the daily
    values and current results of those calculations' operands, and the
    result is kept as pass 1 plus a table of the rows recomputed since, so
    the work of later passes follows the size of the change, not of the
    history.

    Columns: calc_tag, day, value, passes.
    """
    base = cut_lineage(daily_values(readings))
    limit = simple_definitions(tags).count() + 1
    operands = calc_operands(simple_definitions(tags)).select("calc_tag", "tag")
    first = cut_lineage(simple.simple_calcs_from_daily(tags, base))
    # Rows of the calculations recomputed after pass 1, and their names.
    redone = first.limit(0)
    redone_calcs = first.select("calc_tag").limit(0)

    def current() -> DataFrame:
        return first.join(redone_calcs, "calc_tag", "left_anti").unionByName(redone)

    # Against an empty pass 0, every calculation with a row has changed.
    changed = first.select("calc_tag").distinct()
    passes = 1
    while passes < limit:
        affected = cut_lineage(
            operands.join(changed.select(F.col("calc_tag").alias("tag")), "tag", "left_semi")
            .select("calc_tag")
            .distinct()
        )
        passes += 1
        if affected.isEmpty():
            break
        needed = operands.join(affected, "calc_tag", "left_semi").select("tag").distinct()
        results = current()
        extra = results.join(needed.select(F.col("tag").alias("calc_tag")), "calc_tag", "left_semi").select(
            F.col("calc_tag").alias("tag"), "day", "value"
        )
        daily = (
            base.join(needed, "tag", "left_semi")
            .unionByName(extra)
            .groupBy("tag", "day")
            .agg(F.max("value").alias("value"))
        )
        affected_tags = tags.join(affected.select(F.col("calc_tag").alias("tag")), "tag", "left_semi")
        fresh = cut_lineage(simple.simple_calcs_from_daily(affected_tags, daily))
        changed = cut_lineage(_changed_calcs(results.join(affected, "calc_tag", "left_semi"), fresh))
        redone = cut_lineage(redone.join(affected, "calc_tag", "left_anti").unionByName(fresh))
        redone_calcs = cut_lineage(redone_calcs.unionByName(affected).distinct())
        if changed.isEmpty():
            break
    return current().withColumn("passes", F.lit(passes))


def as_results_layout(calc_rows: DataFrame) -> DataFrame:
    """calc_tag, day, value -> tag, ts, value."""
    return calc_rows.select(F.col("calc_tag").alias("tag"), midnight(F.col("day")).alias("ts"), "value")
