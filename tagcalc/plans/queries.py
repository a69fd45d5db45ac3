"""One function per query, each taking (spark, tables_dir).

`tables_dir` holds the historian's tables as `<name>.parquet`.  Every
function builds a DataFrame over the whole tables.  Parameterised queries take their parameters as keyword
arguments after the two positional ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcalc.operators import align, catalog, formula, graph, percentiles, readings, simple
from tagcalc.operators.catalog import CALC_CLASS, distinct_definitions, operand_items
from tagcalc.operators.daily import daily_values as _daily_values
from tagcalc.plans import jobs, runs
from tagcalc.session import new_folder
from tagcalc.sources.tables import read_table


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _tags(spark, d):
    return _t(spark, d, "tag_catalog")


def _readings(spark, d):
    return _t(spark, d, "tag_readings")


# ------------------------------------------------------------ readings


def daily_values(spark: SparkSession, d: str) -> DataFrame:
    """Peak reading per tag and day."""
    return _daily_values(_readings(spark, d))


def daily_reading_stats(spark: SparkSession, d: str) -> DataFrame:
    return readings.daily_reading_stats(_readings(spark, d))


def tag_day_coverage(spark: SparkSession, d: str) -> DataFrame:
    return readings.tag_day_coverage(_readings(spark, d))


def dedupe_readings(spark: SparkSession, d: str) -> DataFrame:
    return readings.dedupe_readings(_readings(spark, d))


def late_readings(spark: SparkSession, d: str) -> DataFrame:
    return readings.late_readings(_readings(spark, d))


def nonfinite_readings(spark: SparkSession, d: str, limit: float = 1e11) -> DataFrame:
    return readings.nonfinite_readings(_readings(spark, d), limit)


def orphan_readings(spark: SparkSession, d: str) -> DataFrame:
    return readings.orphan_readings(_readings(spark, d), _tags(spark, d))


def tag_text_variants(spark: SparkSession, d: str) -> DataFrame:
    return readings.tag_text_variants(_readings(spark, d), _tags(spark, d))


def top_busy_tags(spark: SparkSession, d: str, k: int = 20) -> DataFrame:
    return readings.top_busy_tags(_readings(spark, d), k)


def approx_reporting_tags_per_day(spark: SparkSession, d: str) -> DataFrame:
    return readings.approx_reporting_tags_per_day(_readings(spark, d))


# ------------------------------------------------------------- catalog


def simple_definitions(spark: SparkSession, d: str) -> DataFrame:
    return catalog.simple_definitions(_tags(spark, d))


def formula_definitions(spark: SparkSession, d: str) -> DataFrame:
    return catalog.formula_definitions(_tags(spark, d))


def catalog_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return catalog.catalog_conflicts(_tags(spark, d))


def load_tag_catalog(spark: SparkSession, d: str) -> DataFrame:
    return catalog.load_tag_catalog(_tags(spark, d))


def calc_operands(spark: SparkSession, d: str) -> DataFrame:
    return catalog.calc_operands_of_catalog(_tags(spark, d))


def calc_dependency_edges(spark: SparkSession, d: str) -> DataFrame:
    return graph.dependency_edges(_tags(spark, d))


def calc_dependency_levels(spark: SparkSession, d: str) -> DataFrame:
    return graph.dependency_levels(_tags(spark, d))


def downstream_calculations(spark: SparkSession, d: str) -> DataFrame:
    return graph.downstream_calculations(_tags(spark, d))


def ghost_operands(spark: SparkSession, d: str) -> DataFrame:
    """Operands of 'Calc' rows that no reading names exactly."""
    tags = _tags(spark, d)
    rows = distinct_definitions(tags).where(F.col("tag_class") == CALC_CLASS)
    ops = operand_items(rows).select("calc_tag", F.col("tag").alias("operand")).distinct()
    reporting = _readings(spark, d).select(F.col("tag").alias("operand")).distinct()
    ghosts = ops.join(reporting, "operand", "left_anti")
    kinds = tags.groupBy(F.col("tag").alias("operand")).agg(
        F.max((F.col("tag_class") == CALC_CLASS).cast("int")).alias("_calc")
    )
    return ghosts.join(kinds, "operand", "left").select(
        "calc_tag",
        "operand",
        F.col("_calc").isNotNull().alias("in_catalog"),
        F.coalesce(F.col("_calc") == 1, F.lit(False)).alias("is_calc"),
    )


def unused_input_tags(spark: SparkSession, d: str) -> DataFrame:
    """Input tags no calculation lists, or that never report."""
    tags = _tags(spark, d)
    inputs = tags.where(F.col("tag_class") != CALC_CLASS).select("tag").distinct()
    calc_rows = tags.where(F.col("tag_class") == CALC_CLASS)
    used = operand_items(calc_rows).select("tag").distinct().withColumn("used", F.lit(True))
    counts = _readings(spark, d).join(inputs, "tag", "left_semi").groupBy("tag").agg(
        F.count(F.lit(1)).alias("readings")
    )
    out = inputs.join(used, "tag", "left").join(counts, "tag", "left").select(
        "tag", F.coalesce("used", F.lit(False)).alias("used"), F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")
    )
    return out.where(~F.col("used") | (F.col("readings") == 0))


# ----------------------------------------------------------- alignment


def day_spine(spark: SparkSession, d: str) -> DataFrame:
    return align.day_spine(_tags(spark, d), _readings(spark, d))


def align_operands(spark: SparkSession, d: str) -> DataFrame:
    return align.align_operands(_tags(spark, d), _readings(spark, d))


def align_operands_null_fill(spark: SparkSession, d: str, from_day: str, to_day: str) -> DataFrame:
    return align.align_operands_null_fill(_tags(spark, d), _readings(spark, d), from_day, to_day)


def calc_groups(spark: SparkSession, d: str) -> DataFrame:
    return align.calc_groups(_tags(spark, d), _readings(spark, d))


def missing_operand_days(spark: SparkSession, d: str) -> DataFrame:
    return align.missing_operand_days(_tags(spark, d), _readings(spark, d))


def bad_denominator_days(spark: SparkSession, d: str) -> DataFrame:
    return align.bad_denominator_days(_tags(spark, d), _readings(spark, d))


def operand_coverage(spark: SparkSession, d: str) -> DataFrame:
    return align.operand_coverage(_tags(spark, d), _readings(spark, d))


# -------------------------------------------------- simple calculations


def _typed(t: str):
    def run(spark: SparkSession, d: str) -> DataFrame:
        return simple.simple_calcs(_tags(spark, d), _readings(spark, d), [t])

    return run


def calc_add(spark: SparkSession, d: str) -> DataFrame:
    """Strict sums ('+')."""
    return _typed("+")(spark, d)


def calc_sum(spark: SparkSession, d: str) -> DataFrame:
    """Lenient sums ('Sum')."""
    return _typed("Sum")(spark, d)


def calc_subtract(spark: SparkSession, d: str) -> DataFrame:
    """Strict differences ('-')."""
    return _typed("-")(spark, d)


def calc_difference(spark: SparkSession, d: str) -> DataFrame:
    """Lenient differences ('Difference')."""
    return _typed("Difference")(spark, d)


def calc_multiply(spark: SparkSession, d: str) -> DataFrame:
    """Strict products ('*')."""
    return _typed("*")(spark, d)


def calc_product(spark: SparkSession, d: str) -> DataFrame:
    """Lenient products ('Product')."""
    return _typed("Product")(spark, d)


def calc_divide(spark: SparkSession, d: str) -> DataFrame:
    """Ratios ('/')."""
    return _typed("/")(spark, d)


def simple_calcs(spark: SparkSession, d: str) -> DataFrame:
    return simple.simple_calcs(_tags(spark, d), _readings(spark, d))


def simple_calcs_in_range(spark: SparkSession, d: str, from_day: str, to_day: str) -> DataFrame:
    return simple.simple_calcs_in_range(_tags(spark, d), _readings(spark, d), from_day, to_day)


def strict_lenient_gaps(spark: SparkSession, d: str) -> DataFrame:
    return simple.strict_lenient_gaps(_tags(spark, d), _readings(spark, d))


def results_as_sink_rows(spark: SparkSession, d: str) -> DataFrame:
    return simple.as_sink_rows(simple_calcs(spark, d))


def run_simple_calculations(spark: SparkSession, d: str) -> DataFrame:
    """Rows a full simple run appends to the results table."""
    return runs.simple_results(_tags(spark, d), _readings(spark, d))


def chained_calculations(spark: SparkSession, d: str) -> DataFrame:
    return runs.chained_calculations(_tags(spark, d), _readings(spark, d))


# ----------------------------------------------------------- formulas


def formula_tokens(spark: SparkSession, d: str) -> DataFrame:
    return formula.formula_tokens(_tags(spark, d))


def token_counts(spark: SparkSession, d: str) -> DataFrame:
    return formula.token_counts(_tags(spark, d))


def formula_leading_half(spark: SparkSession, d: str) -> DataFrame:
    return formula.formula_leading_half(_tags(spark, d))


def validate_formulas(spark: SparkSession, d: str) -> DataFrame:
    return formula.validate_formulas(_tags(spark, d))


def formula_operand_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return formula.formula_operand_mismatch(_tags(spark, d))


def formula_shapes(spark: SparkSession, d: str) -> DataFrame:
    return formula.formula_shapes(_tags(spark, d))


def render_formulas(spark: SparkSession, d: str) -> DataFrame:
    return formula.render_formulas(_tags(spark, d), _readings(spark, d))


def formula_calcs(spark: SparkSession, d: str) -> DataFrame:
    return formula.formula_calcs(_tags(spark, d), _readings(spark, d))


def formula_calcs_for_tags(spark: SparkSession, d: str, calc_tags: list[str]) -> DataFrame:
    return formula.formula_calcs(_tags(spark, d), _readings(spark, d), calc_tags)


def formula_null_causes(spark: SparkSession, d: str) -> DataFrame:
    return formula.formula_null_causes(_tags(spark, d), _readings(spark, d))


def run_formula_calculations(spark: SparkSession, d: str) -> DataFrame:
    """Formula results ordered by calc_tag, day, returned without storing."""
    return runs.formula_results(_tags(spark, d), _readings(spark, d))


def nightly_calculation_run(spark: SparkSession, d: str) -> DataFrame:
    """Rows a nightly run writes: simple and formula results, sink layout."""
    return runs.nightly_rows(_tags(spark, d), _readings(spark, d))


def convert_reading_units(spark: SparkSession, d: str) -> DataFrame:
    """All readings in standard units, written as a table and read back."""
    return jobs.convert_reading_units(_readings(spark, d), _t(spark, d, "unit_changes"), new_folder(spark))


def reading_percentiles(spark: SparkSession, d: str, from_day: str, to_day: str) -> DataFrame:
    """Percentiles per tag over a range of dates, from stored daily sketches."""
    return percentiles.percentiles_between(jobs.store_daily_sketches(_readings(spark, d), new_folder(spark)), from_day, to_day)


def calculations_over_trusted_readings(spark: SparkSession, d: str) -> DataFrame:
    return runs.trusted_results(_tags(spark, d), _readings(spark, d), _t(spark, d, "reading_flags"))


# ------------------------------------------------------------ landing


# ------------------------------------------------------ results table


def backfill_added_calculations(spark: SparkSession, d: str) -> DataFrame:
    return runs.backfill_rows(_tags(spark, d), _readings(spark, d), _t(spark, d, "calc_history"))


def recompute_late_days(spark: SparkSession, d: str, cutoff: str) -> DataFrame:
    return runs.late_day_results(_tags(spark, d), _readings(spark, d), cutoff)


def recompute_edited_calculations(spark: SparkSession, d: str, since: str) -> DataFrame:
    return runs.edited_results(_tags(spark, d), _t(spark, d, "catalog_edits"), _readings(spark, d), since)


def calculations_by_dated_definition(spark: SparkSession, d: str) -> DataFrame:
    return runs.dated_results(_tags(spark, d), _t(spark, d, "catalog_edits"), _readings(spark, d))


def preview_catalog_edits(spark: SparkSession, d: str) -> DataFrame:
    return runs.edit_effects(_tags(spark, d), _t(spark, d, "catalog_edits"), _readings(spark, d))


def thin_old_readings(spark: SparkSession, d: str, before: str) -> DataFrame:
    return readings.thin_old_readings(_readings(spark, d), before)


def repair_reading_tags(spark: SparkSession, d: str) -> DataFrame:
    return readings.repair_reading_tags(_readings(spark, d), _tags(spark, d))


def operand_value_outliers(spark: SparkSession, d: str, k: float = 3.0) -> DataFrame:
    return readings.operand_value_outliers(_readings(spark, d), _tags(spark, d), k)


# ------------------------------------------------------------- reports


def nightly_run_report(spark: SparkSession, d: str) -> DataFrame:
    """Rows a nightly run writes and definitions it skips, by reason."""
    tags = _tags(spark, d)
    return jobs.run_report(tags, runs.nightly_rows(tags, _readings(spark, d)).groupBy().count())
