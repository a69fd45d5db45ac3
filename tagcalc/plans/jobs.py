"""Jobs that read the tables, run a calculation step and write its output.

Each job takes its input tables as DataFrames and its outputs as paths in
shared storage, and returns the DataFrames it wrote (or a report) so that
callers and tests can check them.  All jobs keep results in one versioned
table (`tagcalc.sources.versions`), each row with the time of its writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagcalc.functions.exprs import day_of
from tagcalc.operators import catalog as cat
from tagcalc.operators import edits, history, percentiles, readings, units
from tagcalc.plans import runs
from tagcalc.session import cut_lineage
from tagcalc.sources import landing, versions
from tagcalc.sources.tables import RESULTS_SCHEMA

CATALOG_SCHEMA = "tag string, tag_class string, calc_type string, params string, formula string"


#: A stored result; `written_at` is NULL in tables taken over from elsewhere.
STORED_SCHEMA = f"{RESULTS_SCHEMA}, written_at timestamp_ntz"


def _stored(spark: SparkSession, results_root: str) -> DataFrame:
    return versions.read_latest(spark, results_root, STORED_SCHEMA)


def _stamped(rows: DataFrame) -> DataFrame:
    """Results with the time of their writing, kept where they have one."""
    before = F.col("written_at") if "written_at" in rows.columns else F.lit(None)
    return rows.select("tag", "ts", "value", F.coalesce(before, F.localtimestamp()).alias("written_at"))


def _rewrite(rows: DataFrame, results_root: str) -> DataFrame:
    """Store `rows` in place of all stored results, and return them."""
    path = versions.write_next(_stamped(rows), results_root)
    return rows.sparkSession.read.schema(RESULTS_SCHEMA).parquet(path)


def newest_results(stored: DataFrame) -> DataFrame:
    """The last written value of each (tag, ts); of those written at one time
    the largest."""
    last = F.max(F.struct("written_at", F.col("value").isNotNull().alias("known"), "value"))
    return stored.groupBy("tag", "ts").agg(last.alias("_last")).select("tag", "ts", F.col("_last.value").alias("value"))


def run_simple_calculations(tags: DataFrame, feed: DataFrame, results_root: str) -> DataFrame:
    """Compute every simple calculation over all history and append the
    rows, NULL results included, to the results table."""
    rows = cut_lineage(runs.simple_results(tags, feed))
    versions.append(_stamped(rows), results_root)
    return rows


def load_tag_catalog(tags: DataFrame, catalog_root: str) -> tuple[DataFrame, DataFrame]:
    """Write the validated catalog as a new version and return it with the
    conflicts report (the run is not failed by conflicts)."""
    validated = cat.load_tag_catalog(tags)
    path = versions.write_next(validated, catalog_root)
    spark = tags.sparkSession
    return spark.read.parquet(path), cat.catalog_conflicts(tags)


def nightly_run(tags: DataFrame, feed: DataFrame, results_root: str) -> DataFrame:
    """Validate the catalog, compute simple and formula results over all
    history, append them to the results table and return the run report:
    rows written and definitions skipped, by reason."""
    written = Observation()
    versions.append(_stamped(runs.nightly_rows(tags, feed).observe(written, F.count(F.lit(1)).alias("count"))), results_root)
    return run_report(tags, tags.sparkSession.createDataFrame([(written.get["count"],)], "count long"))


def run_report(tags: DataFrame, written: DataFrame) -> DataFrame:
    """item, count: rows written (`written`, one row with `count`) and
    definitions skipped by reason.  A tag counts as computed if the run uses a
    definition of it, whatever other rows it has in the catalog."""
    used = cat.simple_definitions(tags).select("tag", "calc_type").unionByName(cat.formula_definitions(tags).select("tag", F.lit("Custom").alias("calc_type")))
    used = used.join(runs.defined_on_both_paths(tags), "tag", "left_anti").select("tag", F.lit(True).alias("used"), F.col("calc_type").alias("used_type"))
    routes = cat.load_tag_catalog(tags).join(used, "tag", "left")
    known = F.col("used_type").isin(["+", "Sum", "-", "Difference", "*", "Product", "/", "Custom"])
    reason = (
        F.when(F.col("used") & F.coalesce(known, F.lit(False)), "computed")
        .when(F.col("used"), "skipped_unknown_type")
        .when(F.col("route") == "conflict", "skipped_conflict")
        .when(F.col("route") == "input", "skipped_not_calc")
        .when(F.col("route") == "ignored", "skipped_no_path")
        .otherwise("skipped_conflict")
    )
    defs = routes.groupBy(reason.alias("item")).agg(F.count(F.lit(1)).alias("count"))
    return written.select(F.lit("rows_written").alias("item"), "count").unionByName(defs)


def upsert_calc_results(history_root: str, tags: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge a fresh simple run into the results table, one row per key, as
    a new version; rerunning with unchanged inputs gives the same rows."""
    spark = tags.sparkSession
    current = _stored(spark, history_root)
    return _rewrite(history.upsert_results(newest_results(current), runs.simple_results(tags, feed)), history_root)


def recompute_late_days(history_root: str, tags: DataFrame, feed: DataFrame, cutoff: str) -> DataFrame:
    """Replace the stored rows of the days touched by late readings."""
    spark = tags.sparkSession
    current = _stored(spark, history_root)
    fresh = cut_lineage(runs.late_day_results(tags, feed, cutoff))
    touched = fresh.select(F.col("calc_tag").alias("tag"), "day")
    kept = current.withColumn("day", day_of(F.col("ts"))).join(touched, ["tag", "day"], "left_anti").drop("day")
    return _rewrite(kept.unionByName(runs.as_results_layout(fresh), allowMissingColumns=True), history_root)


def backfill_added_calculations(history_root: str, tags: DataFrame, feed: DataFrame) -> DataFrame:
    """Append the history of calculations the results table lacks; a rerun
    after the append finds none and adds nothing."""
    stored = _stored(tags.sparkSession, history_root)
    # The new rows are fixed before they are appended to the table they were
    # computed against.
    new_rows = cut_lineage(runs.backfill_rows(tags, feed, stored))
    versions.append(_stamped(new_rows), history_root)
    return new_rows


def recompute_edited_calculations(
    history_root: str, tags: DataFrame, edit_log: DataFrame, feed: DataFrame, since: str
) -> DataFrame:
    """Replace every stored row of the tags edited since `since` with a
    recompute under the merged catalog (tags that now give nothing lose
    their rows)."""
    spark = tags.sparkSession
    current = _stored(spark, history_root)
    edited = edits.edited_tags(edit_log, since)
    fresh = runs.edited_results(tags, edit_log, feed, since)
    kept = current.join(edited, "tag", "left_anti")
    return _rewrite(kept.unionByName(fresh, allowMissingColumns=True), history_root)


def purge_deleted_calculations(history_root: str, edit_log: DataFrame) -> DataFrame:
    """Rewrite the results table without rows of deleted calculations and
    return the rows removed per tag."""
    spark = edit_log.sparkSession
    current = _stored(spark, history_root)
    report = edits.purge_report(current, edit_log)
    _rewrite(edits.purge_deleted_calculations(current, edit_log), history_root)
    return report


def maintain_results_store(
    results_root: str, catalog_root: str, tags: DataFrame, edit_log: DataFrame, feed: DataFrame
) -> DataFrame:
    """Nightly upkeep: write the merged catalog, then replace the results
    store with a recompute under it, keeping stored rows of calculations that
    no edit names.  Both are written as new versions, so a stopped job can
    start again, and a second run gives the same store."""
    spark = tags.sparkSession
    merged = apply_catalog_edits(catalog_root, tags, edit_log)
    current = _stored(spark, results_root)
    return _rewrite(runs.maintained_results(newest_results(current), merged, edit_log, feed), results_root)


def apply_catalog_edits(catalog_root: str, tags: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Write the catalog merged with its edit log as a new version; the edit
    log is only read, and the same edits give the same catalog."""
    merged = edits.apply_catalog_edits(tags, edit_log)
    path = versions.write_next(merged, catalog_root)
    return tags.sparkSession.read.parquet(path)


def ingest_reading_files(lines: DataFrame, readings_path: str, quarantine_path: str) -> DataFrame:
    """Parse landed lines, append accepted rows (tag, ts, value) to the
    readings store, write the quarantine, and return per-file counts."""
    classified = cut_lineage(landing.classify_lines(lines))
    landing.quarantine(classified).write.mode("append").parquet(quarantine_path)
    landing.accepted_readings(classified).select("tag", "ts", "value").write.mode("append").parquet(readings_path)
    return landing.file_counts(classified)


def thin_old_readings(feed: DataFrame, readings_root: str, before: str) -> DataFrame:
    """Write the readings store with one peak per tag and day before a date as
    a new version; the store it was read from stays until that is complete."""
    return feed.sparkSession.read.parquet(versions.write_next(readings.thin_old_readings(feed, before), readings_root))


def repair_reading_tags(feed: DataFrame, tags: DataFrame, readings_root: str) -> DataFrame:
    """Write the readings store with misspelt tags repaired as a new version."""
    return feed.sparkSession.read.parquet(versions.write_next(readings.repair_reading_tags(feed, tags), readings_root))


def convert_reading_units(feed: DataFrame, unit_changes: DataFrame, converted_root: str) -> DataFrame:
    """Write all readings in standard units as a new version of their own table."""
    return feed.sparkSession.read.parquet(versions.write_next(units.convert_reading_units(feed, unit_changes), converted_root))


def store_daily_sketches(feed: DataFrame, sketches_root: str) -> DataFrame:
    """Write the sketches that answer percentiles over any range of dates."""
    return feed.sparkSession.read.parquet(versions.write_next(percentiles.daily_sketches(feed), sketches_root))


def dedupe_readings(feed: DataFrame, clean_root: str) -> DataFrame:
    """Write the clean readings table as a new version."""
    path = versions.write_next(readings.dedupe_readings(feed), clean_root)
    return feed.sparkSession.read.parquet(path)


def quarantine_nonfinite(feed: DataFrame, side_path: str, limit: float = 1e11) -> DataFrame:
    """Append readings with NaN, infinite or absurd values to a side table."""
    bad = readings.nonfinite_readings(feed, limit)
    bad.write.mode("append").parquet(side_path)
    return bad
