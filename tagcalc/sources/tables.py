"""Scans of the historian's tables with fixed schemas.

Schemas are declared, never inferred, so a scan reads only the columns a
plan needs (column pruning) and filters on `ts` reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "tag_catalog": "tag string, tag_class string, calc_type string, params string, formula string",
    "tag_readings": "tag string, ts timestamp_ntz, value double, received_at timestamp_ntz",
    "reading_lines": "file_name string, line_no int, line string",
    "calc_history": "tag string, ts timestamp_ntz, value double",
    "catalog_edits": (
        "edit_id bigint, tag string, op string, tag_class string, calc_type string, "
        "params string, formula string, edited_at timestamp_ntz, editor string"
    ),
    "result_log": "write_id bigint, run_id bigint, tag string, ts timestamp_ntz, value double, written_at timestamp_ntz",
    "reading_flags": "flag_id bigint, tag string, from_ts timestamp_ntz, to_ts timestamp_ntz, quality string, flagged_at timestamp_ntz",
    "unit_changes": "change_id bigint, tag string, since timestamp_ntz, unit string, factor double, shift double",
}

# Layout of a results table: a calc tag, the midnight of its day, the value.
RESULTS_SCHEMA = SCHEMAS["calc_history"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tag_catalog")


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tag_readings")
