"""Calculations without flagged readings.  Flags and readings are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tagcalc.plans import runs
from tagcalc.sources.tables import SCHEMAS, read_table
from tests.fixtures import READINGS_SCHEMA, catalog


def at(day, hour=0, month=1):
    return dt.datetime(2024, month, day, hour)


def flagged(spark, rows):
    """rows: (tag, from_ts, to_ts, quality), each set later than the one before."""
    full = [(i, tag, start, end, quality, at(1) + dt.timedelta(hours=i // 2)) for i, (tag, start, end, quality) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["reading_flags"])


def test_bad_readings_have_no_value(spark):
    tags = catalog(spark, [("S", "+", "A,B"), ("L", "Sum", "A,B"), ("F", "Custom", "A,B", "A*B"), ("X", "+", "A"), ("X", "Custom", "A", "A")])
    values = [("A", at(1, 6), 9.0), ("A", at(1, 12), 4.0), ("B", at(1, 7), 5.0), ("A", at(2, 6), 3.0), ("B", at(2, 7), 2.0), ("A", at(9, 1, 7), 6.0), ("B", at(9, 1, 7), 1.0)]
    readings = spark.createDataFrame([(tag, ts, value, ts) for tag, ts, value in [*values, values[0]]], READINGS_SCHEMA)
    found = lambda rows: {(r.tag, r.ts): (r.value, r.bad_readings) for r in runs.trusted_results(tags, readings, flagged(spark, rows)).collect()}
    clean = {(r.tag, r.ts): (r.value, 0) for r in runs.nightly_rows(tags, readings).collect()}
    assert found([]) == clean and len(clean) == 9
    bad = [("A", at(1, 6), at(1, 12), "bad"), ("B", at(2, 7), None, "bad")]
    assert found(bad) == {
        ("S", at(1)): (9.0, 2), ("L", at(1)): (9.0, 2), ("F", at(1)): (20.0, 2),
        ("S", at(2)): (None, 1), ("L", at(2)): (3.0, 1), ("F", at(2)): (None, 1),
        ("S", at(9, month=7)): (None, 1), ("L", at(9, month=7)): (6.0, 1), ("F", at(9, month=7)): (None, 1),
    }
    assert found([*bad, ("A", at(1), None, "good"), ("B", at(1), None, "good")]) == clean
