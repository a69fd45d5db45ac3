"""Jobs that share one results table, and the steps they are made of."""

import datetime as dt
from collections import Counter

import pytest

from tagcalc.operators import  readings
from tagcalc.operators.daily import daily_values
from tagcalc.plans import runs
from tagcalc.sources.tables import SCHEMAS
from tests.fixtures import READINGS_SCHEMA, catalog, day, golden_readings


def rows(df):
    return Counter(map(tuple, df.collect()))


def at(d, hour=0):
    return dt.datetime(2024, 1, d, hour)


def edit_log(spark, edited):
    """edited: (edit_id, tag, op, calc_type, params, edited_at)."""
    full = [(i, tag, op, None if op == "delete" else "Calc", t, params, None, when, "user") for i, tag, op, t, params, when in edited]
    return spark.createDataFrame(full, SCHEMAS["catalog_edits"])


def test_thinned_readings_give_the_same_daily_values(spark):
    feed = golden_readings(spark)
    thin = readings.thin_old_readings(feed, "2024-01-05")
    assert thin.count() < feed.count()
    assert rows(daily_values(thin)) == rows(daily_values(feed))
    assert rows(readings.thin_old_readings(thin, "2024-01-05")) == rows(thin)


def test_only_unique_spellings_are_repaired(spark):
    tags = catalog(spark, [("Flow", "+", "A"), ("Flow", "+", "A"), ("P", "+", "A"), ("p", "+", "A")])
    names = ["Flow", "FLOW ", "flow", "P", "p", " P", "other"]
    feed = spark.createDataFrame([(n, at(1), 1.0, at(1)) for n in names], READINGS_SCHEMA)
    got = {r.received_tag: r.tag for r in readings.repair_reading_tags(feed, tags).collect()}
    assert got == {"Flow": "Flow", "FLOW ": "Flow", "flow": "Flow", "P": "P", "p": "p", " P": " P", "other": "other"}
