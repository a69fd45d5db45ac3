"""Lineage cuts keep every value exactly, and no shuffle files."""

import datetime as dt
import math
import time

from tagcalc.session import CLEAN_SHUFFLES, cut_lineage, shared_dir


def test_cut_lineage_round_trips_values(spark):
    rows = [
        ("a", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 8, 30, 0, 123456), 1.5),
        ("b", None, None, None),
        ("c", dt.date(1900, 2, 28), dt.datetime(2099, 12, 31, 23, 59, 59), float("nan")),
        ("d", dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 0, 0), -0.0),
        ("e", dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 0, 0), float("inf")),
    ]
    df = spark.createDataFrame(rows, "k string, day date, ts timestamp_ntz, value double")
    cut = cut_lineage(df)
    assert shared_dir(spark) is not None
    assert cut.schema.simpleString() == df.schema.simpleString()
    got = {r.k: r for r in cut.collect()}
    assert got["a"].ts == dt.datetime(2024, 1, 1, 8, 30, 0, 123456) and got["a"].value == 1.5
    assert got["b"].day is None and got["b"].ts is None and got["b"].value is None
    assert math.isnan(got["c"].value) and got["c"].day == dt.date(1900, 2, 28)
    assert got["d"].value == 0.0 and math.copysign(1.0, got["d"].value) == -1.0
    assert got["e"].value == float("inf")


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_cut_lineage_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEAN_SHUFFLES, None)
    cut = cut_lineage(spark.range(1000).selectExpr("id % 10 as k").groupBy("k").count())
    for _ in range(50):  # they are deleted in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert sorted(r["count"] for r in cut.collect()) == [100] * 10
    assert spark.conf.get(CLEAN_SHUFFLES, None) == setting
