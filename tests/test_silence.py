"""Alarms of a feed that stops.  Its readings are made up for the tests."""

import datetime as dt

from tagcalc.streaming import silence
from tests.fixtures import READINGS_SCHEMA, catalog


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_one_alarm_per_silence_also_after_a_restart(spark, scratch_dir):
    feed, out, tags = f"{scratch_dir}/feed", f"{scratch_dir}/out", catalog(spark, [("P", "+", "A, B"), ("Q", "+", "NEVER")])

    def watch(*arrivals):
        """Land arrivals, run until they are read, and list the alarms."""
        if arrivals:
            spark.createDataFrame([(tag, at(1), None, ts) for tag, ts in arrivals], READINGS_SCHEMA).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(READINGS_SCHEMA).parquet(feed)
        silence.start_silence_watch(stream, tags, out, f"{scratch_dir}/checkpoint", hours=48).awaitTermination()
        return sorted(tuple(r) for r in silence.read_alarms(spark, out).collect())

    assert watch(("A", at(1)), ("A", at(3)), ("B", at(2)), ("OTHER", at(3))) == []
    assert watch(("A", at(4, 1)), ("OTHER", at(1))) == [("B", at(2), at(4), None)]
    first = ("B", at(2), at(4), at(6))
    assert watch(("B", at(6)), ("OTHER", at(6, 1))) == [first]
    still = [("A", at(4, 1), at(6, 1), None), first]
    assert watch(("OTHER", at(6, 2))) == still
    assert watch() == still
    # A micro-batch that is repeated after a stop changes nothing.
    again = spark.createDataFrame([("OTHER", at(1), None, at(6, 2))], READINGS_SCHEMA).select("tag", "received_at")
    silence.SilenceWatch(tags, out, 48)(again, 3)
    assert sorted(tuple(r) for r in silence.read_alarms(spark, out).collect()) == still


def test_busy_tags_are_reduced_to_spans_as_long_as_a_silence(spark, scratch_dir, monkeypatch):
    """Ten days of hourly arrivals, then a silence of four days.  Rows without a
    tag count as arrivals of the feed only."""
    kept = []
    cut = silence.cut_lineage
    monkeypatch.setattr(silence, "cut_lineage", lambda df: kept.append(cut(df)) or kept[-1])
    watch = silence.SilenceWatch(catalog(spark, [("P", "+", "A")]), f"{scratch_dir}/out", 72)
    hourly = [("A", at(day, hour)) for day in range(1, 11) for hour in range(24)]
    for number, arrivals in enumerate((hourly, [(None, at(14))], [("A", at(14, 23)), (None, at(15))])):
        watch(spark.createDataFrame(arrivals, "tag string, received_at timestamp_ntz"), number)
        resumed = at(14, 23) if number == 2 else None
        alarms = [("A", at(10, 23), at(13, 23), resumed)] if number else []
        assert [tuple(r) for r in silence.read_alarms(spark, f"{scratch_dir}/out").collect()] == alarms
    assert kept[0].count() <= 5
    assert [tuple(r) for r in silence.arrival_table(f"{scratch_dir}/out").read(spark).select("tag", "last").collect()] == [("A", at(14, 23))]
