"""Alarms for tags that calculations need and that have stopped arriving.

Time is what the feed itself tells: the latest arrival of any tag.  A tag that
has been silent for too long by then gets its alarm in the same micro-batch, and
the alarm is completed when the tag arrives again.

What is remembered is the last arrival per tag.  Alarms are written by key and
before that memory, so a micro-batch that is repeated after a stop finds the
same alarms and adds none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagcalc.functions.exprs import day_of
from tagcalc.operators.catalog import CALC_CLASS, operand_items
from tagcalc.session import cut_lineage
from tagcalc.sources.results import KeyedTable

ALARM_SCHEMA = "tag string, silent_since timestamp_ntz, alarm_at timestamp_ntz, resumed_at timestamp_ntz, day date"
ALARM_COLUMNS = ["tag", "silent_since", "alarm_at", "resumed_at"]


def alarm_table(out_dir: str) -> KeyedTable:
    return KeyedTable(f"{out_dir}/alarms", ALARM_SCHEMA, ["tag", "silent_since"])


def arrival_table(out_dir: str) -> KeyedTable:
    """The last arrival per tag.  All rows have the same date and so share one
    partition, in which a newer arrival replaces the older one."""
    return KeyedTable(f"{out_dir}/arrivals", "tag string, last timestamp_ntz, day date", ["tag"])


def watched_tags(tags: DataFrame) -> DataFrame:
    """Operands that any row of class 'Calc' lists: tag."""
    return operand_items(tags.where(F.col("tag_class") == CALC_CLASS)).select("tag").distinct()


def silences(arrivals: DataFrame, now: Column, hours: int) -> DataFrame:
    """Silences longer than `hours` between a tag's spans of arrivals (tag,
    first, last), and those that last until `now`, which have no resumed_at."""
    after = F.lead("first").over(Window.partitionBy("tag").orderBy("first", "last"))
    alarm_at = F.col("last") + F.make_dt_interval(hours=F.lit(hours))
    found = arrivals.select("tag", F.col("last").alias("silent_since"), alarm_at.alias("alarm_at"), after.alias("resumed_at"))
    return found.where(F.coalesce("resumed_at", now) > F.col("alarm_at"))


@dataclass
class SilenceWatch:
    """Batch handler that keeps the alarms current."""

    tags: DataFrame
    out_dir: str
    hours: int

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A span of at most `hours` holds no silence, so only its first and last
        # arrival are compared, however busy the tag is.
        memory = arrival_table(self.out_dir)
        before = memory.read(spark).select("tag", F.col("last").alias("received_at"), F.lit(False).alias("new"))
        arrivals = batch.select("tag", "received_at", F.lit(True).alias("new")).unionByName(before)
        arrived = F.col("received_at")
        span = F.floor((F.unix_date(day_of(arrived)) * 24 + F.hour(arrived)) / self.hours)
        ends = [F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.max("new").alias("new")]
        spans = cut_lineage(arrivals.groupBy("tag", span.alias("span")).agg(*ends).drop("span"))
        now = spans.agg(F.max("last")).scalar()
        alarms = alarm_table(self.out_dir)
        found = silences(spans.join(watched_tags(self.tags), "tag", "left_semi"), now, self.hours)
        raised = alarms.read(spark).where("resumed_at is null").select("tag", "silent_since", F.lit(True).alias("raised"))
        changed = found.join(raised, ["tag", "silent_since"], "left").where("raised is null or resumed_at is not null")
        alarms.merge(changed.select(*ALARM_COLUMNS, day_of(F.col("silent_since")).alias("day")), batch_id)
        latest = spans.where("tag is not null").groupBy("tag").agg(F.max("last").alias("last"), F.max("new").alias("new"))
        memory.merge(latest.where("new").withColumn("day", F.to_date(F.lit("1970-01-01"))), batch_id)


def start_silence_watch(readings: DataFrame, tags: DataFrame, out_dir: str, checkpoint: str, hours: int, available_now: bool = True) -> StreamingQuery:
    """Watch a streaming DataFrame of readings in order of arrival (tag,
    received_at) and keep the table of alarms under `out_dir` current."""
    writer = readings.select("tag", "received_at").writeStream.option("checkpointLocation", checkpoint).foreachBatch(SilenceWatch(tags, out_dir, hours))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    return alarm_table(out_dir).read(spark).select(*ALARM_COLUMNS)
