"""Sharding of records by rendezvous hashing over weighted shards."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcalc.llm.spread import buckets_for, number_rows, uniform


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of a record.  Every shard draws a waiting time
    from the key, exponential with the shard's weight as its rate, and the
    shortest wins: a shard gets its weight's share of the keys, and adding
    one moves only the records that the new shard wins.  Records without a
    key share one shard.  A shard of weight 0 gets none."""
    if not any(w > 0 for w in weights) or any(w < 0 or not math.isfinite(w) for w in weights):
        raise ValueError("weights must be finite and not negative, and one of them above 0")
    draws = [F.struct((-F.log(uniform(shard, key)) / F.lit(float(w))).alias("wait"), F.lit(shard).alias("shard")) for shard, w in enumerate(weights) if w > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add `shard` and `slot`, the record's place in its shard, counted from
    0 without gaps.  Repeated keys land in one shard, in slots of their own;
    other columns pass through."""
    placed = records.withColumn("shard", shard_of(key, weights))
    return number_rows(placed, "shard", uniform(-1, key), [key], buckets_for(records.count() // len(weights)), "slot")
