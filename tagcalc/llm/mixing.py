"""Mixing of sources to target weights, counted in words."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagcalc.llm.spread import buckets_for, running_total, uniform
from tagcalc.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Inclusion odds are kept between these, so that every document has a rank.
LEAST, MOST = 1e-6, 1 - 1e-6
#: Characters of a text from which its odds fall.
LONG_TEXT = 5_000


def source_targets(documents: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: `source`, `source_size`, `target`.

    Sources in code-point order (null last) take the weights in turn and share
    `share` times the words of all documents.  A source's target stops at
    `most` times its words; what it leaves is shared out again by weight.
    Filling in order of words per weight settles this in one pass: a source is
    full if the level that those after it would share reaches its limit."""
    if not most >= share > 0 or min(weights) <= 0:
        raise ValueError("weights must be above 0 and `most` at least `share`")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (
        documents.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
    )
    everything = Window.partitionBy()
    upward = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    sofar = upward.rowsBetween(Window.unboundedPreceding, -1)
    rest_words = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(sofar), F.lit(0.0))
    rest_weight = F.sum("weight").over(upward.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("full", F.col("limit") * rest_weight <= F.col("weight") * rest_words)
    free = F.sum("source_size").over(everything) * share - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    free_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * free / free_weight)
    return sources.select("source", "source_size", target.alias("target"))


def take_in_order(rows: DataFrame) -> DataFrame:
    """Add `drawn`: whether a document is taken when those of its source are
    gone through by `rank`, each taken if it fits into what is left of `wanted`.

    A round takes all documents up to the first that does not fit.  What is
    left then only shrinks, so documents above it are settled, and the next
    round goes on with the others.  Documents are ranked by chance, so what is
    left about halves each time, and few rounds are needed."""
    same = F.col("source").eqNullSafe(F.col("_source"))
    settled, rest = [], rows.withColumn("left", F.col("wanted"))
    count = rest.count()
    while count or not settled:
        fits = (F.col("size") > 0) & (F.col("size") <= F.col("left"))
        ranked = running_total(rest, "source", F.col("rank"), ["doc_id", "size"], buckets_for(count), F.when(fits, F.col("size")).otherwise(0), "before")
        ranked = cut_lineage(ranked.withColumn("drawn", fits & (F.col("before") + F.col("size") <= F.col("left"))).drop("before"))
        left = ranked.groupBy(F.col("source").alias("_source")).agg((F.max("left") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("_left"))
        ranked = ranked.join(F.broadcast(left), same).withColumn("left", F.col("_left")).drop("_source", "_left")
        again = ~F.col("drawn") & (F.col("size") > 0) & (F.col("size") <= F.col("left"))
        settled.append(ranked.where(~again))
        rest = cut_lineage(ranked.where(again))
        count = rest.count()
    return cut_lineage(reduce(DataFrame.unionAll, settled))


def prefer_short(text: str) -> Column:
    """Odds for `mix` that fall with the length of long texts, so that a mix is
    not made of a few of them."""
    return F.least(F.lit(1.0), LONG_TEXT / F.greatest(F.length(text), F.lit(1)))


def mix(documents: DataFrame, weights: Sequence[float], share: float, most: float, preference: Column | float = 1.0) -> DataFrame:
    """How often to take each document: doc_id, source, size, source_size,
    target, copies.

    A source that needs more words than it has first takes every document a
    whole number of times.  The rest is a Pareto order sample: documents are
    ranked by their random odds over the odds of their inclusion, which follow
    `preference` (above 0, about 1), and taken in that order; one that has more
    words than are still missing is passed over.  The last place goes to the document whose size comes nearest to what is
    missing.  The draw depends on doc_id only, so reruns agree.  A null text
    has no words and is taken as often as its source's documents are for
    certain; repeated rows count as one document each."""
    sizes = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.lit(preference).cast("double").alias("preference"))
    sizes = cut_lineage(sizes)
    targets = source_targets(sizes, weights, share, most).select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("whole", F.floor(rate + 1e-12))
        .withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .withColumn("wanted", F.col("part") * F.col("source_size"))
    )
    odds = lambda p: p / (1 - p)
    inclusion = lambda p: F.least(F.greatest(p, F.lit(LEAST)), F.lit(MOST))
    draw = uniform("doc_id")
    # A factor common to a source leaves its order as it is and spreads the ranks evenly over (0, 1).
    rank = odds(draw) / odds(inclusion(F.col("part") * F.col("preference"))) * odds(inclusion(F.col("part")))
    ranked = take_in_order(rows.withColumn("rank", rank / (1 + rank)))

    missing = ranked.groupBy(F.col("source").alias("_source")).agg((F.max("wanted") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("missing"))
    off = F.abs(F.col("size") - F.col("missing"))
    last = (
        ranked.where(~F.col("drawn"))
        .join(missing, F.col("source").eqNullSafe(F.col("_source")))
        .where(off < F.col("missing"))
        .groupBy("_source")
        .agg(F.min_by("doc_id", off + draw / 4).alias("_last"))
    )
    chosen = F.col("drawn") | F.coalesce(F.col("doc_id") == F.col("_last"), F.lit(False))
    return ranked.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + chosen.cast("long")).alias("copies")
    )
