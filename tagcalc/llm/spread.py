"""Steps shared by the operators: reading, ranking and filtering that stay
spread over the cluster whatever the size of one group."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagcalc.llm.words import powers

FILTER_WORDS = 1 << 17
ROWS_PER_BUCKET = 20_000
LEAST_BUCKETS = 256
ROWS_PER_BATCH = 250


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def limit_batches(spark: SparkSession) -> None:
    """Send at most ROWS_PER_BATCH rows at a time to Python for the rest of the
    session: rows hold whole texts, and Spark's default of 10,000 of them can
    take a large part of an executor's memory."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(rows))
    if not 0 < now <= ROWS_PER_BATCH:  # 0 sends all rows at once
        spark.conf.set(rows, str(ROWS_PER_BATCH))


def returning_memory(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """`function`, but at the end of each task its Python worker gives free
    memory back to the system.  An executor keeps idle workers, more than it has
    cores, and each would hold on to what its largest batch took."""

    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from function(batches)
        finally:
            powers.cache_clear()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
            if trim:
                trim(0)

    return run


def map_texts(docs: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """`mapInArrow` for rows that hold whole texts."""
    limit_batches(docs.sparkSession)
    return docs.mapInArrow(returning_memory(function), schema)


def uniform(*columns: str | Column | int) -> Column:
    """A repeatable pseudo-random number in (0, 1) made from the columns."""
    bits = F.shiftrightunsigned(F.xxhash64(*[F.lit(c) if isinstance(c, int) else c for c in columns]), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def buckets_for(rows: int) -> int:
    """Buckets that keep each at ROWS_PER_BUCKET rows or fewer, on average."""
    return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def running_total(df: DataFrame, group: str, by: Column, tie: list[str], buckets: int, amount: Column, out: str) -> DataFrame:
    """Add the sum of `amount` over the rows of the same group that come
    before this one in the order of `by`, a number in [0, 1).

    Each group is cut into buckets along `by`: totals of earlier buckets come
    from a small table and only rows of one bucket are sorted together, so no
    group has to fit into one task.  `df` is read twice; it must give the same
    rows each time.  Rows with a null group form a group."""
    df = df.withColumns({"_by": by, "_bucket": F.floor(by * buckets).cast("int"), "_amount": amount})
    totals = df.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_at")).agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_bucket").orderBy("_by", *tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
        .withColumn(out, F.col("_before") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
        .drop("_by", "_bucket", "_amount", "_group", "_at", "_before")
    )


def number_rows(df: DataFrame, group: str, by: Column, tie: list[str], buckets: int, out: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in the order of `by`; see
    `running_total`."""
    return running_total(df, group, by, tie, buckets, F.lit(1), out)


def _flagged(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Add `_near`: true where `column` occurs in `keys`, and by chance
    elsewhere.  The bit table that goes to every task has at most FILTER_WORDS
    rows of 16 bytes whatever the number of keys."""
    word = F.pmod(F.xxhash64(column), F.lit(FILTER_WORDS))
    bit = f"cast(shiftrightunsigned(xxhash64({column}), 50) & 63 as int)"
    bits = keys.select(word.alias("_word"), F.expr(f"shiftleft(1L, {bit})").alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    near = F.coalesce(F.expr(f"shiftrightunsigned(_bits, {bit}) & 1 = 1"), F.lit(False)) & F.col(column).isNotNull()
    return df.join(F.broadcast(bits), word == F.col("_word"), "left").withColumn("_near", near).drop("_word", "_bits")


def likely_matching(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of `df` whose `column` occurs in `keys` and some others: a
    cheap first sieve that spares most rows the shuffle of an exact join."""
    return _flagged(df, keys, column).where("_near").drop("_near")


def drop_matching(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of `df` whose `column` is null or does not occur in `keys`.
    Only rows that pass the sieve are shuffled for the exact check."""
    # Whole rows are carried as one column, so that no name of theirs clashes.
    flagged = _flagged(df.select(column, F.struct("*").alias("_row")), keys, column)
    unsure = flagged.where("_near").join(keys.select(column), column, "left_anti")
    return flagged.where("not _near").unionByName(unsure).select([F.col("_row")[c].alias(c) for c in df.columns])
