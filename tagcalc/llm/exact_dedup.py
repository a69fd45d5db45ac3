"""Exact deduplication by counting quotient filters.

Every task builds a counting quotient filter over the fingerprints of its
documents; filters are merged per range of quotients.  Only documents whose
fingerprint counts more than one are compared byte by byte."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcalc.llm.spread import likely_matching, map_texts
from tagcalc.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_QUOTIENT_BITS, REMAINDERS_PER_QUOTIENT = 8, 1 << 14
LEAST_MERGE = 1 << 16
FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())


def folded(text: str) -> Column:
    """The text with A-Z, and no other letters, in lower case; null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, `digest` (SHA-256 of the folded text) and `fingerprint`, its
    first 64 bits."""
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("fingerprint", pa.int64())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            digests = [hashlib.sha256((t.as_buffer().to_pybytes() if t.is_valid else b"").translate(FOLD)).digest() for t in batch["text"].cast(pa.binary())]
            heads = np.frombuffer(b"".join(d[:8] for d in digests), np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(digests, pa.binary()), pa.array(heads)], schema=schema)

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), hashed, "doc_id long, digest binary, fingerprint long")


def merge_counts(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct remainders in order with the sums of their counters."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], remainders[1:] != remainders[:-1]])) if len(remainders) else np.zeros(0, int)
    return remainders[first], np.add.reduceat(counts, first) if len(first) else counts


def count_prints(batches: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order with their counts.  New ones wait until
    there are as many as are counted, so the sorting adds up to a small multiple
    of the rows, and copies take no lasting room."""
    prints, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting, rows = [], 0
    for new in batches:
        waiting.append(new)
        rows += len(new)
        if rows >= max(LEAST_MERGE, len(prints)):
            prints, counts = merge_counts(np.concatenate([prints, *waiting]), np.concatenate([counts, np.ones(rows, np.int64)]))
            waiting, rows = [], 0
    return merge_counts(np.concatenate([prints, *waiting]), np.concatenate([counts, np.ones(rows, np.int64)]))


def build_filters(hashes: DataFrame, quotient_bits: int) -> DataFrame:
    """One filter per task, a row per quotient in use: the quotient (the top
    bits of a fingerprint) with its sorted remainders and their counters."""
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, counts = count_prints(batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches)
        quotients, remainders = (prints >> shift).astype(np.int64), (prints & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
        used, first = np.unique(quotients, return_index=True)
        ends = pa.array([*first, len(prints)], pa.int32())
        columns = [pa.array(used), pa.ListArray.from_arrays(ends, pa.array(remainders)), pa.ListArray.from_arrays(ends, pa.array(counts))]
        yield pa.RecordBatch.from_arrays(columns, names=["quotient", "remainders", "counts"])

    return hashes.select("fingerprint").mapInArrow(build, "quotient long, remainders array<long>, counts array<long>")


def repeated_fingerprints(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge the filters quotient by quotient and list the fingerprints that
    count more than one.  A filter holds a fingerprint once however often its
    task met it, so a text with very many copies adds little here."""
    shift = 64 - quotient_bits

    def merge(rows: pa.Table) -> pa.Table:
        lists = [rows[name].combine_chunks().flatten().to_numpy() for name in ("remainders", "counts")]
        remainders, counts = merge_counts(*lists)
        quotient = rows["quotient"][0].as_py()
        return pa.table({"fingerprint": (remainders[counts > 1].view(np.uint64) | np.uint64(quotient << shift)).view(np.int64)})

    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long")


def find_copies(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, `digest`, `keep_id` (the
    largest doc_id among the rows of equal text, the one that stays) and
    `group_size`.

    Texts are equal if identical after lower-casing A-Z; null counts as
    empty.  A row without a doc_id never represents others.  Repeated rows
    count each and are kept alike.  Copies are grouped by their bytes after
    each task has reduced its own, so no group has to fit into one task."""
    hashes = cut_lineage(fingerprints(docs))
    bits = max(LEAST_QUOTIENT_BITS, (hashes.count() // REMAINDERS_PER_QUOTIENT).bit_length())
    repeated = repeated_fingerprints(build_filters(hashes, bits), bits)
    suspects = hashes.join(repeated, "fingerprint", "left_semi").select("doc_id")
    texts = likely_matching(docs.select("doc_id", "text"), suspects, "doc_id").withColumn("folded", folded("text"))
    groups = texts.groupBy("folded").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    groups = groups.select(F.unhex(F.sha2("folded", 256)).alias("digest"), "keep_id", "group_size")
    return hashes.join(groups, "digest", "left").select(
        "doc_id", "digest", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
