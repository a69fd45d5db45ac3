"""Removal of passages that repeat across documents.

Every window of consecutive words has a Rabin-Karp hash, and Spark counts in
how many documents each occurs.  A landmark, the run of words with the least
hash in a window, is the same wherever the window occurs; so only windows
whose landmark occurs in several documents, a small share, are counted one by
one."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcalc.llm.spread import likely_matching, map_texts
from tagcalc.llm.words import Words, hash_words, text_slices
from tagcalc.session import cut_lineage

SLICE = 2_000_000


def landmarks(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of each text: the window's hash and that of its
    landmark, half a window long; and the bounds of each text's windows."""
    half = window // 2
    runs, run_bounds = words.runs(half)
    hashes, bounds = words.runs(window)
    reach, least = window - half + 1, runs
    width = 1
    while width < reach:  # least of `width` runs from each place on, doubled until it spans a window
        step = min(width, reach - width)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        width += step
    counts = np.diff(bounds)
    at = np.arange(bounds[-1]) + np.repeat(run_bounds[:-1] - bounds[:-1], counts)
    return hashes, least[at], bounds


def joined_words(words: Words, i: int, keep: np.ndarray | None = None) -> bytes:
    """Words of text i, or those of them to keep, joined by one space."""
    a, b = words.bounds[i], words.bounds[i + 1]
    starts, ends = words.starts[a:b], words.ends[a:b]
    if keep is not None:
        starts, ends = starts[keep], ends[keep]
    data = words.data
    if len(starts) and (starts[1:] == ends[:-1] + 1).all() and (data[ends[:-1]] == 32).all():
        return data[starts[0] : ends[-1]].tobytes()
    return b" ".join(data[s:e].tobytes() for s, e in zip(starts.tolist(), ends.tolist()))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def summarise(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, n_words, `digest` (SHA-256 of the words joined by one space)
    and the distinct `landmarks` of the document's windows."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE)):
            words = hash_words(batch["text"])
            _, marks, bounds = landmarks(words, window)
            marks = [np.unique(marks[a:b][np.concatenate([[True], marks[a + 1 : b] != marks[a : b - 1]])]) if b > a else marks[:0] for a, b in zip(bounds, bounds[1:])]
            digests = [hashlib.sha256(joined_words(words, i)).digest() for i in range(batch.num_rows)]
            ends = np.cumsum([0, *map(len, marks)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.bounds)), pa.array(digests, pa.binary()), _lists(np.concatenate(marks).view(np.int64), ends)],
                names=["doc_id", "n_words", "digest", "landmarks"],
            )

    return map_texts(docs, summary, "doc_id long, n_words long, digest binary, landmarks array<long>")


def window_hashes(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, start and hash of every window whose landmark is in the column
    `shared`."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE)):
            hashes, marks, bounds = landmarks(hash_words(batch["text"]), window)
            shared, edges = batch["shared"].flatten().to_numpy().view(np.uint64), np.cumsum([0, *pc.list_value_length(batch["shared"]).to_pylist()])
            found = [a + np.flatnonzero(np.isin(marks[a:b], shared[c:d])) for a, b, c, d in zip(bounds, bounds[1:], edges, edges[1:])]
            counts = [len(f) for f in found]
            at = np.concatenate(found)
            ids = np.repeat(batch["doc_id"].to_numpy(), counts)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(at - np.repeat(bounds[:-1], counts)), pa.array(hashes[at].view(np.int64))], names=["doc_id", "start", "hash"])

    return map_texts(docs.select("doc_id", "text", "shared"), windows, "doc_id long, start long, hash long")


def remove_windows(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, n_removed and `kept`, the remaining words joined by one space,
    after merging the windows that begin at `starts` into intervals."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE)):
            words = hash_words(batch["text"])
            removed, kept = [], []
            for i, starts in enumerate(batch["starts"]):
                edges = np.zeros(words.bounds[i + 1] - words.bounds[i] + 1, np.int64)
                first = np.unique(np.asarray(starts.values))
                np.add.at(edges, first, 1)
                np.add.at(edges, first + window, -1)
                keep = np.cumsum(edges[:-1]) == 0
                removed.append(int((~keep).sum()))
                kept.append(joined_words(words, i, keep))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_removed", "kept"])

    return map_texts(docs.select("doc_id", "text", "starts"), remove, "doc_id long, n_removed long, kept string")


def repeated_passages(docs: DataFrame, window: int = 50) -> tuple[DataFrame, DataFrame]:
    """Find words covered by a window of `window` words that also starts in a
    document with a smaller doc_id.

    Returns a summary of every row (doc_id, n_words, digest of its words, and
    `copy`: whether all of it goes because an earlier document has the same
    words) and the documents that lose some of their words (doc_id, n_removed,
    kept).  Documents with fewer words lose none; nor does a row without a
    doc_id.  Repeated rows are treated alike."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summary = cut_lineage(summarise(docs, window))
    # Tables that many rows may join on one value are written first: Spark can then split that value's rows over tasks.
    originals = summary.where(F.col("n_words") >= window).groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    originals = cut_lineage(originals.where("n > 1").drop("n"))
    summary = summary.join(originals, "digest", "left").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))).drop("first_id")
    summary = cut_lineage(summary)

    marks = summary.where("not copy and doc_id is not null").select("doc_id", F.explode("landmarks").alias("mark"))
    repeated = marks.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("mark")
    repeated = cut_lineage(repeated)
    shared = cut_lineage(likely_matching(marks, repeated, "mark").join(repeated, "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("shared")))

    windows = cut_lineage(window_hashes(likely_matching(docs, shared, "doc_id").join(shared, "doc_id"), window))
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id").select("hash", "first_id")
    first = cut_lineage(first)
    later = windows.join(first, "hash").where("doc_id > first_id").groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    later = cut_lineage(later)
    return summary.drop("landmarks"), remove_windows(likely_matching(docs, later, "doc_id").join(later, "doc_id"), window)
