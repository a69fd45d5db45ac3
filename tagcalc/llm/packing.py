"""Packing of token sequences into fixed-length training sequences.

Only the histogram of piece lengths, one row per length, is planned; the
pieces then take the planned places by joining on their rank within their
length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcalc.llm.spread import buckets_for, map_texts, number_rows, uniform
from tagcalc.llm.tokens import id_width, load_encoder
from tagcalc.llm.words import text_slices
from tagcalc.session import cut_lineage

PLAN = "plan_length int, first_rank long, ranks long, first_sequence long, per_sequence long, first_offset long"
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary())])


def resize_ids(ids: bytes, width: int, to: int) -> bytes:
    """Little-endian ids of `width` bytes each as ids of `to` bytes each."""
    return ids if width == to else np.frombuffer(ids, f"<u{width}").astype(f"<u{to}").tobytes()


def widen_ids(pieces: DataFrame, width: int) -> DataFrame:
    """`pieces` with 4 bytes an id in `token_ids` instead of `width`."""

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([resize_ids(x, width, 4) for x in batch["token_ids"].to_pylist()], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("token_ids"), "token_ids", ids)

    return pieces if width == 4 else map_texts(pieces, widen, pieces.schema)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, width: int = 4) -> DataFrame:
    """Token ids of every document, closed by `end_id`, in pieces of at most
    `capacity`: doc_id, piece, start, length, token_ids (`width` bytes an id).
    Only longer documents are cut, and only their first piece may be shorter.
    A null text counts as empty."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                size = len(ids) // 4
                ids = resize_ids(ids, 4, width)
                edges = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[width * a : width * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, "doc_id long, piece int, start long, length long, token_ids binary")


def plan_places(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over counts: lengths from the longest down each go to the
    sequences with the least room that takes them.

    Returns (length, first rank, ranks, first sequence, pieces per sequence,
    first offset).  Sequences filled alike are handled as one range; each use
    more than halves a range's room, so there are at most a few ranges per
    length and log2(capacity) uses of each."""
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, sequences)
    sequences, plan = 0, []
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            space = next((r for r in range(length, capacity) if room.get(r)), capacity)
            each = space // length
            if space == capacity:
                first, count = sequences, -(-left // each)
                sequences += count
            else:
                first, count = room[space].pop()
            full = min(count, left // each)
            rest = left - full * each if full < count else 0
            taken = full * each + rest
            plan.append((length, rank, taken, first, each, capacity - space))
            if full:
                room[space - each * length].append((first, full))
            if rest:
                room[space - rest * length].append((first + full, 1))
            if count > full + (rest > 0):
                room[space].append((first + full + (rest > 0), count - full - (rest > 0)))
            rank, left = rank + taken, left - taken
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset`, the piece's place in its sequence, to
    rows with doc_id, piece and length (1 to `capacity`).  Sequences have no
    gaps; repeated rows get places of their own; other columns pass through.
    `pieces` is read more than once and must give the same rows each time."""
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 0 < n <= capacity for n in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = pieces.sparkSession.createDataFrame(plan_places(histogram, capacity), PLAN)
    buckets = buckets_for(max(histogram.values(), default=0))
    ranked = number_rows(pieces, "length", uniform("doc_id", "piece"), ["doc_id", "piece"], buckets, "_rank")
    into = F.col("_rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), (F.col("length") == F.col("plan_length")) & (into >= 0) & (into < F.col("ranks")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(into / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + into % F.col("per_sequence") * F.col("length"))
        .drop("_rank", "plan_length", "first_rank", "ranks", "first_sequence", "per_sequence", "first_offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pack the token ids of all documents: the pieces of `cut_documents` with
    their `sequence_id` and `offset`.  Places are found from lengths alone; the
    ids are moved once, to their places, in as few bytes as hold them."""
    width = id_width(tokenizer, end_id)
    pieces = cut_lineage(cut_documents(docs, tokenizer, end_id, capacity, width).withColumn("_row", F.monotonically_increasing_id()))
    places = pack(pieces.select("_row", "doc_id", "piece", "length"), capacity).select("_row", "sequence_id", "offset")
    return widen_ids(pieces.join(places, "_row").drop("_row"), width)
