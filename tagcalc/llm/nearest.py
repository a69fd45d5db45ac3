"""Exact search for the vectors with the highest inner products.

Vectors are cut into parts, parts into blocks of vectors that lie close together.  A query visits the blocks of a
part that could score most first, judged by the block's largest and smallest
value per component, and leaves out those that cannot reach its k-th best score.
It takes its first block, then its next few, then ever more at a time, so that a
block is multiplied with many queries at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS, QUERY_ROWS, BLOCK_ROWS = 16_384, 4_096, 64
BLOCKS_PER_CLUSTER, CLUSTER_PASSES = 4, 5
TURNS_GROWTH = 4
HITS = "query_id long, vec_id long, score long"


def usable(vector: str) -> Column:
    """Whether a vector has components, none of them null or not finite."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(vector, finite)


def cluster_blocks(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in blocks of BLOCK_ROWS, and which of them are real: each
    cluster of near vectors (k-means) is filled up to whole blocks by repeating
    a row, so no block spans two clusters and bounds stay tight."""
    rows = len(vectors)
    clusters = max(1, rows // (BLOCKS_PER_CLUSTER * BLOCK_ROWS))
    centres = vectors[np.linspace(0, rows - 1, clusters).astype(np.int64)]
    for _ in range(CLUSTER_PASSES):
        nearest = np.argmax(vectors @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        sizes = np.bincount(nearest, minlength=clusters)
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(sizes)
        starts = np.cumsum(sizes) - sizes
        centres[used] = np.add.reduceat(vectors[order], starts[used]) / sizes[used, None]
    blocks, real = [], []
    for start, size in zip(starts[used], sizes[used]):
        places = np.arange(-(-size // BLOCK_ROWS) * BLOCK_ROWS)
        blocks.append(order[start + np.minimum(places, size - 1)])
        real.append(places < size)
    return np.concatenate(blocks).reshape(-1, BLOCK_ROWS), np.concatenate(real).reshape(-1, BLOCK_ROWS)


def block_top(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """(query, vector, score) of each query's k best vectors, itself left out;
    of equal scores the smaller id comes first.  Last, the share of blocks that
    had to be scored."""
    order, real = cluster_blocks(vectors)
    rank = np.empty(len(ids), np.int64)
    rank[np.argsort(ids, kind="stable")] = np.arange(len(ids))[::-1]  # larger for smaller ids
    blocks, scored = len(order), 0
    forward = vectors[order]
    most = np.maximum(queries, 0) @ forward.max(axis=1).T + np.minimum(queries, 0) @ forward.min(axis=1).T
    turns = np.argsort(np.argsort(-most, axis=1), axis=1)  # a block's place in the order of each query

    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)  # score and rank in one number, so that ties are settled too
    kth = best[:, 0].copy()
    unit = np.int64(len(ids))
    start, stop = 0, 1
    while start < blocks:
        for block in range(blocks):
            reach = (kth == none) | (most[:, block].astype(np.int64) >= kth // unit)
            active = np.flatnonzero(reach & (start <= turns[:, block]) & (turns[:, block] < stop))
            scored += len(active)
            scores = (queries[active] @ forward[block].T).astype(np.int64)
            found = np.where(real[block] & (ids[order[block]] != query_ids[active][:, None]), scores * unit + rank[order[block]], none)
            better = (found > kth[active][:, None]).any(axis=1)
            active = active[better]
            merged = np.concatenate([best[active], found[better]], axis=1)
            best[active] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
            kth[active] = best[active].min(axis=1)
        start, stop = stop, stop * TURNS_GROWTH
    query, place = np.nonzero(best != none)
    hits = best[query, place]
    by_rank = np.sort(ids, kind="stable")[::-1]
    return query_ids[query], by_rank[hits % unit], hits // unit, scored / (blocks * len(queries))


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k highest inner products of every query with all other vectors:
    query_id, rank (from 1), vec_id, score; all if there are fewer, ties to
    the smaller vec_id.

    `vectors` has vec_id, unique, and `vector`, whole numbers as doubles whose
    products stay below 2**53 / PART_ROWS; `is_query` picks the queries.
    Vectors of different lengths are not compared; a null vec_id takes no
    part.  Every part of the vectors meets every part of the queries once, and
    only k hits per query and part leave a task."""
    vectors = vectors.where("vec_id is not null").select("vec_id", "vector", F.size("vector").alias("length"), is_query.alias("_query"))
    rows, asked = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("_query").cast("long")), F.lit(0))).first()
    parts, groups = max(1, -(-rows // PART_ROWS)), max(1, -(-asked // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    among = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("group", every(groups))
    asking = vectors.where("_query").withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("part", every(parts))

    def matrix(rows: pa.Table) -> np.ndarray:
        return rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)

    def search(asking: pa.Table, among: pa.Table) -> pa.Table:
        hits = (np.zeros(0, np.int64),) * 3
        if asking.num_rows and among.num_rows:
            hits = block_top(matrix(asking), asking["vec_id"].to_numpy(), matrix(among), among["vec_id"].to_numpy(), k)[:3]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), hits)))

    keys = ("length", "part", "group")
    hits = asking.groupBy(*keys).cogroup(among.groupBy(*keys)).applyInArrow(search, HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
