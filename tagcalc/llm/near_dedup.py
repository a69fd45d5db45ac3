"""Near-duplicate documents by similarity sketches, banding and exact
comparison of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcalc.llm.components import connected_components
from tagcalc.llm.spread import likely_matching, map_texts
from tagcalc.llm.words import hash_words, mix, text_slices
from tagcalc.session import cut_lineage

BANDS, BAND_WIDTH = 40, 6  # a pair of similarity 0.8 shares no band once in 190,000 times
SIGN_WORDS = 48
SIGNS = 64 * SIGN_WORDS
WORTH_ANOTHER_TURN = 10  # draw leaders again if more than one comparison in so many found a link
EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of `size` words, A-Z read
    as a-z.  A text with fewer words has one, its whole word sequence."""
    words = hash_words(texts, fold_case=True)
    runs, bounds = words.runs(size)
    whole, count = words.whole(), np.diff(words.bounds)
    return [np.unique(runs[a:b]) if b > a else whole[i : i + (count[i] > 0)] for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Fast similarity sketches: one row of `size` coordinates per set.

    In each round every element falls into a hashed place, and the least
    element of the first round that reaches a place fills it.  After `size`
    rounds, each further round offers all elements to one place, so every
    coordinate fills, mostly within a few rounds.  Two sets agree in a
    coordinate with a probability equal to their Jaccard similarity, and the
    share of agreeing ones is concentrated about it.  Empty sets stay empty."""
    places = np.full((len(sets), size), EMPTY)
    flat = places.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for turn in range(2 * size):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((turn * 2 + 1) * 0xD6E8FEB86659FD93 % 2**64))
        place = (drawn >> np.uint64(48)).astype(np.int64) % size if turn < size else turn - size
        np.minimum.at(flat, owner * size + place, (np.uint64(turn) << np.uint64(48)) | (drawn & np.uint64(2**48 - 1)))
        open_sets = np.flatnonzero(np.bincount(owner, minlength=1))
        unfilled = np.zeros(len(sets), bool)
        unfilled[open_sets] = (places[open_sets] == EMPTY).any(axis=1)
        if not unfilled[open_sets].all():
            owner, elements = owner[unfilled[owner]], elements[unfilled[owner]]
    return places


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, `content` (128 bits that name the shingle set, null
    if it is empty) and `bands`, hashes of groups of sketch coordinates."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1_000_000)):
            sets = shingle_sets(batch["text"], size)
            coordinates = sketch(sets, BANDS * BAND_WIDTH)
            bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_WIDTH):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, i * BANDS : (i + 1) * BANDS])
            names = [np.array([s.sum(), mix(s ^ EMPTY).sum()], np.uint64).tobytes() if len(s) else None for s in sets]
            lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(bands.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()), lists], names=["doc_id", "n_shingles", "content", "bands"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), sketched, "doc_id long, n_shingles long, content binary, bands array<long>")


def sign_documents(docs: DataFrame, size: int) -> DataFrame:
    """doc_id and s0, s1, ...: one bit of each coordinate of a long sketch.
    Sets of similarity s differ in (1 - s) / 2 of them."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1_000_000, 500)):
            signs = np.packbits((sketch(shingle_sets(batch["text"], size), SIGNS) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, signs.T.copy())], names=["doc_id", *(f"s{i}" for i in range(SIGN_WORDS))])

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), signed, ", ".join(["doc_id long", *(f"s{i} long" for i in range(SIGN_WORDS))]))


def confirm(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a Jaccard similarity of
    `percent` or more.  Only texts that occur in a pair are shuffled."""
    named = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    texts = likely_matching(docs.select("doc_id", "text"), named, "doc_id")
    both = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text_b", 1_000_000)):
            a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
            ids, first, which = np.unique(a, return_index=True, return_inverse=True)
            left, right = shingle_sets(batch["text_a"].take(pa.array(first)), size), shingle_sets(batch["text_b"], size)
            shared = np.array([len(np.intersect1d(left[i], s, assume_unique=True)) for i, s in zip(which, right)], np.int64)
            total = np.array([len(left[i]) + len(s) for i, s in zip(which, right)], np.int64) - shared
            alike = 100 * shared >= percent * total
            yield pa.RecordBatch.from_arrays([pa.array(a[alike]), pa.array(b[alike])], names=["a", "b"])

    return map_texts(both.select("a", "b", "text_a", "text_b"), compare, "a long, b long")


def most_unlike(percent: int) -> float:
    """Signs in which two sets of this similarity differ at most, but for
    chance beyond four and a half standard errors."""
    similarity = percent / 100
    return SIGNS * (1 - similarity) / 2 + 4.5 * (SIGNS * (1 - similarity**2) / 4) ** 0.5


def _unlike(left: str, right: str) -> Column:
    """Number of signs in which two documents differ."""
    return sum((F.bit_count(F.col(f"{left}s{i}").bitwiseXOR(F.col(f"{right}s{i}"))) for i in range(SIGN_WORDS)), F.lit(0))


def _still_apart(places: DataFrame, links: DataFrame) -> DataFrame:
    """The places (band, doc_id) in bands that hold more than one group of
    linked documents, with `component`, the document's group, and `low`, the
    least group of the band."""
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = cut_lineage(places.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band", "low")
    return cut_lineage(placed.join(cut_lineage(mixed), "band"))  # written first, so that Spark can split a large band


def _nearest_leaders(apart: DataFrame, signs: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs (a, b): each document b with the likest leader of its bands that
    is in another group.  Every turn draws new leaders, one a band."""
    drawn = F.struct(F.xxhash64("doc_id", F.lit(turn)), "doc_id", "component")
    leaders = cut_lineage(apart.groupBy("band").agg(F.min(drawn).alias("leader")).select("band", F.col("leader.doc_id").alias("a"), F.col("leader.component").alias("its")))
    pairs = apart.join(leaders, "band").where("component <> its").select("a", F.col("doc_id").alias("b")).distinct()
    pairs = pairs.join(signs.withColumnRenamed("doc_id", "b"), "b")
    pairs = pairs.join(signs.select(F.col("doc_id").alias("a"), *[F.col(f"s{i}").alias(f"l_s{i}") for i in range(SIGN_WORDS)]), "a")
    return pairs.select("a", "b", _unlike("l_", "").alias("unlike")).where(F.col("unlike") <= most_unlike(percent)).groupBy("b").agg(F.min_by("a", "unlike").alias("a")).select("a", "b")


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity
    of `percent` or more, directly or through others: doc_id, n_shingles,
    component_id (the smallest doc_id of the group).

    Documents with equal sets are one from the start.  The others meet in
    bands of their sketches.  First each is compared with the document that
    leads most of its bands.  Then groups that are still apart draw new leaders
    and compare again, for as long as that joins many of them.  Last, each is
    compared with every document of another group that it shares a band with,
    unless their sketches rule the similarity out.  So no pairs are made within
    a group, however large, and none between groups is left out.

    Documents without words, or without a doc_id, are linked with nothing.
    Repeated rows count as one document."""
    sketches = cut_lineage(sketch_documents(docs, shingle_words))
    classes = sketches.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("class_id"))
    classes = cut_lineage(classes.where("class_id is not null"))
    heads = cut_lineage(sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    places = heads.select("doc_id", F.explode("bands").alias("band"))
    shared = cut_lineage(places.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "leader"))
    members = cut_lineage(likely_matching(places, shared, "band").join(shared, "band"))
    votes = members.where("doc_id <> leader").groupBy("doc_id", "leader").count()
    first = votes.groupBy(F.col("doc_id").alias("b")).agg(F.max_by("leader", "count").alias("a"))
    links = cut_lineage(confirm(docs, cut_lineage(first), shingle_words, percent))

    places = members.select("band", "doc_id")
    apart = _still_apart(places, links)
    signs = cut_lineage(sign_documents(likely_matching(docs, apart.select("doc_id").distinct(), "doc_id"), shingle_words).dropDuplicates(["doc_id"]))
    turn = 0
    while True:
        turn += 1
        tried = cut_lineage(_nearest_leaders(apart, signs, turn, percent))
        found = cut_lineage(confirm(docs, tried, shingle_words, percent))
        links = links.unionByName(found)
        n_tried, n_found = tried.count(), found.count()
        if n_found:
            apart = _still_apart(places, links)
        if n_found * WORTH_ANOTHER_TURN <= n_tried:
            break

    apart = apart.join(signs.join(heads.select("doc_id", "bands", "n_shingles"), "doc_id"), "doc_id")
    left = apart.where("component <> low").select(*[F.col(c).alias(f"l_{c}") for c in apart.columns if c != "low"])
    first_shared = F.array_min(F.array_intersect("l_bands", "bands")) == F.col("band")  # so that a pair is made once
    sizes = F.col("n_shingles"), F.col("l_n_shingles")
    alike_in_size = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)  # or they can't share enough
    across = left.join(apart, (F.col("l_band") == F.col("band")) & (F.col("component") < F.col("l_component")) & alike_in_size & (_unlike("l_", "") <= most_unlike(percent)) & first_shared)
    rest = cut_lineage(across.select(F.col("doc_id").alias("a"), F.col("l_doc_id").alias("b")))
    links = links.unionByName(confirm(docs, rest, shingle_words, percent))

    groups = connected_components(links).withColumnRenamed("node", "class_id")
    classes = classes.join(groups, "class_id", "left").select("content", F.coalesce("component", "class_id").alias("component_id"))
    return sketches.join(classes, "content", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
