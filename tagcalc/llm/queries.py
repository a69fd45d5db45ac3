"""Queries over a folder of corpus tables, each a function of (spark,
tables_dir).  They apply an operator to a whole table and derive digests of
its results, so that runs can be compared without storing texts twice."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcalc.llm import exact_dedup, extraction, language, mixing, near_dedup, nearest, packing, passages, sharding, token_counts, token_files
from tagcalc.llm.spread import read
from tagcalc.session import cut_lineage, new_folder

SHARDS = 16
END_ID = 2
SEQUENCE = 1024
MOST_TOKENS = 512
EMPTY_SHA256 = "sha2('', 256)"


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 16 equal shards by its doc_id, and show
    where it would go with one shard more."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_records(docs, "doc_id", [1.0] * SHARDS)
    grown = sharding.shard_of("doc_id", [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), grown.alias("grown_shard"))


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to indexed binary files and read
    each back by its key."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    layout = token_files.write_token_files(docs, tokenizer_file(), END_ID, new_folder(spark))
    found = token_files.read_token_files(layout, docs.select("doc_id"))
    return found.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of
    them; `held_out` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = docs.select("doc_id", "held_out", language.language_of("text", language.learn_texts(docs.where("not held_out"))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources, weighted 5, 2, 1 in turn, to half as many words again
    as there are, taking no document more than twice and long ones less often."""
    mixed = mixing.mix(read(spark, tables_dir, "documents"), [5, 2, 1], share=1.5, most=2, preference=mixing.prefer_short("text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all
    others, after rounding components down to 64ths."""
    table = read(spark, tables_dir, "embeddings").where(nearest.usable("embedding"))
    vectors = table.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"))
    return nearest.top_products(vectors, F.col("vec_id") % 20 == 0, 20)


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extraction.extract_pages(read(spark, tables_dir, "pages"), extraction.train(extraction.labelled_pages()))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    found = exact_dedup.find_copies(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1024."""
    return pack_table(read(spark, tables_dir, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    """Where every piece of every document goes.  Only lengths and checksums
    are moved; the ids of a piece are `length` ids of its document from `start`."""
    pieces = packing.cut_documents(docs, tokenizer_file(), END_ID, SEQUENCE)
    pieces = cut_lineage(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
    return packing.pack(pieces, SEQUENCE)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_dedup.near_copies(read(spark, tables_dir, "documents"), shingle_words=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has."""
    summary, changed = passages.repeated_passages(read(spark, tables_dir, "documents"), window=50)
    changed = changed.select("doc_id", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    return summary.join(changed.dropDuplicates(["doc_id"]), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), F.expr(EMPTY_SHA256)).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"),
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    found = token_counts.count_tokens(read(spark, tables_dir, "documents"), tokenizer_file())
    return found.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
