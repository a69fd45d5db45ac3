"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and all documents that the one
before it kept.  `run` writes every stage's result as Parquet in the shared
folder before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcalc.llm import exact_dedup, language, mixing, near_dedup, packing
from tagcalc.llm.queries import END_ID, SEQUENCE, tokenizer_file
from tagcalc.llm.spread import drop_matching, read
from tagcalc.session import cut_lineage


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set every document's language; documents without any letters go.  If no
    document has a language to learn from, the others stay as they are."""
    references = language.learn_texts(docs)
    if not references:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Whole rows are carried as one column, so that no name of theirs clashes.
    found = docs.select(F.struct("*").alias("doc"), language.language_of("text", references).alias("found"))
    columns = [F.col("found.lang").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns]
    return found.where(F.col("found.lang") != language.UNDETERMINED).select(columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest doc_id stays."""
    return drop_matching(docs, exact_dedup.find_copies(docs).where("doc_id <> keep_id"), "doc_id").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the
    one with the smallest doc_id stays."""
    return drop_matching(docs, near_dedup.near_copies(docs).where("doc_id <> component_id"), "doc_id").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources, weighted 5, 2, 1 in
    turn, have their share of half as many words again."""
    mixed = mixing.mix(docs, [5, 2, 1], share=1.5, most=2, preference=mixing.prefer_short("text"))
    copies = mixed.select("doc_id", "copies").dropDuplicates(["doc_id"])
    often = F.explode(F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1)).cast("int")))
    rows = docs.select("doc_id", F.struct("*").alias("doc")).join(copies, "doc_id", "left").select("doc", often.alias("copy"))
    return rows.select([F.col("doc")[c].alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1024: a row per
    piece of a document, with its `token_ids` and its place."""
    return packing.pack_documents(docs, tokenizer_file(), END_ID, SEQUENCE)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
