"""Token ids of a corpus as raw binary files with constant-time access by key.

Layout of a folder:
  ids/*.bin     token ids, little-endian and unsigned, of 2 bytes if the
                vocabulary allows it and else of 4; nothing between documents;
                files and the documents in them ascend by key
  index/*.npz   for the keys of one hash bucket: a minimal perfect hash, and
                per key a fingerprint, file, place in the file, length and
                place in the whole corpus
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcalc.llm.perfect_hash import PerfectHash
from tagcalc.llm.spread import map_texts
from tagcalc.llm.tokens import id_width, load_encoder
from tagcalc.llm.words import mix
from tagcalc.session import cut_lineage

KEYS_PER_BUCKET, LEAST_BUCKETS = 100_000, 64
MARK = np.uint64(0xA0761D6478BD642F)
ENTRY = {"ids_file": np.int64, "offset": np.int64, "length": np.int64, "start": np.int64}


@dataclass(frozen=True)
class Layout:
    """What readers need to know of a folder of token files."""

    folder: str
    buckets: int
    width: int


def store_path(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme of the store in which Spark itself would put
    it: tasks have no access to Spark's settings."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(path).toString()


def arrow_uri(path: str) -> str:
    """Arrow knows the stores that Hadoop calls s3a and s3n as s3."""
    return re.sub("^s3[an]:", "s3:", path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


def _write(folder: str, name: str, data: bytes) -> None:
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(data)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ MARK) >> np.uint64(32)).astype(np.uint32)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys + MARK) % np.uint64(buckets)).astype(np.int64)


def _slices(batch: pa.RecordBatch, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about `most` token ids."""
    part = np.cumsum(batch["length"].to_numpy()) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def write_ids(docs: DataFrame, tokenizer: str, end_id: int, width: int, folder: str) -> DataFrame:
    """Write the ids files; return doc_id, ids_file, offset, length of each row.
    A file is named after its partition and task attempt, and only the rows of
    the attempts that succeeded name files, so a task that is lost or runs
    twice leaves no wrong file in use."""
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = load_encoder(tokenizer)
        file = TaskContext.get().taskAttemptId()
        store, path = _open(f"{folder}/ids")
        store.create_dir(path, recursive=True)
        at = 0
        with store.open_output_stream(f"{path}/{file}.bin") as out:
            for batch in batches:
                sizes = []
                for text in batch["text"]:
                    ids = np.frombuffer(encode(text.as_py() or "") + end, "<u4")
                    out.write(ids.astype(f"<u{width}").tobytes())
                    sizes.append(len(ids))
                ends = at + np.cumsum(sizes, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.full(len(sizes), file)), pa.array(ends - sizes), pa.array(sizes, pa.int64())], names=["doc_id", "ids_file", "offset", "length"])
                at = int(ends[-1]) if sizes else at

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return map_texts(rows, write, "doc_id long, ids_file long, offset long, length long")


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> Layout:
    """Write the token ids of every document, each closed by `end_id`, and
    their index.

    A null text counts as empty.  Rows that share a doc_id are adjacent and
    read back as one document.  Rows without a doc_id are stored first; no key
    leads to them."""
    folder = store_path(docs.sparkSession, folder)
    width = id_width(tokenizer, end_id)
    entries = cut_lineage(write_ids(docs, tokenizer, end_id, width, folder))
    files = entries.groupBy("ids_file").agg(F.min("doc_id").alias("first_id"), F.sum("length").alias("ids"))
    in_order = Window.orderBy(F.col("first_id").asc_nulls_first(), "ids_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("ids_file", F.coalesce(F.sum("ids").over(in_order), F.lit(0)).alias("base"))
    buckets = max(LEAST_BUCKETS, -(-entries.count() // KEYS_PER_BUCKET))

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("bucket", pa.array(bucket_of(batch["doc_id"].to_numpy().view(np.uint64), buckets)))

    def index(rows: pa.Table) -> pa.Table:
        rows = rows.group_by("doc_id").aggregate([("ids_file", "min"), ("offset", "min"), ("length", "sum"), ("start", "min"), ("bucket", "min")])
        keys = rows["doc_id"].to_numpy().view(np.uint64)
        hashed = PerfectHash.build(keys)
        order = np.argsort(hashed.number(keys))
        columns = {name: rows[f"{name}_{'sum' if name == 'length' else 'min'}"].to_numpy()[order].astype(kind) for name, kind in ENTRY.items()}
        out = io.BytesIO()
        np.savez(out, fingerprint=fingerprint(keys)[order], **columns, **hashed.to_arrays())
        _write(f"{folder}/index", f"{rows['bucket_min'][0].as_py()}.npz", out.getvalue())
        return pa.table({"keys": [len(keys)]})

    placed = entries.where("doc_id is not null").join(files, "ids_file").select("doc_id", "ids_file", "offset", "length", (F.col("base") + F.col("offset")).alias("start"))
    placed = placed.mapInArrow(sort_out, "doc_id long, ids_file long, offset long, length long, start long, bucket long")
    placed.groupBy("bucket").applyInArrow(index, "keys long").agg(F.sum("keys")).collect()
    return Layout(folder, buckets, width)


class TokenFiles:
    """Keyed access to a folder of token files, one index bucket at a time."""

    def __init__(self, layout: Layout):
        self.layout = layout
        self.loaded: tuple[int, PerfectHash, dict[str, np.ndarray]] | None = None

    def find(self, bucket: int, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Where the ids of keys of one bucket lie; absent keys are left out."""
        if self.loaded is None or self.loaded[0] != bucket:
            store, path = _open(f"{self.layout.folder}/index/{bucket}.npz")
            if store.get_file_info(path).type == fs.FileType.NotFound:
                return {"doc_id": keys[:0]} | {name: np.zeros(0, kind) for name, kind in ENTRY.items()}
            with store.open_input_file(path) as file:
                arrays = dict(np.load(io.BytesIO(file.read())))
            self.loaded = bucket, PerfectHash.from_arrays(arrays), arrays
        _, hashed, arrays = self.loaded
        number = hashed.number(keys.view(np.uint64))
        known = (number >= 0) & (arrays["fingerprint"][number] == fingerprint(keys.view(np.uint64)))
        return {"doc_id": keys[known]} | {name: arrays[name][number[known]] for name in ENTRY}

    def get(self, key: int) -> np.ndarray | None:
        """Token ids of one document, from one index entry and one read."""
        keys = np.array([key], np.int64)
        entry = self.find(int(bucket_of(keys.view(np.uint64), self.layout.buckets)[0]), keys)
        if not len(entry['ids_file']):
            return None
        store, path = _open(f"{self.layout.folder}/ids/{entry['ids_file'][0]}.bin")
        with store.open_input_file(path) as file:
            width = self.layout.width
            return np.frombuffer(file.read_at(width * int(entry["length"][0]), width * int(entry["offset"][0])), f"<u{width}")


def read_token_files(layout: Layout, keys: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it) and token_ids (unsigned
    32-bit) of the documents that `keys` (doc_id) asks for.  Keys are looked up by index
    bucket, then every ids file is read in its own order."""

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("bucket", pa.array(bucket_of(batch["doc_id"].to_numpy().view(np.uint64), layout.buckets)))

    def look_up(rows: pa.Table) -> pa.Table:
        return pa.table(TokenFiles(layout).find(rows["bucket"][0].as_py(), rows["doc_id"].to_numpy()))

    def payload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in (part for whole in batches for part in _slices(whole)):
            ids = []
            for name, offset, length in zip(*(batch[c].to_pylist() for c in ("ids_file", "offset", "length"))):
                if name != opened:
                    store, path = _open(f"{layout.folder}/ids/{name}.bin")
                    opened, file = name, store.open_input_file(path)
                read = file.read_at(layout.width * length, layout.width * offset)
                ids.append(np.frombuffer(read, f"<u{layout.width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array(ids, pa.binary())], names=["doc_id", "start", "token_ids"])

    asked = keys.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct().mapInArrow(sort_out, "doc_id long, bucket long")
    found = asked.groupBy("bucket").applyInArrow(look_up, "doc_id long, ids_file long, offset long, length long, start long")
    return found.repartition("ids_file").sortWithinPartitions("ids_file", "offset").mapInArrow(payload, "doc_id long, start long, token_ids binary")
