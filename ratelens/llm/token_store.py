"""Token ids in binary shards, with keyed access.

A shard is one row of a Parquet table: the raw little-endian ids of
consecutive documents, their keys in order, and an index from key to the
documents that have it.  The index is a minimal perfect hash with stored
fingerprints, so one look finds them.  Shards follow one another in key order, hold a few
megabytes, and a longer document has a shard of its own.  Ids take two bytes
if the vocabulary allows, else four.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm import perfect_hash
from ratelens.llm.batches import gather, text_slices
from ratelens.llm.byte_tokens import ByteTokenizer, load_byte_tokenizer
from ratelens.session import new_run_dir
from ratelens.sources.tables import read_table

END_ID = 2
_SCHEMA = (
    "part int, segment int, first_key long, last_key long, n_docs long, n_ids long, width int, "
    "keys binary, pilots binary, fingerprints binary, firsts binary, counts binary, bounds binary, ids binary"
)


def _shard(part: int, segment: int, keys: np.ndarray, ids: np.ndarray, bounds: np.ndarray, width: int) -> pa.RecordBatch:
    names, first, n = np.unique(keys, return_index=True, return_counts=True)
    pilots, prints, slots = perfect_hash.build(names)
    firsts, counts = np.zeros(len(names), np.uint32), np.zeros(len(names), np.uint32)
    firsts[slots], counts[slots] = first, n
    row = (part, segment, int(keys[0]), int(keys[-1]), len(keys), len(ids), width, keys.astype("<i8").tobytes(), pilots.tobytes(),
           prints.tobytes(), firsts.tobytes(), counts.tobytes(), bounds.astype("<i8").tobytes(), ids.astype(f"<u{width}").tobytes())
    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    kinds = [pa.int32()] * 2 + [pa.int64()] * 4 + [pa.int32()] + [pa.binary()] * 7
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)], names)


def write_tokens(docs: DataFrame, path: str, tokenizer: ByteTokenizer, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write all ids to a new folder in ascending order of the integer key.

    Null texts hold only the end id.  Rows without a key cannot be found again
    and are refused with an error.  Rows that repeat a key are all stored, in
    order of their texts, and all found.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    width = 2 if max(tokenizer.vocabulary_size, end_id + 1) <= 1 << 16 else 4
    key = F.coalesce(F.col(doc_id).cast("long"), F.raise_error(F.lit("every document needs a key")).cast("long"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for segment, rows in enumerate(text_slices(batches, "text")):
            ids, bounds = shared.value.pieces.encode_texts(rows["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            yield _shard(part, segment, np.asarray(rows["key"]), ids, bounds + np.arange(len(bounds)), width)

    ordered = docs.select(key.alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(run, _SCHEMA).write.option("compression", "zstd").parquet(path)


class Shard:
    """Reads one shard row."""

    def __init__(self, row: dict) -> None:
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")
        self.index = np.frombuffer(row["pilots"], np.uint32), np.frombuffer(row["fingerprints"], np.uint32)
        self.firsts, self.counts = (np.frombuffer(row[c], np.uint32).astype(np.int64) for c in ("firsts", "counts"))
        self.bounds = np.frombuffer(row["bounds"], "<i8")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every document with one of the keys: its key, where its ids begin and how many there are."""
        slots = perfect_hash.find(keys, *self.index)
        keys, slots = keys[slots >= 0], slots[slots >= 0]
        rows = gather(np.arange(len(self.keys)), self.firsts[slots], self.counts[slots])
        return np.repeat(keys, self.counts[slots]), self.bounds[rows], self.bounds[rows + 1] - self.bounds[rows]


def fetch_tokens(keys: DataFrame, path: str) -> DataFrame:
    """The ids (array<int>) of all documents that the only column of ``keys`` names; unknown keys are left out.

    Keys are sent to the shards whose key range holds them; the ranges, 24
    bytes for a few megabytes of ids, are what every task has at hand.
    """
    spark = keys.sparkSession
    shards = spark.read.parquet(path)
    ranges = shards.select("first_key", "last_key", "part", "segment").toArrow().sort_by([("part", "ascending"), ("segment", "ascending")])
    shared = spark.sparkContext.broadcast([np.asarray(ranges[c]) for c in ("first_key", "last_key", "part", "segment")])

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last, part, segment = shared.value
        for batch in batches:
            wanted = np.asarray(batch["key"])
            low = np.searchsorted(last, wanted)
            n = np.searchsorted(first, wanted, side="right") - low  # a repeated key can fill several shards
            wanted, at = np.repeat(wanted, n), gather(np.arange(len(last)), low, n)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (wanted, part[at], segment[at])], ["key", "part", "segment"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                wanted, starts, counts = shard.find(np.array(row["wanted"], np.int64))
                bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                ids = pa.array(gather(shard.ids, starts, counts).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.ListArray.from_arrays(pa.array(bounds), ids)], ["key", "ids"])

    (name,) = keys.columns
    asked = keys.select(F.col(name).cast("long").alias("key")).where("key IS NOT NULL").distinct().mapInArrow(route, "key long, part int, segment int")
    asked = asked.groupBy("part", "segment").agg(F.collect_list("key").alias("wanted"))
    return shards.join(asked, ["part", "segment"]).mapInArrow(read, "key long, ids array<int>").withColumnRenamed("key", name)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document, found through the index: ``doc_id``, ``start`` in the whole store, ``n_tokens`` and ``ids_crc32``.

    The checksum is over the ids as little-endian 32-bit integers.
    """
    shards = spark.read.parquet(path)
    before = F.sum("n_ids").over(Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("part", "segment", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                keys, offsets, counts = shard.find(np.unique(shard.keys))
                sums = [zlib.crc32(shard.ids[low : low + n].astype("<u4")) for low, n in zip(offsets.tolist(), counts.tolist(), strict=True)]
                n = len(sums)
                columns = [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["segment"], np.int32)),
                           pa.array(keys), pa.array(offsets), pa.array(counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "doc_id", "at", "n_tokens", "ids_crc32"])

    found = shards.mapInArrow(run, "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "segment"]).select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_output(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents and read back where each lies, its length and checksum."""
    path = new_run_dir(spark, "tokens")
    vocabulary = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_table(spark, folder, "documents"), path, load_byte_tokenizer(vocabulary))
    return token_digests(spark, path)
