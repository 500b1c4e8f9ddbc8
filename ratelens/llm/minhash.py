"""Document fingerprints by one-permutation MinHash.

Each five-word shingle of a text is hashed once.  The hash picks one of
``BINS`` bins, and every bin keeps its smallest hash.  An empty bin takes over
the value of another one, tried in a fixed random order of its own (optimal
densification), so fingerprints of equal texts stay equal and those of similar
texts agree in as many bins as they share shingles.

Only the lowest ``BITS`` bits of a value are stored.  Unrelated values agree
in them once in ``2**BITS`` bins, which the likeness of two fingerprints
takes into account.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.batches import scan_words, shingle_hashes, text_slices
from ratelens.session import checkpoint_root
from ratelens.sources.tables import read_table

BINS = 256
BITS = 8
SHINGLE_WORDS = 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


@cache
def _donors() -> np.ndarray:
    """Row ``t`` holds the bin that each bin asks in its ``t``-th try."""
    return np.argsort(np.random.default_rng(1).random((BINS, BINS)), axis=1).T.copy()


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``BINS`` bytes per text."""
    hashes, bounds = shingle_hashes(scan_words(pa.array(texts, pa.large_string())), SHINGLE_WORDS)
    bins = np.full(len(texts) * BINS, _EMPTY)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    np.minimum.at(bins, text * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes << np.uint64(8) >> np.uint64(8))
    bins = bins.reshape(-1, BINS)
    row, column = np.nonzero(bins == _EMPTY)
    full = bins.copy()
    for donors in _donors():
        if not len(row):
            break
        found = bins[row, donors[column]]
        full[row, column] = found
        open_bins = found == _EMPTY
        row, column = row[open_bins], column[open_bins]
    return full.astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles of each pair of fingerprints, 0 to 1."""
    chance = 2.0**-BITS
    return np.clip(((a == b).mean(axis=-1) - chance) / (1 - chance), 0, 1)


def splice(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters, or all, from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = "doc_id {}, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compare(keys: list, texts: list[str], following: list[str]) -> list[list]:
    own, then = fingerprints(texts), fingerprints(following)
    edited = [splice(text, other) for text, other in zip(texts, following, strict=True)]
    changed = fingerprints(edited)
    return [
        keys, [len(text) for text in texts], [hashlib.sha256(text.encode()).digest() for text in edited],
        [row.tobytes() for row in own], [row.tobytes() for row in changed],
        likeness(own, changed).tolist(), likeness(own, then).tolist(),
    ]


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and see how far an edit and the next document move it.

    The next document follows in ascending order of id (nulls first, equal ids
    by text); after the last comes the first.  The edited text is ``splice``
    of the two.  Null texts count as empty; texts without words are alike.

    Documents are sorted over the cluster once.  The last one of each
    partition has its successor elsewhere: these few are compared afterwards.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = keyed.schema["doc_id"].dataType
    result = _RESULT.format(kind.simpleString())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, key_type, held = TaskContext.get().partitionId(), None, None

        def rows(columns: list[list], edge: str | None, texts: list[str | None]) -> pa.RecordBatch:
            n = len(texts)
            kinds = [key_type, pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            arrays += [pa.array([part] * n, pa.int32()), pa.array([edge] * n, pa.string()), pa.array(texts, pa.string())]
            return pa.RecordBatch.from_arrays(arrays, names)

        for piece in text_slices(batches, "text", 1 << 20):
            key_type = piece["doc_id"].type
            keys, texts = piece["doc_id"].to_pylist(), piece["text"].to_pylist()
            if held is None:
                yield rows([[keys[0]], *[[None]] * 6], "first", [texts[0]])
            else:
                keys, texts = [held[0], *keys], [held[1], *texts]
            if len(keys) > 1:
                yield rows(_compare(keys[:-1], texts[:-1], texts[1:]), None, [None] * (len(keys) - 1))
            held = keys[-1], texts[-1]
        if held is not None:
            yield rows([[held[0]], *[[None]] * 6], "last", [held[1]])

    names = [field.split()[0] for field in result.split(", ")] + ["part", "edge", "text"]
    compared = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, result + ", part int, edge string, text string").checkpoint()

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, "text", 1 << 20):
            columns = _compare(piece["doc_id"].to_pylist(), piece["text"].to_pylist(), piece["following"].to_pylist())
            yield pa.RecordBatch.from_arrays([piece["doc_id"], *map(pa.array, columns[1:])], names[:7])

    firsts = compared.where("edge = 'first'")
    order = Window.orderBy("part")
    after = firsts.select("part").withColumn("next_part", F.lead("part").over(order)).withColumn("first_part", F.min("part").over(Window.partitionBy()))
    after = after.select("part", F.coalesce("next_part", "first_part").alias("next_part"))
    following = firsts.select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    edges = compared.where("edge = 'last'").join(after, "part").join(following, "next_part").select("doc_id", "text", "following")
    rows = compared.where("edge IS NULL").select(names[:7]).union(edges.mapInArrow(finish, result))
    return rows.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy, with their likeness."""
    return compare_with_next(read_table(spark, folder, "documents"))
