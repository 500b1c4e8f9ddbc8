"""Near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint bit is set if it is set in more than half of the hashes of a
text's word shingles.  Texts whose fingerprints differ in at most
``max_distance`` bits are linked, and linked texts form groups.

Fingerprints are compared by multi-index hashing.  They are cut into segments,
so that two linked fingerprints differ in at most ``max_distance // segments``
bits within one segment.  Every fingerprint looks up all values that near to
each of its segments and checks the whole distance to what it finds.  Equal
fingerprints are merged before, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.batches import text_slices
from ratelens.llm.components import connected_components
from ratelens.session import checkpoint_root
from ratelens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text as a signed integer; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    size = min(shingle_words, len(words))
    if not size:
        return 0
    digest = xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(size)), strict=False)
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        block = hashes[first : first + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each row's fingerprint (long) in place of its text."""
    keep = [c for c in docs.columns if c not in (text, out)]
    schema = docs.select(*keep, F.lit(0).cast("long").alias(out)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            prints = [fingerprint(t, shingle_words) for t in part[text].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(prints, pa.int64())], [*keep, out])

    return docs.select(*keep, text).mapInArrow(run, schema)


def _segment(value: Column, number: int, segments: int) -> Column:
    low, high = 64 * number // segments, 64 * (number + 1) // segments
    mask = (1 << (high - low)) - 1
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1).cast("long"))


def _flips(width: int, radius: int) -> list[int]:
    return [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _probes(number: int, part: Column, near: Column) -> Column:
    return F.transform(near, lambda flip: F.struct(F.lit(number).cast("byte").alias("segment"), part.bitwiseXOR(flip).alias("key")))


def near_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """All pairs ``a < b`` of the distinct values in the only column that differ in 1 to ``max_distance`` bits."""
    (name,) = prints.columns
    value = F.col(name)
    radius = max_distance // segments
    tables, probes = [], []
    for number in range(segments):
        width = 64 * (number + 1) // segments - 64 * number // segments
        part = _segment(value, number, segments)
        tables.append(F.struct(F.lit(number).cast("byte").alias("segment"), part.alias("key")))
        near = F.array(*[F.lit(flip if flip < 1 << 63 else flip - (1 << 64)).cast("long") for flip in _flips(width, radius)])
        probes.append(_probes(number, part, near))
    table = prints.select(value.alias("a"), F.inline(F.array(*tables)))
    probe = prints.select(value.alias("b"), F.inline(F.concat(*probes)))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return table.join(probe, (table["segment"] == probe["segment"]) & (table["key"] == probe["key"]) & close).select("a", "b").distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``docs`` without its ``text``, plus ``fingerprint``, ``component`` (a fingerprint that names the group) and ``component_id``."""
    checkpoint_root(docs.sparkSession)
    prints = add_fingerprints(docs, shingle_words=shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = near_pairs(nodes.select("fingerprint"), max_distance)
    groups = connected_components(links)
    named = nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(firsts, "component").select("fingerprint", "component", "component_id")
    return prints.join(by_print, "fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Per row its ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id of its group.

    Null and empty texts have fingerprint 0 and are grouped like any other.
    Repeated rows stay repeated.  Rows with a null id are grouped too, but
    their id names a group only if the group has no other (then null).
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _grouped(keyed, shingle_words, max_distance).select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, all columns unchanged.

    A row without an id stays only if no row of its group has one.  If several
    rows of a group have the smallest id, one of them stays; which of those
    with equal texts it is does not matter to their texts.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = _grouped(keyed, shingle_words, max_distance).select("doc_id", "text_hash", "component", "component_id").checkpoint()
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    firsts = rows.where(is_first)
    ties = firsts.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.min("text_hash").alias("least")).where("n > 1").checkpoint()
    gone = rows.where(~is_first).select("doc_id", "text_hash")
    if ties.isEmpty():
        return _matching(docs, gone, doc_id, text, "left_anti")
    tied = firsts.join(ties, "component")
    gone = gone.union(tied.select("doc_id", "text_hash"))
    chosen = tied.where("text_hash = least").select("doc_id", "text_hash", "component").distinct()
    one_each = _matching(docs, chosen, doc_id, text, "inner").dropDuplicates(["__component"]).select(docs.columns)
    return _matching(docs, gone, doc_id, text, "left_anti").union(one_each)


def _matching(docs: DataFrame, keys: DataFrame, doc_id: str, text: str, how: str) -> DataFrame:
    """Join on id and text, nulls included; the id alone does not tell apart rows that repeat it."""
    keys = keys.withColumnsRenamed({c: f"__{c}" for c in keys.columns})
    same = docs[doc_id].eqNullSafe(keys["__doc_id"]) & (F.xxhash64(docs[text]) == keys["__text_hash"])
    return docs.join(keys, same, how)
