"""Removal of passages that occur more than once in a corpus.

A passage is a run of at least ``window`` words.  Every word covered by a
window of that length whose words also occur anywhere else is removed.

*Seed.*  Each window is represented by its anchor: the run of ``SEED_WORDS``
words with the smallest hash in it.  Equal windows have equal anchors, and
neighbouring windows mostly share one, so anchors are few.  *Extend.*  Texts
meet on equal anchors.  There the surrounding windows are compared, from as
far left to as far right as the anchor reaches, by hashes instead of pair by
pair, so the work stays linear however often a passage occurs.  Windows that
agree and overlap add up to the maximal repeats.

Repeats within one slice of the input are settled before the shuffle and only
one of their copies travels on.  An anchor that a third of all texts share
thus sends a row per slice, not per text.

A line that many texts share, each within words of its own, gives an anchor
whose windows all differ.  Such common anchors are counted first; their windows
travel one by one and meet by their own hashes, so they spread over all tasks.

Windows count as equal if the 64-bit hash of the anchor and 48 bits of the
window's hash agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.batches import binary_array, mix, raw_text, rolling, scan_words, text_slices
from ratelens.session import checkpoint_root
from ratelens.sources.tables import read_table

WINDOW_WORDS = 35
SEED_WORDS = 8
_BLOCK = 1 << 22  # window starts handled at once
_KEEP = 6  # bytes of a window's hash that are stored
_MAX_SEEDS = 1 << 15  # anchors compared at once
_COMMON = 1 << 10  # rows from which the windows of an anchor are dealt out
_MAX_COMMON = 1 << 22  # anchors treated so; in larger corpora they need more rows

_SEED_SCHEMA = "anchor long, row_key long, first int, n int, hashes binary"
_RANGE_SCHEMA = "row_key long, first int, n int"


def _anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchor of every window; ties go to the leftmost."""
    seeds = mix(rolling(hashes, SEED_WORDS))
    place_bits = np.uint64(23)
    best = (seeds >> place_bits << place_bits) | np.arange(len(seeds), dtype=np.uint64)
    reach, span = window - SEED_WORDS + 1, 1
    while span < reach:
        step = min(span, reach - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    place = (best & np.uint64((1 << 23) - 1)).astype(np.int64)
    return seeds[place], place


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once, and which of those are the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    after, before = np.append(same, False), np.insert(same, 0, False)
    repeated, first = np.empty(len(keys), bool), np.empty(len(keys), bool)
    repeated[order], first[order] = after | before, after & ~before
    return repeated, first


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First entries and lengths of the runs that begin where ``breaks`` is set."""
    starts = np.flatnonzero(breaks)
    return starts, np.diff(starts, append=len(breaks))


def _rows(anchor, key, first, n, hashes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(key), pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)), hashes],
        ["anchor", "row_key", "first", "n", "hashes"],
    )


def _seed_rows(row_keys: np.ndarray, texts: pa.Array, window: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each anchor the windows around it; for repeats found here, the covered starts (without hashes).

    Each window of a ``common`` anchor (sorted) has a row and an anchor of its own.
    """
    words = scan_words(texts)
    counts = np.diff(words.bounds)
    doc = np.repeat(np.arange(len(counts)), counts)
    for low in range(0, max(len(doc) - window + 1, 0), _BLOCK):
        hashes = words.hashes[low : low + _BLOCK + window - 1]
        anchor, place = _anchors(hashes, window)
        starts = np.flatnonzero(doc[low : low + len(anchor)] == doc[low + window - 1 : low + window - 1 + len(anchor)])
        if not len(starts):
            continue
        values = mix(rolling(hashes, window)[starts])
        anchor, place, text = anchor[starts], place[starts], doc[low + starts]
        first_word = low + starts - words.bounds[text]
        repeated, first_copy = _repeated(values)
        gap = np.insert((np.diff(text) != 0) | (np.diff(starts) != 1), 0, True)

        seen = np.flatnonzero(repeated)
        if len(seen):
            at, n = _runs(np.insert(np.diff(seen) != 1, 0, True) | gap[seen])
            at = seen[at]
            keys = row_keys[text[at]]
            yield _rows(mix(keys.view(np.uint64) + at.astype(np.uint64)), keys, first_word[at], n, pa.nulls(len(at), pa.large_binary()))

        alone = _among(anchor, common)
        anchor[alone] = mix(anchor[alone] ^ values[alone])
        at, n = _runs(gap | alone | np.insert(np.diff(place) != 0, 0, True))
        open_rows = np.add.reduceat(~repeated | first_copy, at) > 0
        packed = values.astype("<u8").view(np.uint8).reshape(-1, 8)[np.repeat(open_rows, n), :_KEEP]
        at, n = at[open_rows], n[open_rows]
        blobs = binary_array(packed.reshape(-1), np.concatenate([[0], np.cumsum(n * _KEEP)]))
        yield _rows(anchor[at], row_keys[text[at]], first_word[at], n, blobs)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _common_anchors(docs: DataFrame, window: int, least: int) -> np.ndarray:
    """Anchors with ``least`` rows or more, sorted.

    With n such rows in all, an anchor needs at least n / ``_MAX_COMMON`` of
    them.  So the list stays below 32 MB however large the corpus is.

    A slice reports only anchors that it has more than once, so an anchor that
    is missing here has fewer than ``least`` rows and one for each slice.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            for rows in _seed_rows(np.zeros(len(part), np.int64), part["text"], window, np.zeros(0, np.uint64)):
                anchors, n = np.unique(np.asarray(rows.filter(rows["hashes"].is_valid())["anchor"]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors[n > 1]), pa.array(n[n > 1])], ["anchor", "n"])

    counts = docs.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= least).checkpoint()
    share = (common.agg(F.sum("n")).first()[0] or 0) // _MAX_COMMON + 1
    return np.sort(np.asarray(common.where(F.col("n") >= share).select("anchor").toArrow()["anchor"]).view(np.uint64))


class _Meeting:
    """Compares the windows that share an anchor; rows must come in order of anchors.

    Windows of the unfinished anchor are carried over, but only those
    still without a partner and one of each kind that has one.
    """

    def __init__(self) -> None:
        self.windows = [np.zeros(0, np.uint64)] * 5  # anchor, window hash, row key, start, settled

    def add(self, anchor, key, first, n, packed) -> None:
        wide = np.zeros((len(packed), 8), np.uint8)
        wide[:, :_KEEP] = packed
        step = np.arange(len(packed)) - np.repeat(np.cumsum(n) - n, n)
        new = [np.repeat(anchor, n), wide.view("<u8").reshape(-1), np.repeat(key, n), (np.repeat(first, n) + step).astype(np.uint64), np.zeros(len(packed), np.uint64)]
        self.windows = [np.concatenate(pair) for pair in zip(self.windows, new, strict=True)]

    def settle(self) -> pa.RecordBatch | None:
        """The windows found to be repeated since the last call, as ranges of starts."""
        anchor, value, key, start, settled = self.windows
        if not len(anchor):
            return None
        number = np.cumsum(np.insert(np.diff(anchor) != 0, 0, False)).astype(np.uint64)
        repeated, first_copy = _repeated(number << np.uint64(8 * _KEEP) | value)
        stay = (anchor == anchor[-1]) & (~repeated | first_copy)
        self.windows = [x[stay] for x in (anchor, value, key, start, np.maximum(settled, repeated))]
        found = repeated & (settled == 0)
        key, start = key[found], start[found]
        if not len(key):
            return None
        at, n = _runs(np.insert((np.diff(key) != 0) | (np.diff(start) != 1), 0, True))
        return _ranges(key[at].view(np.int64), start[at], n)


def _ranges(key, first, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32))], ["row_key", "first", "n"])


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    meeting = _Meeting()
    for batch in batches:
        done = batch.filter(batch["hashes"].is_null())
        if len(done):
            yield done.select(["row_key", "first", "n"])
        batch = batch.filter(batch["hashes"].is_valid())
        for low in range(0, len(batch), _MAX_SEEDS):
            part = batch.slice(low, _MAX_SEEDS)
            data, _ = raw_text(part["hashes"])
            anchor, key, first, n = (np.asarray(part[c]) for c in ("anchor", "row_key", "first", "n"))
            meeting.add(anchor.view(np.uint64), key.view(np.uint64), first, n, data.reshape(-1, _KEEP))
            found = meeting.settle()
            if found is not None:
                yield found


def _seeds(docs: DataFrame, window: int, common: int) -> DataFrame:
    """Rows that meet by ``anchor``; anchors with ``common`` rows or more are dealt out window by window."""
    checkpoint_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(_common_anchors(docs, window, common))

    def seed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield from _seed_rows(np.asarray(part["row_key"]), part["text"], window, shared.value)

    return docs.mapInArrow(seed, _SEED_SCHEMA)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, common: int = _COMMON) -> DataFrame:
    """Ranges of word positions at which a repeated window starts: ``row_key``, ``first``, ``n``.

    ``docs`` has the columns ``row_key`` (long) and ``text``.  ``common``, the
    rows from which an anchor is dealt out window by window, changes only how
    the work is spread.
    """
    return _seeds(docs, window, common).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_meet, _RANGE_SCHEMA)


def _cut(texts: pa.Array, ranges: pa.Array, window: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without the words that the windows cover, their word counts, and how many words went."""
    words = scan_words(texts)
    counts = np.diff(words.bounds)
    cover = np.zeros(len(words.starts) + 1, np.int64)
    lengths = np.asarray(ranges.value_lengths().fill_null(0))
    flat = ranges.flatten()
    at = np.repeat(words.bounds[:-1], lengths) + np.asarray(flat.field("first"))
    np.add.at(cover, at, 1)
    np.add.at(cover, at + np.asarray(flat.field("n")) + window - 1, -1)
    gone = np.cumsum(cover)[:-1] > 0
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
    _, bounds = raw_text(texts)
    change = np.zeros(len(words.data) + 1, np.int64)  # a word goes with the white space after it
    ends = np.append(words.starts[1:], len(words.data))
    last = words.bounds[1:][counts > 0] - 1
    ends[last] = bounds[1:][counts > 0]
    change[words.starts[gone]] += 1
    np.add.at(change, ends[gone], -1)
    keep = np.cumsum(change)[:-1] == 0
    kept_bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
    return binary_array(words.data[keep], kept_bounds), counts, removed


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS, n_words: str = "n_words", n_removed: str = "n_removed"
) -> DataFrame:
    """All rows of ``docs`` with repeated passages cut out of the text, plus two counts: ``n_words`` and ``n_removed``.

    A word goes together with the white space behind it; everything else
    stays as it was.  ``n_words`` counts the words before.  Null texts have no
    words and stay null, and so does every other column.  Rows repeated in the
    table are copies of each other: with ``window`` words or more they lose
    all of them.  Columns of the input named like the two counts are replaced;
    the last two arguments give the counts other names.
    """
    keep = [c for c in docs.columns if c not in (n_words, n_removed)]
    keyed = docs.select(*keep).withColumn("__row", F.xxhash64(*[F.col(c) for c, kind in docs.select(*keep).dtypes if not kind.startswith("map")]))
    # Rows that are equal throughout share a key; their repeated windows are the same.
    found = repeated_windows(keyed.select(F.col("__row").alias("row_key"), F.col(text).alias("text")), window)
    ranges = found.groupBy(F.col("row_key").alias("__key")).agg(F.collect_set(F.struct("first", "n")).alias("__ranges"))
    joined = keyed.join(ranges, keyed["__row"] == ranges["__key"], "left").drop("__row", "__key")
    schema = docs.select(*keep, F.lit(0).cast("long").alias(n_words), F.lit(0).cast("long").alias(n_removed)).schema

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            texts = part[text]
            shorter, before, removed = _cut(texts, part["__ranges"], window)
            shorter = pc.if_else(texts.is_null(), None, shorter.cast(pa.large_string())).cast(texts.type)
            columns = [shorter if c == text else part[c] for c in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before), pa.array(removed)], [*keep, n_words, n_removed])

    return joined.mapInArrow(cut, schema)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the words that are left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.concat_ws(" ", words).cast("binary"), 256).alias("kept_sha256")
    )
