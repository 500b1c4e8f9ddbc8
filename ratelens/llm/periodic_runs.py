"""Stretches of text that repeat themselves: runs of words with a period.

A run is a stretch of consecutive words in which words one period apart are
equal, and which no neighbouring word extends.  By the runs theorem its
repeated part, rotated to its smallest form, is the longest Lyndon word that
starts at some place, for an order of the words or the reverse order.  So every
place gives two candidates, and two suffix trees, of the words and of their
reversal, tell how far each reaches to both sides.

Only words that can be part of a run go into the trees.  In a run of
``exponent`` periods every word occurs that often, so a text is first cut at
its rarer words, and again within each piece while that removes more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.batches import binary_array, mix, raw_text, scan_words, text_slices
from ratelens.llm.suffix_tree import SuffixTree

MIN_LENGTH = 6
EXPONENT = 4
TREE_WORDS = 1 << 16
_RUNS = "array<struct<start: long, length: long, period: long>>"


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For every entry the next place with a smaller one; the length if there is none."""
    after = [len(rank)] * len(rank)
    for at in range(len(rank) - 2, -1, -1):
        other = at + 1
        while other < len(rank) and rank[other] > rank[at]:
            other = after[other]
        after[at] = other
    return np.array(after)


def periodic_runs(symbols: np.ndarray, borders: int, min_length: int, exponent: int) -> np.ndarray:
    """Rows (start, length, period) of all runs with ``min_length`` entries and ``exponent`` periods or more.

    ``symbols`` are numbers from 0.  Those below ``borders`` occur once each,
    first and last among them, and are part of no run.
    """
    size = len(symbols)
    ahead, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    walls = np.flatnonzero(symbols < borders)
    wall = walls[np.searchsorted(walls, np.arange(size))]  # the next border
    found = []
    for rank in (ahead.rank, -ahead.rank):
        following = _next_smaller(rank.tolist())
        start = np.flatnonzero(following < wall)
        period = following[start] - start
        left = back.common(size - start, size - start - period)  # from the places before
        right = ahead.common(start, start + period)
        length = left + period + right
        long = length >= np.maximum(min_length, exponent * period)
        found.append(np.column_stack([start - left, length, period])[long])
    return np.unique(np.concatenate(found), axis=0)


def _recurring(hashes: np.ndarray, text: np.ndarray, min_length: int, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be part of a run, and where each piece of neighbouring ones begins among them."""
    at, piece = np.arange(len(hashes)), text
    while True:
        _, kind, times = np.unique(mix(hashes[at] + mix(piece.astype(np.uint64))), return_inverse=True, return_counts=True)
        stay = times[kind] >= exponent
        before, at, piece = len(at), at[stay], piece[stay]
        breaks = np.insert((np.diff(at) != 1) | (np.diff(piece) != 0), 0, True)[: len(at)]
        starts = np.flatnonzero(breaks)
        lengths = np.diff(starts, append=len(at))
        stay = np.repeat(lengths >= min_length, lengths)
        at, breaks = at[stay], breaks[stay]
        piece = np.cumsum(breaks)
        if len(at) >= before * 0.9:
            return at, np.flatnonzero(breaks)


def _slice_runs(hashes: np.ndarray, bounds: np.ndarray, min_length: int, exponent: int) -> np.ndarray:
    """All runs of a slice of texts, with starts counted through the slice, in order."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    places, starts = _recurring(hashes, text, min_length, exponent)
    ends = np.append(starts[1:], len(places))
    found, first = [np.zeros((0, 3), np.int64)], 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + TREE_WORDS, "right")), first + 1)
        own = places[starts[first] : ends[last - 1]]
        pieces = last - first
        # A border stands before every piece and after the last.
        gaps = np.append(starts[first:last], ends[last - 1]) - starts[first]
        symbols = np.unique(hashes[own], return_inverse=True)[1] + pieces + 1
        symbols, origin = np.insert(symbols, gaps, np.arange(pieces + 1)), np.insert(own, gaps, 0)
        runs = periodic_runs(symbols, pieces + 1, min_length, exponent)
        runs[:, 0] = origin[runs[:, 0]]
        found.append(runs)
        first = last
    return np.concatenate(found)


def _without_repeats(texts: pa.Array, data: np.ndarray, starts: np.ndarray, bounds: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts with only the first period of every run; a word goes with the white space behind it."""
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    gone = np.flatnonzero(np.cumsum(cover)[:-1])
    _, edges = raw_text(texts)
    ends = np.append(starts, len(data))[gone + 1]
    ends = np.minimum(ends, edges[np.searchsorted(bounds, gone, "right")])
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[gone]] += 1
    np.add.at(change, ends, -1)
    keep = np.cumsum(change, dtype=np.int8)[:-1] == 0
    return binary_array(data[keep], np.concatenate([[0], np.cumsum(keep)])[edges])


def collapse_periodic_runs(
    docs: DataFrame, text: str = "text", runs: str = "runs", min_length: int = MIN_LENGTH, exponent: int = EXPONENT
) -> DataFrame:
    """All rows of ``docs`` with each run cut down to its first period, plus the column ``runs``.

    ``runs`` lists every run of at least ``min_length`` words and ``exponent``
    (2 or more) periods of the text as it was, as (start, length, period) in
    words, ordered by start and period.  Null and empty texts have none and
    stay as they are, as do all other columns; a column named like ``runs`` is
    replaced.
    """
    keep = [c for c in docs.columns if c != runs]
    schema = docs.select(*keep, F.lit(None).cast(_RUNS).alias(runs)).schema

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            texts, words = part[text], scan_words(part[text])
            found = _slice_runs(words.hashes, words.bounds, min_length, exponent)
            shorter = texts
            if len(found):
                cut = _without_repeats(texts, words.data, words.starts, words.bounds, found)
                shorter = pc.if_else(texts.is_null(), None, cut.cast(pa.large_string())).cast(texts.type)
            limits = np.searchsorted(found[:, 0], words.bounds)
            start = found[:, 0] - np.repeat(words.bounds[:-1], np.diff(limits))
            spans = pa.StructArray.from_arrays([pa.array(start), pa.array(found[:, 1]), pa.array(found[:, 2])], ["start", "length", "period"])
            listed = pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays([*(shorter if c == text else part[c] for c in keep), listed], [*keep, runs])

    return docs.select(*keep).mapInArrow(collapse, schema)
