"""Arrow batches of texts as flat numpy arrays.

Tasks see texts in slices of a few megabytes, so memory per task does not
grow with the partition.  Words are runs of bytes other than the six ASCII
white-space characters; their hashes come from array arithmetic modulo 2**64,
without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1342543DE82EF95


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    values[_SPACE] = 0
    return values


@cache
def _powers(bits: int) -> np.ndarray:
    out = np.full(1 << bits, _STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``max_bytes``; a longer text stands alone."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        first = held = 0
        for row, size in enumerate(sizes.tolist()):
            if row > first and held + size > max_bytes:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size
        if len(sizes) > first:
            yield batch.slice(first)


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (or binary values) end to end, and where each begins, with the end as last entry; null texts are empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words(NamedTuple):
    """Words of a slice of texts."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    hashes: np.ndarray  # 64-bit hash of each word
    bounds: np.ndarray  # first word of each text, and the number of words


def scan_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z first."""
    data, text_bounds = raw_text(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = text_bounds[:-1][text_bounds[:-1] < len(data)]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(data, starts, np.zeros(0, np.uint64), np.zeros(len(text_bounds), np.int64))
    place = np.zeros(len(data), np.int64)  # of each byte in its word
    place[starts[0] :] = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = _powers(max(1, int(place.max())).bit_length())
    hashes = mix(np.add.reduceat(_byte_values()[data] * powers[place], starts))
    return Words(data, starts, hashes, np.searchsorted(starts, text_bounds))


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Order-sensitive hash of every run of ``length`` consecutive entries."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    out, have, power, size = None, 0, hashes, 1
    while True:
        if length & size:
            if out is None:
                out = power
            else:
                n = len(power) - have
                out = out[:n] * np.uint64(pow(_STEP, size, 1 << 64)) + power[have : have + n]
            have += size
        size *= 2
        if size > length:
            return out[: len(hashes) - length + 1]
        half = size // 2
        power = power[:-half] * np.uint64(pow(_STEP, half, 1 << 64)) + power[half:]


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``length``-word shingles of every text, and where each text's begin.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has one shingle of its own kind.
    """
    counts = np.diff(words.bounds)
    many = np.maximum(counts - length + 1, 1)
    bounds = np.concatenate([[0], np.cumsum(many)])
    runs = rolling(words.hashes, length)
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.bounds[:-1], many)
    out = runs[np.minimum(at, len(runs) - 1)] if len(runs) else np.zeros(bounds[-1], np.uint64)
    for text in np.flatnonzero(counts < length):
        own = words.hashes[words.bounds[text] : words.bounds[text + 1]]
        out[bounds[text]] = rolling(own, len(own))[0] if len(own) else np.uint64(0)
    return mix(out + _BASE), bounds


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + count]`` end to end."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + counts, counts)]


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per run of ``data`` between successive ``bounds`` (in bytes)."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    )
