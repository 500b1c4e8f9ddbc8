"""A minimal perfect hash from integer keys to places, in numpy arrays.

Keys are hashed into small groups.  For each group, largest first, a pilot
number is searched that sends its keys to free slots.  ``n`` keys fill exactly
``n`` slots.  A slot stores a fingerprint of its key, so nearly every key that
was never added is recognised (all but one in 2**32).
"""

from __future__ import annotations

import numpy as np

from ratelens.llm.batches import mix

_GROUP = 4
_TRIES = 256


def _hashes(keys: np.ndarray) -> np.ndarray:
    return mix(np.asarray(keys).astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _slots(hashes: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    return (mix(hashes ^ (pilots.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) % np.uint64(n)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pilots by group, fingerprints by slot, and each key's slot.  Keys must differ."""
    n = len(keys)
    hashes = _hashes(keys)
    group = (hashes % np.uint64(n // _GROUP + 1)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group, minlength=n // _GROUP + 1)
    ends = np.cumsum(sizes)
    pilots, slots, free = np.zeros(len(sizes), np.uint32), np.zeros(n, np.int64), np.ones(n, bool)
    for g in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]:
        members = order[ends[g] - sizes[g] : ends[g]]
        own = hashes[members]
        for first in range(0, 1 << 32, _TRIES):
            tried = _slots(own[None, :], np.arange(first, first + _TRIES)[:, None], n)
            fits = free[tried].all(axis=1)
            if len(own) > 1:
                fits &= (np.diff(np.sort(tried, axis=1), axis=1) > 0).all(axis=1)
            if fits.any():
                pick = int(np.argmax(fits))
                pilots[g], slots[members] = first + pick, tried[pick]
                free[tried[pick]] = False
                break
            if first == 0 and len(np.unique(own)) < len(own):
                raise ValueError("keys must differ")
    prints = np.zeros(n, np.uint32)
    prints[slots] = hashes >> np.uint64(32)
    return pilots, prints, slots


def find(keys: np.ndarray, pilots: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """The slot of every key, or -1 where the fingerprint says that it was never added."""
    if not len(prints):
        return np.full(len(keys), -1)
    hashes = _hashes(keys)
    slots = _slots(hashes, pilots[(hashes % np.uint64(len(pilots))).astype(np.int64)], len(prints))
    return np.where(prints[slots] == (hashes >> np.uint64(32)).astype(np.uint32), slots, -1)
