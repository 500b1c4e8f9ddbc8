"""Encoding of texts piece by piece, with a table of the pieces seen.

Texts are cut at spaces, and only pieces that a worker has not met before go
to the encoder.  Ids of whole slices are then put together from the table by
array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratelens.llm.batches import gather

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
MAX_PIECES = 1 << 19


def end_to_end(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the lists, and how many each has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), sizes


class PieceEncoder:
    """Encodes texts as ``encode`` does, which returns the ids of all its texts end to end, and how many each has.

    With ``keeps_spaces`` the encoder joins a space to the word behind it, as
    byte-level encoders do.  A text where more white space follows a space, or
    none does, is then encoded whole.  The table starts anew after
    ``max_pieces`` pieces, which bounds its memory and never changes a result.
    """

    def __init__(self, encode: Encode, keeps_spaces: bool, max_pieces: int = MAX_PIECES) -> None:
        self.encode, self.keeps_spaces, self.max_pieces = encode, keeps_spaces, max_pieces
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 12, np.int64)  # the ids of row i end where those of row i + 1 begin
        self.ends[0] = 0

    def _find(self, pieces: list[str]) -> np.ndarray:
        rows = self.rows
        new = [piece for piece in dict.fromkeys(pieces) if piece not in rows]
        if new:
            n, used = len(rows), int(self.ends[len(rows)])
            found, sizes = self.encode(new)
            total = used + len(found)
            self.ids = _grown(self.ids, total)
            self.ends = _grown(self.ends, n + len(new) + 1)
            self.ids[used:total] = found
            self.ends[n + 1 : n + len(new) + 1] = used + np.cumsum(sizes)
            rows.update(zip(new, range(n, n + len(new)), strict=True))
        return np.fromiter(map(rows.__getitem__, pieces), np.int64, len(pieces))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and where each text's begin (one entry more); nulls are empty."""
        if len(self.rows) > self.max_pieces:
            self._clear()
        lists = pc.split_pattern(pc.fill_null(texts, ""), " ")
        flat = lists.flatten()
        bounds = np.asarray(lists.offsets, dtype=np.int64)
        bounds = bounds - bounds[0]
        coded = flat.dictionary_encode()
        seen = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.keeps_spaces:
            rows = self._find([" " + piece for piece in seen])[np.asarray(coded.indices)]
            rows[bounds[:-1]] = self._find(flat.take(pa.array(bounds[:-1])).to_pylist())
            odd = np.array([not piece or piece[0].isspace() for piece in seen], bool)[np.asarray(coded.indices)]
            odd[bounds[:-1]] = False
            whole = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(odd)])[bounds]))
        else:
            rows, whole = self._find(seen)[np.asarray(coded.indices)], []
        starts = self.ends[rows]
        counts = self.ends[rows + 1] - starts
        ids = gather(self.ids, starts, counts)
        id_bounds = np.concatenate([[0], np.cumsum(counts)])[bounds]
        return self._replace(ids, id_bounds, texts, whole) if len(whole) else (ids, id_bounds)

    def _replace(self, ids: np.ndarray, bounds: np.ndarray, texts: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [ids[low:high] for low, high in zip(bounds, bounds[1:], strict=False)]
        found, sizes = self.encode(texts.take(pa.array(whole)).to_pylist())
        for number, own in zip(whole, np.split(found, np.cumsum(sizes)[:-1]), strict=True):
            parts[number] = own
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(part) for part in parts])])


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size - len(array), len(array)), array.dtype)])
