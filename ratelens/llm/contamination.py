"""Documents that contain a benchmark item, exactly or with a few edits.

Only letters and digits count, in lower case, so changed case, spacing,
punctuation and mark-up between words hide nothing.  An item of ``n`` such
characters may differ by ``floor(n * error_rate)`` insertions, deletions and
substitutions.

An item is split into one piece more than it may have errors, so at least one
piece of any match is untouched.  One automaton finds all pieces of all items
in a single pass over a text; around each hit, bit-parallel edit distance
(Myers) decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.batches import text_slices
from ratelens.sources.tables import read_table

ERROR_RATE = 0.08
BLOCK_BYTES = 16 << 20

_ASCII_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())


def _lower(text: str) -> str:
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def letters(text: str | None) -> str:
    """The letters and digits of a text in lower case."""
    low = _lower(text or "")
    if not low.isascii():
        for char in set(low):
            if char > "\x7f" and not char.isalnum():
                low = low.replace(char, "")
    return low.encode().translate(None, _ASCII_OTHER).decode()


def best_end(item: str, text: str) -> tuple[int, int]:
    """Least edit distance from ``item`` to any substring of ``text``, and where the first such substring ends."""
    whole, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    up, down, score = whole, 0, len(item)
    best, end = score, 0
    for i, char in enumerate(text, 1):
        match = places.get(char, 0)
        vertical = match | down
        horizontal = (((match & up) + up) ^ up) | match
        more, less = down | ~(horizontal | up) & whole, up & horizontal
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & whole, less << 1 & whole
        up, down = less | ~(vertical | more) & whole, more & vertical
        if score < best:
            best, end = score, i
    return best, end


class ItemIndex:
    """The pieces of a block of items; a worker builds the automaton once."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self.items, self.error_rate = items, error_rate

    def __getstate__(self) -> dict:
        return {"items": self.items, "error_rate": self.error_rate}

    def budget(self, number: int) -> int:
        return int(len(self.items[number][1]) * self.error_rate)

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(self.items):
            n = self.budget(number) + 1
            cuts = [len(item) * i // n for i in range(n + 1)]
            for low, high in zip(cuts, cuts[1:], strict=False):
                if high > low:
                    found.setdefault(item[low:high], []).append((number, high))
        automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            automaton.add_word(piece, places)
        if found:
            automaton.make_automaton()
        return automaton

    def search(self, text: str) -> dict[int, tuple[int, int, int]]:
        """By item number: the least distance and the first place (start, stop) in ``text`` that has it."""
        if not len(self.pieces):
            return {}
        begins: dict[int, set[int]] = {}
        for last, places in self.pieces.iter(text):
            for number, offset in places:
                begins.setdefault(number, set()).add(last + 1 - offset)
        found = {}
        for number, starts in begins.items():
            item, budget = self.items[number][1], self.budget(number)
            exact = text.find(item)
            if exact >= 0:
                found[number] = (0, exact, exact + len(item))
                continue
            best, done = budget + 1, -budget - 1  # letters may be missing before the first piece
            for start in sorted(starts):
                if start <= done:
                    continue
                done = start + budget  # the window below also covers starts up to here
                low = max(0, start - budget)
                window = text[low : done + len(item) + budget]
                distance, end = best_end(item, window)
                if distance < best:
                    best = distance
                    _, size = best_end(item[::-1], window[:end][::-1])
                    found[number] = (distance, low + end - size, low + end)
        return found


def _original_places(text: str, start: int, stop: int) -> tuple[int, int]:
    places = [i for i, char in enumerate(_lower(text)) if char.isalnum()]
    return places[start], places[stop - 1] + 1


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id``, ``distance``, ``start``, ``stop``.

    ``start`` and ``stop`` bound the first best match in the text, in code
    points.  Items (``item_id``, ``text``) are sent to the executors in blocks
    of about ``block_bytes``, with one pass over the documents for each.  Null
    texts and items without letters match nothing; repeated documents and
    items give repeated rows.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = docs.select("doc_id").schema.add("item_id", items.schema["item_id"].dataType).add("distance", "integer").add("start", "integer").add("stop", "integer")
    found = None
    for shared in _item_blocks(items, error_rate, block_bytes):
        part = _search(docs, shared, schema)
        found = part if found is None else found.union(part)
    return found


def _item_blocks(items: DataFrame, error_rate: float, block_bytes: int) -> Iterator[Broadcast[ItemIndex]]:
    """All items in blocks of about ``block_bytes``, each sent to the executors; at least one block."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).select("item_id", "text").collect()
        index = ItemIndex([(row["item_id"], item) for row in rows if (item := letters(row["text"]))], error_rate)
        yield items.sparkSession.sparkContext.broadcast(index)


def _search(docs: DataFrame, shared, schema) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part in text_slices(batches, "text"):
            rows = []
            for key, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                for number, (distance, start, stop) in index.search(letters(text)).items():
                    rows.append((key, index.items[number][0], distance, *_original_places(text, start, stop)))
            if rows:
                types = [part["doc_id"].type, None, pa.int32(), pa.int32(), pa.int32()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text: str = "text", error_rate: float = ERROR_RATE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The rows of ``docs`` without a benchmark item in their text.  Each row is judged by its own text, whatever its id."""
    for shared in _item_blocks(items, error_rate, block_bytes):
        docs = _without_items(docs, shared, text)
    return docs


def _without_items(docs: DataFrame, shared: Broadcast[ItemIndex], text: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part in text_slices(batches, text):
            yield part.filter(pa.array([not index.search(letters(own)) for own in part[text].to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
