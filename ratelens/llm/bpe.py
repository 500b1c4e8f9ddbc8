"""Byte-pair encoding by backtracking, and decoding by an offset table.

The encoder walks over a word and takes the longest token that fits.  A token
fits if it is compatible with the one before: merging the two tokens' text
from scratch must give back just these two.  Where none fits, the last token
gives way to a shorter one.  The outcome is the one that applying the merges
in order gives, after a number of steps linear in the word's length.

An automaton finds the tokens at every place of a word, and compatible pairs
are remembered in a table.  Tokenizer files are those of the ``tokenizers``
library; its normalizer and word splitter are used as they are.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelens.llm.batches import gather, text_slices
from ratelens.llm.pieces import PieceEncoder, end_to_end
from ratelens.sources.tables import read_table

_NEVER = 1 << 60
_LATIN_END = "\u0250"
# Byte-level vocabularies write printable bytes as themselves and the others as code points from 256 on.
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class OffsetTable:
    """Every token's text in one byte string, found by its id."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.counts = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts

    def join(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The texts of all ids end to end, and where each run between ``bounds`` begins."""
        counts = self.counts[ids]
        return gather(self.data, self.starts[ids], counts).tobytes(), np.concatenate([[0], np.cumsum(counts)])[bounds]


class Bpe:
    """One BPE vocabulary with word ends, read from the text of a tokenizer file."""

    def __init__(self, definition: str) -> None:
        self.definition = definition

    def __reduce__(self):
        return Bpe, (self.definition,)

    @cached_property
    def _model(self) -> dict:
        return json.loads(self.definition)["model"]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _special(self) -> tuple[re.Pattern | None, dict[str, int]]:
        added = {token["content"]: token["id"] for token in json.loads(self.definition)["added_tokens"]}
        names = sorted(added, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None, added

    def _symbols(self, token: str) -> str:
        """The token with the character that ends a word as one symbol of its own."""
        end = self._model.get("end_of_word_suffix") or ""
        if end and token.endswith(end) and token != end:
            body = token[: -len(end)]
            return body[:-1] + chr(ord(body[-1]) + 0x10000)
        return token

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, number in self._model["vocab"].items():
            symbols = self._symbols(token)
            automaton.add_word(symbols, (len(symbols), number))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _merges(self) -> tuple[dict[tuple[int, int], int], dict[int, tuple[int, int, int]]]:
        """Rank by pair; and for each merged token its left part, right part and rank."""
        vocab, ranks, parts = self._model["vocab"], {}, {}
        for rank, merge in enumerate(self._model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            ranks[pair] = rank
            parts.setdefault(vocab[left + right], (*pair, rank))
        return ranks, parts

    @cached_property
    def _edges(self) -> tuple[dict[int, list[tuple[int, int]]], dict[int, list[tuple[int, int]]]]:
        return {}, {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge (0 left, 1 right) while ``token`` is merged, and the rank that ends each."""
        out = self._edges[side].get(token)
        if out is None:
            parts, out, part, until = self._merges[1], [], token, _NEVER
            while part in parts:
                out.append((part, until))
                until = parts[part][2]
                part = parts[part][side]
            out.append((part, until))
            self._edges[side][token] = out
        return out

    @cached_property
    def _compatible(self) -> dict[tuple[int, int], bool]:
        return {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge would join the two tokens across their border."""
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) > 1 << 20:
                self._compatible.clear()
            known = self._compatible[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        ranks, right_edge = self._merges[0], self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in right_edge:
                rank = ranks.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word in the alphabet of the vocabulary."""
        word = self._symbols(word + (self._model.get("end_of_word_suffix") or ""))
        longest = [token for _, (_, token) in self._automaton.iter_long(word)]
        if all(map(self.compatible, longest, longest[1:])):
            return longest  # only one way to cut a word has no pair that would merge
        return self._backtrack(word)

    def _backtrack(self, word: str) -> list[int]:
        options: list[list[tuple[int, int]]] = [[] for _ in range(len(word) + 1)]
        for last, (size, token) in self._automaton.iter(word):
            options[last + 1 - size].append((last + 1, token))
        path: list[tuple[int, int, int]] = []  # token, its start and its place in the options
        dead, at, choice = set(), 0, len(options[0]) - 1
        while at < len(word):
            while choice >= 0:
                end, token = options[at][choice]
                if end not in dead and (not path or self.compatible(path[-1][0], token)):
                    break
                choice -= 1
            if choice >= 0:
                path.append((token, at, choice))
                at = end
                choice = len(options[at]) - 1
            elif path:
                dead.add(at)
                _, at, choice = path.pop()
                choice -= 1
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return [token for token, _, _ in path]

    @cached_property
    def _words(self) -> dict[str, list[int]]:
        return {}

    @cached_property
    def _plain_split(self) -> regex.Pattern | None:
        """The word pattern, if lower-casing and this pattern are all that printable Latin text goes through."""
        definition = json.loads(self.definition)
        steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
        changes = (definition["normalizer"] or {}).get("normalizers", [])
        split = [(s["type"], s.get("behavior"), s.get("invert"), s.get("use_regex"), s.get("add_prefix_space")) for s in steps]
        lowers = [c["type"] for c in changes if c["type"] not in ("NFC", "NFKC")]
        if split != [("Split", "Removed", True, None, None), ("ByteLevel", None, None, False, False)] or lowers != ["Replace", "Lowercase"]:
            return None
        return regex.compile(steps[0]["pattern"]["Regex"]) if changes[1].get("pattern") == {"Regex": r"\s+"} else None

    def _split(self, text: str) -> list[str]:
        if self._plain_split and text.isprintable() and max(text) < _LATIN_END:
            words = self._plain_split.findall(text.lower())
            return words if text.isascii() else [word.encode().decode("latin-1").translate(_BYTE_SYMBOLS) for word in words]
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without the special tokens that a model would add."""
        special, added = self._special
        words, out = self._words, []
        for part in special.split(text) if special and "<" in text else [text]:
            if part in added:
                out.append(added[part])
            elif part:
                for word in self._split(part):
                    ids = words.get(word)
                    if ids is None:
                        if len(words) > 1 << 19:
                            words.clear()
                        ids = words[word] = self.encode_word(word)
                    out += ids
        return out

    @cached_property
    def pieces(self) -> PieceEncoder:
        return PieceEncoder(lambda texts: end_to_end([self.encode(text) for text in texts]), keeps_spaces=False)

    def _table(self, render) -> OffsetTable:
        tokens = {number: token for token, number in self._model["vocab"].items()}
        tokens |= {number: token for token, number in self._special[1].items()}
        return OffsetTable([render(number, tokens.get(number, "")) for number in range(max(tokens) + 1)])

    @cached_property
    def spaced_tokens(self) -> OffsetTable:
        """Each token's text behind a space."""
        return self._table(lambda number, token: b" " + token.encode())

    @cached_property
    def spaced_numbers(self) -> OffsetTable:
        """Each id in decimal digits behind a space."""
        return self._table(lambda number, token: b" %d" % number)

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts with a space between them, as a tokenizer without a decoder gives them."""
        return self.spaced_tokens.join(np.array(ids, np.int64), np.array([0, len(ids)]))[0][1:].decode()


def load_bpe(path: str) -> Bpe:
    """Read a tokenizer file of the ``tokenizers`` library that holds a BPE model."""
    with open(path, encoding="utf-8") as file:
        return Bpe(file.read())


def encode_documents(docs: DataFrame, bpe: Bpe, text: str = "text", out: str = "ids") -> DataFrame:
    """Add the token ids (array<int>) of every text, in place of any column of that name; null texts count as empty."""
    keep = [c for c in docs.columns if c != out]
    schema = docs.select(*keep, F.array(F.lit(0)).alias(out)).schema
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            ids, bounds = shared.value.pieces.encode_texts(part[text])
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), lists], [*keep, out])

    return docs.select(*keep).mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, bpe: Bpe, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again and digest both: one row per document."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = keyed.select("doc_id").schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")

    def digests(joined: tuple[bytes, np.ndarray]) -> list[str]:
        data, bounds = memoryview(joined[0]), joined[1].tolist()
        return [hashlib.sha256(data[low + 1 : high]).hexdigest() for low, high in zip(bounds, bounds[1:], strict=False)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for part in text_slices(batches, "text", 1 << 20):
            ids, bounds = bpe.pieces.encode_texts(part["text"])
            columns = [pa.array(np.diff(bounds)), digests(bpe.spaced_numbers.join(ids, bounds)), digests(bpe.spaced_tokens.join(ids, bounds))]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns)], schema.names)

    return keyed.mapInArrow(run, schema)


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip_digests(read_table(spark, folder, "documents"), load_bpe(path))
