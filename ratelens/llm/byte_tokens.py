"""Token ids of whole texts from a byte-level tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratelens.llm.batches import gather
from ratelens.llm.pieces import PieceEncoder, end_to_end

_JOINED = 64


class ByteTokenizer:
    """A byte-level tokenizer that encodes each different piece of text once.

    With ``plain`` a text that spells out a special token gets ordinary ids for
    it, so special ids never come from a text.
    """

    def __init__(self, definition: str, plain: bool = False) -> None:
        self.definition, self.plain = definition, plain

    def __reduce__(self):
        return ByteTokenizer, (self.definition, self.plain)

    @cached_property
    def _library(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        library = Tokenizer.from_str(self.definition)
        library.encode_special_tokens = self.plain
        return library

    @cached_property
    def _sizes(self) -> np.ndarray:
        """Bytes that each token stands for; a byte-level vocabulary writes every byte as one character."""
        sizes = np.zeros(self._library.get_vocab_size(), np.int64)
        for token, number in self._library.get_vocab().items():
            sizes[number] = len(token)
        return sizes

    @cached_property
    def vocabulary_size(self) -> int:
        model = json.loads(self.definition)
        return 1 + max([*model["model"]["vocab"].values(), *(token["id"] for token in model["added_tokens"])])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has.

        Pieces that start with a space and a word do not influence each other,
        so many go to the library as one text and are told apart by their bytes.
        """
        joins = np.fromiter((text[:1] == " " and 1 < len(text) < 200 and not text[1].isspace() for text in texts), bool, len(texts))
        alone, rest = [text for text, join in zip(texts, joins, strict=True) if not join], [text for text, join in zip(texts, joins, strict=True) if join]
        own, own_sizes = end_to_end([found.ids for found in self._library.encode_batch_fast(alone, add_special_tokens=False)])
        joined = ["".join(rest[low : low + _JOINED]) for low in range(0, len(rest), _JOINED)]
        ids, _ = end_to_end([found.ids for found in self._library.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.cumsum(np.asarray(pc.binary_length(pa.array(rest, pa.large_string())), dtype=np.int64))
        cuts = np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1
        sizes, starts = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        sizes[~joins], sizes[joins] = own_sizes, np.diff(cuts, prepend=0)
        starts[~joins], starts[joins] = np.cumsum(own_sizes) - own_sizes, len(own) + cuts - sizes[joins]
        return gather(np.concatenate([own, ids]), starts, sizes), sizes

    @cached_property
    def pieces(self) -> PieceEncoder:
        return PieceEncoder(self.encode, keeps_spaces=True)


def load_byte_tokenizer(path: str, plain: bool = False) -> ByteTokenizer:
    with open(path, encoding="utf-8") as file:
        return ByteTokenizer(file.read(), plain)
