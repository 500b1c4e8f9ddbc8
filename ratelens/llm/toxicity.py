"""Toxic documents by a support vector machine over a subsequence string kernel.

Two words are alike in this kernel if they share subsequences of three
characters, gaps allowed; a subsequence counts the less, the further it is
stretched.  A misspelt insult, or one with characters put in between, thus
stays close to the plain word.

Labels are given for documents, but a few words make a document toxic.  The
witnesses are the words that are far more frequent in toxic than in clean
training documents.  The machine learns to tell witnesses from the words of clean
documents, seen through their kernel values with a set of landmark words
(Nyström's approximation).  Because the kernel has explicit features, what is
learned folds into one weight per feature.  A logistic curve turns the number of
a document's toxic words, and its length, into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.batches import text_slices
from ratelens.llm.labels import held_out, training_documents
from ratelens.session import checkpoint_root
from ratelens.sources.tables import read_table

TOXIC_SCORE = 0.7
TOXIC_WORD = 0.5
MAX_LABELLED = 10_000
MIN_SHARE = 0.015  # of the toxic training documents that a witness occurs in
MIN_RATIO = 6.0  # how much more frequent it is there than in clean ones
MAX_WITNESSES = 500
N_LANDMARKS = 320
N_CLEAN_WORDS = 6_000
_DECAY = 0.7
_SPAN = 6
_LONGEST = 30
_FEATURES = 1 << 16
_MAX_WORDS = 1 << 20


def plain_word(word: str) -> str:
    """Letters and digits in lower case: what is left of ``St*up.id!!`` is ``stupid``."""
    word = word.lower()
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


def _subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every word (with marks at both ends) the hashed three-character subsequences and their
    weights, scaled to length one; and which word each row belongs to, as long words take several."""
    rows, owner = [], []
    for number, word in enumerate(words):
        marked = f"<{word}>"
        for low in range(0, max(1, len(marked) - _SPAN), _LONGEST - _SPAN):
            rows.append(marked[low : low + _LONGEST])
            owner.append(number)
    codes = np.array(rows, f"U{_LONGEST + _SPAN}").view(np.uint32).reshape(len(rows), -1)
    hashes, weights = [], []
    for i, j in combinations(range(1, _SPAN), 2):
        a, b, c = codes[:, :_LONGEST], codes[:, i : i + _LONGEST], codes[:, j : j + _LONGEST]
        mixed = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) ^ c * np.uint32(0x27D4EB2F)
        hashes.append((mixed * np.uint32(0x165667B1)) >> np.uint32(16))
        weights.append(np.where(c > 0, np.float32(_DECAY ** (j + 1)), np.float32(0)))
    weight = np.concatenate(weights, axis=1)
    weight /= np.maximum(np.sqrt((weight**2).sum(axis=1, keepdims=True)), 1e-9)
    return np.concatenate(hashes, axis=1), weight, np.array(owner)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values, one row per word and one column per landmark."""
    table = np.zeros((_FEATURES, len(landmarks)), np.float32)
    hashes, weights, owner = _subsequences(landmarks)
    np.add.at(table, (hashes, owner[:, None]), weights)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for low in range(0, len(words), 128):
        hashes, weights, owner = _subsequences(words[low : low + 128])
        np.maximum.at(out, low + owner, np.einsum("rf,rfm->rm", weights, table[hashes]))
    return out


def _fit_svm(x: np.ndarray, sign: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    penalty = ridge * np.diag([*np.ones(x.shape[1] - 1), 1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = sign * (x @ w) < 1
        a = x[active] * weight[active, None]
        new = np.linalg.solve(a.T @ x[active] + penalty, a.T @ sign[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns, and a bias, that give the probability of ``y``."""
    rows = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(len(w))
        w = w + np.linalg.solve(curve, rows.T @ (y - p) - 1e-2 * w)
    return w


@dataclass
class WordScorer:
    """Scores words by one weight per kernel feature, and remembers them."""

    features: np.ndarray
    bias: float
    curve: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, -500.0]))
    seen: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}}

    def score_words(self, words: list[str]) -> np.ndarray:
        """Above 0: more like a witness than like a clean word."""
        out = np.full(len(words), -np.inf)
        for low in range(0, len(words), 1024):
            hashes, weights, owner = _subsequences(words[low : low + 1024])
            np.maximum.at(out, low + owner, (self.features[hashes] * weights).sum(axis=1) + self.bias)
        return out

    def _score_pieces(self, pieces: list[str]) -> np.ndarray:
        if len(self.seen) > _MAX_WORDS:
            self.seen.clear()
        new = [piece for piece in pieces if piece not in self.seen]
        if new:
            self.seen.update(zip(new, self.score_words([plain_word(piece) for piece in new]).tolist(), strict=True))
        return np.array([self.seen[piece] for piece in pieces], np.float64)

    def count_toxic(self, texts: pa.Array) -> np.ndarray:
        """Per text the logarithms of one plus its toxic words, and one plus all its words."""
        words, bounds = split_words(texts)
        coded = words.dictionary_encode()
        toxic = (self._score_pieces(coded.dictionary.to_pylist()) > TOXIC_WORD)[np.asarray(coded.indices)]
        return np.log1p(np.column_stack([np.diff(np.concatenate([[0], np.cumsum(toxic)])[bounds]), np.diff(bounds)]))

    def probability(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.count_toxic(texts) @ self.curve[:-1] + self.curve[-1], -500, 500)))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where each text's begin.

    In a run of four or more single characters, as in ``i d i o t``, the first
    is replaced by the whole run.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = np.asarray(lists.offsets, dtype=np.int64)
    words = lists.flatten()
    single = np.asarray(pc.utf8_length(words)) == 1
    four = np.flatnonzero(single[:-3] & single[1:-2] & single[2:-1] & single[3:]) if len(single) > 3 else []
    if len(four):
        joined, text_of, last = {}, np.searchsorted(bounds - bounds[0], four, "right"), -1
        for first, text in zip(four.tolist(), text_of.tolist(), strict=True):
            if first > last:
                end, last = int(bounds[text] - bounds[0]), first
                while last < end and single[last]:
                    last += 1
                joined[first] = "".join(words.slice(first, last - first).to_pylist())
        mask = np.zeros(len(words), bool)
        mask[list(joined)] = True
        words = pc.replace_with_mask(words, pa.array(mask), pa.array(list(joined.values()), words.type))
    return words, bounds - bounds[0]


def _words_of(docs: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 1 << 20):
            words, bounds = split_words(part["text"])
            words = words.to_pylist()
            own = [sorted({w for piece in words[low:high] if (w := plain_word(piece))}) for low, high in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], pa.array(own, pa.list_(pa.string()))], ["doc_id", "label", "words"])

    return docs.mapInArrow(run, "doc_id long, label int, words array<string>").select("doc_id", "label", F.explode("words").alias("word"))


def train_scorer(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> WordScorer:
    """Learn from at most ``max_labelled`` labelled documents, none of them held out.

    The driver receives at most ``MAX_WITNESSES`` witnesses and
    ``N_CLEAN_WORDS`` clean words.  Without documents of both kinds, or
    without a witness, every probability is 0.
    """
    checkpoint_root(docs.sparkSession)
    never = WordScorer(np.zeros(_FEATURES, np.float32), 0.0)
    training = training_documents(docs, labels, "toxic", max_labelled).checkpoint()
    words = _words_of(training)
    # Copies of a document mostly share their longest word, which others rarely have, and so count once.
    longest = words.groupBy("doc_id", "label").agg(F.max(F.struct(F.length("word"), "word")).alias("longest")).checkpoint()
    n = {row["label"]: row["n"] for row in longest.groupBy("label").agg(F.count_distinct("longest").alias("n")).collect()}
    if not n.get(0) or not n.get(1):
        return never
    once = words.join(longest, ["doc_id", "label"]).select("word", "label", "longest").distinct()
    counts = once.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ratio = (F.col("toxic") / n[1]) / ((F.col("clean") + 1) / n[0])
    counts = counts.withColumn("ratio", ratio).checkpoint()
    accused = counts.where((F.col("toxic") >= max(2, MIN_SHARE * n[1])) & (F.col("ratio") >= MIN_RATIO))
    found = accused.orderBy(F.desc("toxic"), "word").limit(MAX_WITNESSES).collect()
    witnesses, votes = [row["word"] for row in found], [row["toxic"] for row in found]
    if not witnesses:
        return never
    clean = counts.where((F.col("clean") > 0) & (F.col("ratio") < MIN_RATIO / 2)).select("word", "clean")
    common = clean.orderBy(F.desc("clean"), "word").limit(N_CLEAN_WORDS // 3)
    mixed = clean.orderBy(F.xxhash64("word"), "word").limit(N_CLEAN_WORDS // 3)
    others = {row["word"] for row in common.union(mixed).collect()} - set(witnesses)
    scorer = _fit_words(witnesses, votes, sorted(others))

    clean_words = sorted(others)
    for _ in range(2):  # learn again from the clean words that look most like witnesses
        near = _score_words(clean.select("word"), scorer).orderBy(F.desc("score"), "word").limit(N_CLEAN_WORDS // 3)
        hard = [row["word"] for row in near.collect() if row["word"] not in witnesses]
        clean_words = list(dict.fromkeys(hard + clean_words))
        scorer = _fit_words(witnesses, votes, clean_words)
    table = _count_toxic(training, scorer).toArrow().sort_by([("toxic", "ascending"), ("all", "ascending")])
    scorer.curve = _fit_logistic(np.column_stack([table["toxic"], table["all"]]), np.asarray(table["label"]))
    return scorer


def _count_toxic(training: DataFrame, scorer: WordScorer) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            toxic, words = scorer.count_toxic(part["text"]).T
            yield pa.RecordBatch.from_arrays([part["label"], pa.array(toxic), pa.array(words)], ["label", "toxic", "all"])

    return training.select("label", "text").mapInArrow(run, "label int, toxic double, all double")


def _score_words(words: DataFrame, scorer: WordScorer) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(scorer.score_words(batch["word"].to_pylist()))], ["word", "score"])

    return words.mapInArrow(run, "word string, score double")


def _fit_words(witnesses: list[str], votes: list[int], clean: list[str]) -> WordScorer:
    some = clean[: N_LANDMARKS * 2 // 3]
    landmarks = witnesses[: N_LANDMARKS - len(some)] + some
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
    x = kernel(witnesses + clean, landmarks) @ whiten
    sign = np.concatenate([np.ones(len(witnesses)), -np.ones(len(clean))])
    weight = np.concatenate([np.array(votes, float) / max(sum(votes), 1), np.full(len(clean), 1 / max(len(clean), 1))]) * 2000
    w = _fit_svm(x, sign, weight)
    features = np.zeros(_FEATURES, np.float32)
    hashes, weights, owner = _subsequences(landmarks)
    np.add.at(features, hashes, weights * (whiten @ w[:-1])[owner][:, None].astype(np.float32))
    return WordScorer(features, float(w[-1]))


def add_toxicity(docs: DataFrame, scorer: WordScorer, text: str = "text", out: str = "score") -> DataFrame:
    """Replace the text by the probability that it is toxic; null texts count as empty."""
    keep = [c for c in docs.columns if c not in (text, out)]
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(shared.value.probability(part[text]))], [*keep, out])

    return docs.select(*keep, text).mapInArrow(run, docs.select(*keep, F.lit(0.0).alias(out)).schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document to be toxic, and whether it reaches ``TOXIC_SCORE``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = add_toxicity(docs, train_scorer(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
