"""Document quality by pairwise ranking (Bradley-Terry).

In a pair of a good and a bad document the good one wins with probability
``sigmoid(s(good) - s(bad))``.  The score ``s`` is linear in a few statistics
of the text, so its weights follow from logistic loss on the differences of
the two documents' statistics.  The threshold between good and bad is the
quantile of the training scores that separates the labels best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.batches import raw_text, scan_words, text_slices
from ratelens.llm.labels import MAX_LABELLED, held_out, training_documents
from ratelens.sources.tables import read_table

KEEP_SCORE = 0.5
N_PAIRS = 50_000
_RIDGE = 1e-3


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of each ASCII byte and of other bytes,
    then the share of words that repeat the word before, the mean word length and the length."""
    data, bounds = raw_text(texts)
    words = scan_words(texts)
    n, sizes, counts = len(texts), np.diff(bounds), np.diff(words.bounds)
    of_byte = np.repeat(np.arange(n), sizes) * 129 + np.minimum(data, 128)
    shares = np.bincount(of_byte, minlength=n * 129).reshape(n, 129) / np.maximum(sizes, 1)[:, None]
    again = np.insert(np.diff(words.hashes) == 0, 0, False) if len(words.hashes) else np.zeros(0, bool)
    again[words.bounds[:-1][counts > 0]] = False
    repeats = np.diff(np.concatenate([[0], np.cumsum(again)])[words.bounds]) / np.maximum(counts, 1)
    return np.column_stack([np.sqrt(shares), repeats, sizes / np.maximum(counts, 1) / 10, np.log1p(counts) / 10])


@dataclass(frozen=True)
class Ranker:
    """Weights of the statistics and the threshold on their sum."""

    weights: np.ndarray
    threshold: float

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """0 to 1; above 0.5 the text ranks above the threshold."""
        return 1 / (1 + np.exp(-np.clip(statistics @ self.weights - self.threshold, -500, 500)))


def fit_ranker(statistics: np.ndarray, labels: np.ndarray, n_pairs: int = N_PAIRS, seed: int = 0) -> Ranker:
    """Fit on random pairs of one good and one bad text; without both labels every score is 0.5."""
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    weights = np.zeros(statistics.shape[1])
    if not len(good) or not len(bad):
        return Ranker(weights, 0.0)
    random = np.random.default_rng(seed)
    margin = statistics[random.choice(good, n_pairs)] - statistics[random.choice(bad, n_pairs)]
    for _ in range(25):  # Newton's method
        lost = 1 / (1 + np.exp(np.clip(margin @ weights, -500, 500)))
        slope = margin.T @ lost / n_pairs - _RIDGE * weights
        curve = (margin * (lost * (1 - lost))[:, None]).T @ margin / n_pairs + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    scores = statistics @ weights
    order = np.argsort(scores, kind="stable")
    errors = np.concatenate([[0], np.cumsum(labels[order] == 1)]) + np.concatenate([np.cumsum((labels[order] == 0)[::-1])[::-1], [0]])
    ranks = np.flatnonzero(errors == errors.min())
    quantile = (ranks[len(ranks) // 2]) / len(scores)
    return Ranker(weights, float(np.quantile(scores, quantile, method="midpoint")))


def train_ranker(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Ranker:
    """Fit on at most ``max_labelled`` documents; only their statistics reach the driver."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = text_statistics(part["text"])
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], pa.array(list(rows))], ["doc_id", "label", "x"])

    table = training_documents(docs, labels, "quality", max_labelled).mapInArrow(run, "doc_id long, label int, x array<double>").toArrow().sort_by("doc_id")
    if not len(table):
        return Ranker(text_statistics(pa.array([""]))[0] * 0, 0.0)
    return fit_ranker(np.stack(table["x"].to_numpy()), table["label"].to_numpy())


def add_quality(docs: DataFrame, ranker: Ranker, text: str = "text", out: str = "score") -> DataFrame:
    """Add the score of every text, in place of any column of that name; null texts count as empty."""
    keep = [c for c in docs.columns if c != out]
    schema = docs.select(*keep, F.lit(0.0).alias(out)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            scores = ranker.score(text_statistics(part[text]))
            yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(scores)], [*keep, out])

    return docs.select(*keep).mapInArrow(run, schema)


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, all columns unchanged."""
    ranker = train_ranker(docs, labels)
    return add_quality(docs, ranker, out="__quality").where(F.col("__quality") >= least).drop("__quality")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and whether it is good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = add_quality(docs, train_ranker(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
