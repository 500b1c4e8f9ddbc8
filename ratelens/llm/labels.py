"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that is kept for testing and never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``max_labelled`` labelled documents, none held out.

    If there are more, those with the smallest seeded hash of their id are
    taken, the same ones on every run.  Rows without an id or a label are no
    training rows, nor are documents that are labelled both 0 and 1.
    """
    known = labels.select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    known = known.where(F.col("__id").isNotNull() & ~held_out(F.col("__id")))
    known = known.groupBy("__id").agg(F.min("label").alias("label"), F.max("label").alias("highest")).where("label = highest").drop("highest")
    chosen = known.orderBy(F.xxhash64("__id", F.lit(7)), "__id").limit(max_labelled)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).select("doc_id", "text", "label")
