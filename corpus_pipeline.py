"""Cleans a corpus of documents for language-model training, stage by stage.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of tables.  Stages hand their documents on as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm.bpe import encode_documents, load_bpe
from ratelens.llm.contamination import drop_contaminated
from ratelens.llm.quality import keep_good_documents
from ratelens.llm.simhash import drop_near_duplicates
from ratelens.llm.substrings import remove_repeated_passages
from ratelens.session import new_run_dir
from ratelens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of the texts that also occur elsewhere; ``n_chars`` follows the text."""
    shorter = remove_repeated_passages(docs, n_words="__n_words", n_removed="__n_removed")
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(F.col("__n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return shorter.select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text, ready for training."""
    return encode_documents(docs, load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's stored result."""
    path = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
