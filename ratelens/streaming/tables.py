"""Exactly-once output tables written from ``foreachBatch``.

Every micro-batch writes a new version folder named by the batch id and a
fresh suffix, then records a commit marker for the batch id.  A batch
replayed after a failure finds its marker and writes nothing, and a
version without a marker is never read.  Nothing is deleted: readers take
the newest committed version (snapshot tables) or all committed versions
(append tables); old versions are left to the retention policy of the
storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _commits(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return (
            spark.read.schema("batch long, folder string").option("recursiveFileLookup", "true")
            .json(f"{table}/_commits")
        )
    except AnalysisException:
        return None


def is_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    c = _commits(spark, table)
    return c is not None and not c.where(F.col("batch") == batch_id).isEmpty()


def commit_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as the version of ``batch_id`` unless that batch is already committed."""
    spark = df.sparkSession
    if is_committed(spark, table, batch_id):
        return
    folder = f"{table}/v_{batch_id:012d}_{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(folder)
    spark.createDataFrame([(batch_id, folder)], "batch long, folder string").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{table}/_commits/{batch_id:012d}_{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest committed snapshot, or an empty table."""
    c = _commits(spark, table)
    row = None if c is None else c.orderBy(F.col("batch").desc()).select("folder").first()
    if row is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(row[0])


def all_versions(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Union of every committed append batch (one folder per batch id)."""
    c = _commits(spark, table)
    folders = [] if c is None else [r[0] for r in c.groupBy("batch").agg(F.min("folder").alias("f")).select("f").collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str], drop: DataFrame | None = None) -> DataFrame:
    """Rows of ``current`` whose key is neither changed nor dropped, plus ``changes``.

    Keys match NULL-safely, so a NULL key is a value of its own.
    """
    gone = changes.select(*keys)
    if drop is not None:
        gone = gone.unionByName(drop.select(*keys))
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(gone[k])
        cond = c if cond is None else cond & c
    kept = current.join(gone, cond, "left_anti")
    return kept.unionByName(changes.select(*current.columns))
