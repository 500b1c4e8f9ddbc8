"""One-pass approximate summaries: heavy hitters, distinct counts and quantiles.

All three are mergeable summaries: each task summarises its own rows and
only the small summaries are shuffled, however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.session import checkpoint_root


def heavy_hitters(df: DataFrame, key: str, k: int, capacity: int = 1 << 15) -> DataFrame:
    """The ``k`` most frequent non-NULL values, or all if there are fewer, with estimated counts.

    Built on Spark's frequent-items sketch in one pass.  With ``capacity``
    items tracked an estimate is off by at most about 3.5 N / ``capacity`` for
    N rows.  The sketch leaves out values that are no more frequent than that;
    if it lists too few, as with evenly spread values, others fill the list
    with an estimate of 0, which is within the same bound.
    """
    checkpoint_root(df.sparkSession)
    known = df.where(F.col(key).isNotNull())
    top = known.agg(F.expr(f"approx_top_k(`{key}`, {k}, {capacity})").alias("top")).select(F.inline("top"))
    found = top.select(F.col("item").alias(key), F.col("count").alias("est_count")).checkpoint()
    missing = k - found.count()
    if not missing:
        return found
    others = known.select(key).distinct().join(F.broadcast(found), key, "left_anti").limit(missing)
    return found.unionByName(others.withColumn("est_count", F.lit(0).cast("long")))


def distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per non-NULL ``group``."""
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.approx_count_distinct(value, rsd=rsd).cast("long").alias("est")
    )


def quantiles_per_group(df: DataFrame, group: str, value: str, probs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of non-NULL ``value`` per group; each result is one of the values.

    The rank error is at most about n / ``accuracy``.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    q = F.percentile_approx(value, list(probs), accuracy)
    return rows.groupBy(group).agg(q.alias("_q"))
