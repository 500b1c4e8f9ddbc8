"""Global order without one partition.

A window with no PARTITION BY, or one partitioned by a handful of values,
sends every row to one task.  These helpers range-partition the rows on the
ordering instead, do the ordered work inside each slice, and carry totals
from earlier slices through a table with one row per (slice, group).  That
table is broadcast, so the grouping columns must take few values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_MASK = (1 << 33) - 1


def _slices(df: DataFrame, order: Sequence[str], group: Sequence[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in (*group, *order)]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__rn_slice", F.spark_partition_id())
        .withColumn("__rn_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)))
    )
    # Slice boundaries come from sampling and row ids from arrival order; a
    # reliable checkpoint freezes both so every branch below sees the same.
    return ranged.checkpoint(eager=True)


def _join_carry(ranged: DataFrame, carry: DataFrame, group: Sequence[str]) -> DataFrame:
    cond = [ranged["__rn_slice"] == carry["__rn_slice"]] + [ranged[g].eqNullSafe(carry[g]) for g in group]
    carry_cols = [c for c in carry.columns if c not in ("__rn_slice", *group)]
    return ranged.join(F.broadcast(carry), cond, "inner").select(ranged["*"], *[carry[c] for c in carry_cols])


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: each row's 0-based place within its group, ascending by ``order``.

    Equal keys get distinct consecutive numbers, as ``row_number`` does.
    """
    ranged = _slices(df, order, group, partitions)
    per_slice = ranged.groupBy("__rn_slice", *group).agg(
        F.min("__rn_pos").alias("__rn_first"), F.count(F.lit(1)).alias("__rn_cnt")
    )
    w = Window.partitionBy(*group).orderBy("__rn_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.withColumn("__rn_before", F.coalesce(F.sum("__rn_cnt").over(w), F.lit(0))).drop("__rn_cnt")
    joined = _join_carry(ranged, carry, group)
    return joined.withColumn(out, (F.col("__rn_pos") - F.col("__rn_first") + F.col("__rn_before")).cast("long")).drop(
        "__rn_slice", "__rn_pos", "__rn_first", "__rn_before"
    )


def running_scan(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    sums: Sequence[str] = (),
    lasts: Sequence[str] = (),
    before: Sequence[str] = (),
    nexts: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sums and last non-NULL values within each group, ascending by ``order``.

    Adds ``<c>_cum`` for each column in ``sums``, ``<c>_last`` for each in
    ``lasts``.  For each in ``before``, ``<c>_before`` is the last non-NULL value
    of the rows before this one; for each in ``nexts``, ``<c>_next`` is the
    first one from this row on.  Rows with equal ordering keys are accumulated one by one, so
    callers should make the ordering unique.
    """
    ranged = _slices(df, order, group, partitions)
    local = Window.partitionBy("__rn_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy("__rn_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # A frame up to the last row would be read anew for every row; from the other end it only grows.
    below = Window.partitionBy("__rn_slice", *group).orderBy(*[F.desc_nulls_last(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    scanned = ranged.select(
        "*",
        *[F.sum(c).over(local).alias(f"_ls_{c}") for c in sums],
        *[F.last(c, ignorenulls=True).over(local).alias(f"_ll_{c}") for c in lasts],
        *[F.last(c, ignorenulls=True).over(above).alias(f"_lb_{c}") for c in before],
        *[F.last(c, ignorenulls=True).over(below).alias(f"_ln_{c}") for c in nexts],
    )
    carried = list(dict.fromkeys([*lasts, *before]))
    order_struct = F.struct(*[F.col(c) for c in order])
    per_slice = ranged.groupBy("__rn_slice", *group).agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sums],
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"_z_{c}") for c in carried],
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"_a_{c}") for c in nexts],
    )
    earlier = Window.partitionBy(*group).orderBy("__rn_slice").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*group).orderBy("__rn_slice").rowsBetween(1, Window.unboundedFollowing)
    carry = per_slice.select(
        "__rn_slice", *group,
        *[F.first(f"_a_{c}", ignorenulls=True).over(later).alias(f"_cn_{c}") for c in nexts],
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_cs_{c}") for c in sums],
        *[F.last(f"_z_{c}", ignorenulls=True).over(earlier).alias(f"_cl_{c}") for c in carried],
    )
    joined = _join_carry(scanned, carry, group)
    outs: dict[str, Column] = {}
    for c in sums:
        outs[f"{c}_cum"] = F.col(f"_ls_{c}") + F.col(f"_cs_{c}")
    for c in lasts:
        outs[f"{c}_last"] = F.coalesce(F.col(f"_ll_{c}"), F.col(f"_cl_{c}"))
    for c in before:
        outs[f"{c}_before"] = F.coalesce(F.col(f"_lb_{c}"), F.col(f"_cl_{c}"))
    for c in nexts:
        outs[f"{c}_next"] = F.coalesce(F.col(f"_ln_{c}"), F.col(f"_cn_{c}"))
    helper = ["__rn_slice", "__rn_pos"] + [f"_ls_{c}" for c in sums] + [f"_cs_{c}" for c in sums]
    helper += [f"_ll_{c}" for c in lasts] + [f"_lb_{c}" for c in before] + [f"_cl_{c}" for c in carried]
    helper += [f"_{kind}_{c}" for c in nexts for kind in ("ln", "cn")]
    return joined.withColumns(outs).drop(*helper)
