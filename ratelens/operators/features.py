"""Feature coding, assembly and repeatable train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.hashing import seeded_hash, split_key, unit_interval
from ratelens.operators.ordering import number_rows


def _text(c: str, df: DataFrame) -> Column:
    dtype = df.schema[c].dataType.simpleString()
    if dtype == "date":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def code_dictionary(df: DataFrame, features: Sequence[str], by_frequency: bool = False) -> DataFrame:
    """Code every distinct value of each feature 0, 1, ... as (feature, value, n, code).

    ``value`` is the value as text (ISO dates).  Sorted coding follows the
    text, which for ISO dates is chronological and for names is code-point
    order.  Frequency coding puts the commonest value first, ties by text.
    The numbering runs on range slices, so a large dictionary such as hotel
    names is never numbered in one task.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), _text(f, df).alias("value")) for f in features])
    allv = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counted = allv.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    if by_frequency:
        counted = counted.withColumn("_neg_n", -F.col("n"))
        order = ["_neg_n", "value"]
    else:
        order = ["value"]
    coded = number_rows(counted, order, group=["feature"], out="code")
    return coded.select("feature", "value", "n", F.col("code").cast("int").alias("code"))


def apply_codes(
    df: DataFrame, dictionary: DataFrame, features: Sequence[str], suffix: str = "_code", bounded: Sequence[str] = ()
) -> DataFrame:
    """Replace each feature by its code from ``dictionary`` as ``<feature><suffix>``.

    Features in ``bounded`` have few values whatever the table's size, such as
    dates; their codes are broadcast, so that no busy value gathers its rows.
    """
    out = df
    for f in features:
        d = dictionary.where(F.col("feature") == f).select(
            F.col("value").alias(f"_v_{f}"), F.col("code").alias(f"{f}{suffix}")
        )
        if f in bounded:
            d = F.broadcast(d)
        out = out.withColumn(f"_v_{f}", _text(f, df)).join(d, f"_v_{f}", "left").drop(f"_v_{f}")
    return out


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric feature columns as one ML vector."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def _ceil_share(n: Column, share: float) -> Column:
    frac = Fraction(str(share))
    return ((n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator)).cast("long")


def exact_holdout(
    df: DataFrame,
    key_parts: Sequence[str | Column],
    seed: int,
    test_share: float,
    tie: str | Column | None = None,
) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_share x n) rows, those smallest by (hash, tie).

    The hash is ``seeded_hash(seed, *key_parts)``; ``tie`` defaults to the
    split key text.  Membership depends only on row content, never on
    partitioning or row order.
    """
    with_h = df.withColumn("_h", seeded_hash(seed, *key_parts)).withColumn(
        "_tie", (F.col(tie) if isinstance(tie, str) else tie) if tie is not None else split_key(seed, *key_parts)
    )
    numbered = number_rows(with_h, ["_h", "_tie"], out="_rank")
    n = numbered.agg(F.count(F.lit(1))).scalar()
    return numbered.withColumn("is_test", F.col("_rank") < _ceil_share(n, test_share)).drop("_h", "_tie", "_rank")


def weighted_holdout(df: DataFrame, key_parts: Sequence[str | Column], seed: int, train_share: float = 0.6) -> DataFrame:
    """Add ``is_test``: a row is held out when its hashed position in [0, 1) is at least ``train_share``."""
    return df.withColumn("is_test", unit_interval(seeded_hash(seed, *key_parts)) >= F.lit(train_share))
