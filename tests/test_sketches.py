"""The busiest hotels of evenly spread and of one-sided offers."""

import pytest
from pyspark.sql import functions as F

from ratelens.plans.sketches import top_hotels_of


@pytest.mark.parametrize(("names", "each", "large"), [(3_000, 7, 0), (20_000, 3, 0), (60_000, 2, 0), (6_000, 3, 40_000), (90, 5, 10), (0, 0, 0)])
def test_top_hotels_within_their_bounds(spark, names, each, large):
    rows = spark.range(names * each).select((F.col("id") % max(names, 1)).cast("string").alias("hotel_name"))
    rows = rows.union(spark.range(large).select(F.lit("the large one"))).union(spark.range(5).select(F.lit(None).cast("string")))
    got = [tuple(r) for r in top_hotels_of(rows).collect()]
    total = names * each + large
    assert len(got) == len(dict(got)) == min(150, names + bool(large))
    assert all(abs(n - (large if name == "the large one" else each)) <= 0.001 * total for name, n in got)
    assert not large or "the large one" in dict(got)
