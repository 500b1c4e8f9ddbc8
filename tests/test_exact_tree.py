import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratelens.operators.sketches import heavy_hitters


def test_heavy_hitters_on_flat_and_skewed_data(spark):
    flat = spark.range(100_000).select((F.col("id") % 5000).cast("string").alias("h"))
    got = heavy_hitters(flat, "h", 150).collect()
    assert len(got) == 150 and all(abs(r["est_count"] - 20) <= 100 for r in got)
    skewed = flat.union(spark.range(30_000).select(F.lit("big").alias("h")))
    top = {r["h"]: r["est_count"] for r in heavy_hitters(skewed, "h", 3).collect()}
    assert abs(top["big"] - 30_000) <= 130
