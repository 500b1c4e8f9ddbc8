"""Distributed numbering and running scans equal a single-partition window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ratelens.operators.ordering import number_rows, running_scan


def test_number_rows_per_group(spark):
    df = spark.range(500).select((F.col("id") % 3).alias("g"), F.rand(3).alias("v"))
    got = {(r.g, r.v): r.position for r in number_rows(df, ["v"], group=["g"], partitions=5).collect()}
    w = Window.partitionBy("g").orderBy("v")
    exp = {(r.g, r.v): r.p for r in df.select("g", "v", (F.row_number().over(w) - 1).alias("p")).collect()}
    assert got == exp


def test_running_scan(spark):
    df = spark.range(300).select((F.col("id") % 2).alias("g"), F.col("id").alias("k"),
                                 F.when(F.col("id") % 7 == 0, F.col("id")).alias("x"), F.lit(1).alias("one"))
    got = {r.k: (r.one_cum, r.x_last) for r in running_scan(df, ["k"], group=["g"], sums=["one"], lasts=["x"], partitions=4).collect()}
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    exp = {r.k: (r.c, r.l) for r in df.select("k", F.sum("one").over(w).alias("c"), F.last("x", True).over(w).alias("l")).collect()}
    assert got == exp
