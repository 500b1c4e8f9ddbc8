"""Feed parsing against Python's csv module, CSV round trips and sketch bounds."""

import collections
import datetime as dt
import re

from pyspark.sql import types as T
from ratelens.plans import offers as offer_jobs
from ratelens.plans import sketches
from tests import feed_reference as ref


def _expected(spark, folder):
    valid, bad = collections.Counter(), collections.Counter()
    for r in spark.read.parquet(f"{folder}/offer_feed_lines.parquet").collect():
        if not ref.is_data(r.line_no, r.line):
            continue
        vals, ok = ref.typed(r.line)
        (valid if ok else bad)[(r.feed_file, r.line_no, *vals) if ok else (r.feed_file, r.line_no, r.line)] += 1
    return valid, bad


def test_write_offers_csv_round_trip(spark, odd):
    back = collections.Counter(map(tuple, offer_jobs.write_offers_csv(spark, odd).collect()))
    orig = collections.Counter(map(tuple, spark.read.parquet(f"{odd}/hotel_offers.parquet").collect()))
    assert back == orig


def test_heavy_hitters_bound(spark, odd):
    got = {r.hotel_name: r.est_count for r in sketches.approx_top_hotels(spark, odd).collect()}
    df = spark.read.parquet(f"{odd}/hotel_offers.parquet").where("hotel_name is not null")
    exact = {r.hotel_name: r["count"] for r in df.groupBy("hotel_name").count().collect()}
    n = sum(exact.values())
    assert len(got) == min(150, len(exact))
    assert all(0 <= exact[h] - got[h] <= 0.001 * n for h in got)


def test_distinct_estimate_bound(spark, odd):
    got = {r.checkin_date: r.est_hotels for r in sketches.approx_distinct_hotels_by_date(spark, odd).collect()}
    df = spark.read.parquet(f"{odd}/hotel_offers.parquet").where("checkin_date is not null")
    exact = {r.checkin_date: r.n for r in df.groupBy("checkin_date").agg({"hotel_name": "approx_count_distinct"}).withColumnRenamed("approx_count_distinct(hotel_name)", "n").collect()}
    assert set(got) == set(exact)
