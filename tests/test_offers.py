"""Enrichment, best offers and per-hotel top rows on a small golden table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.operators import relational as rel
from ratelens.plans.offers import enrich
from ratelens.plans.profiles import matrix_of
from ratelens.schema import OFFERS_SCHEMA

# Made-up offers: three hotels, ties, a zero price and a snapshot after check-in.
GOLDEN = [
    (1, "2015-07-17", "2015-08-12", 5, 1200, 1000, 1, 6, "Alder", 4),
    (1, "2015-07-17", "2015-08-12", 5, 1200, 900, 2, 6, "Alder", 4),
    (1, "2015-07-17", "2015-08-12", 5, 1200, 900, 3, 6, "Alder", 4),
    (2, "2015-07-18", "2015-08-12", 5, 1089, 999, 1, 5, "Alder", 4),
    (2, "2015-07-18", "2015-08-13", 5, 2000, 1800, 4, 5, "Alder", 4),
    (1, "2015-07-17", "2015-08-12", 5, 1000, 800, 1, 3, "Birch", 3),
    (1, "2015-07-17", "2015-08-13", 5, 1600, 1300, 4, 3, "Birch", 3),
    (2, "2015-07-18", "2015-08-13", 5, 1600, 1400, 2, 2, "Birch", 3),
    (2, "2015-07-18", "2015-10-01", 5, 500, 450, 3, 9, "Cedar", 2),
    (2, "2015-07-18", "2015-07-16", 5, 0, 0, 1, 0, "Cedar", 2),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (r[0], dt.date.fromisoformat(r[1]), dt.date.fromisoformat(r[2]), *r[3:], i)
        for i, r in enumerate(GOLDEN)
    ]
    return spark.createDataFrame(rows, T.StructType(OFFERS_SCHEMA.fields + [T.StructField("_row", T.LongType())]))


def _ordered(df):
    return df.orderBy("_row").collect()


def test_enrichment_columns(golden):
    rows = _ordered(enrich(golden))
    assert [r.day_diff for r in rows] == [26, 26, 26, 25, 26, 26, 27, 26, 75, -2]
    assert [r.week_day for r in rows] == ["Wednesday"] * 4 + ["Thursday", "Wednesday", "Thursday", "Thursday", "Thursday", "Thursday"]
    assert [r.discount_diff for r in rows] == [200, 300, 300, 90, 200, 200, 300, 200, 50, 0]
    perc = [r.discount_perc for r in rows]
    assert perc[9] is None
    assert [round(p, 4) for p in perc[:9]] == [16.6667, 25.0, 25.0, 8.2645, 10.0, 20.0, 18.75, 12.5, 10.0]


def test_best_offer_per_group(golden):
    best = rel.best_offers(enrich(golden)).collect()
    got = {(str(r.snapshot_date), str(r.checkin_date), r.hotel_name): (r.discount_code, r.discount_diff) for r in best}
    assert got[("2015-07-17", "2015-08-12", "Alder")] == (2, 300)  # tie between codes 2 and 3
    assert len(best) == 8
    assert sum(r.discount_code for r in best) == 2 + 1 + 4 + 1 + 4 + 2 + 3 + 1


# Made-up groups probing the arg-max: extreme values and codes, ties, NULL codes,
# a group whose best row has no code, and a group with no value at all.
_ARGMAX_ROWS = [
    ("g1", 9223372036854775807, 5), ("g1", 9223372036854775807, -2147483648), ("g1", 0, 1),
    ("g2", -9223372036854775808, 2147483647), ("g2", -9223372036854775808, None),
    ("g3", 7, None), ("g3", 7, 3), ("g3", 7, 2147483647), ("g3", 6, -5),
    ("g4", 10, None), ("g4", 9, 1),
    ("g5", None, 4),
    ("g6", -1, 0), ("g6", -1, -1),
]


def _argmax_brute(rows):
    out = {}
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key and r[1] is not None]
        if not group:
            continue
        top = max(r[1] for r in group)
        codes = [r[2] for r in group if r[1] == top and r[2] is not None]
        if codes:
            out[key] = (min(codes), top)
    return out


@pytest.mark.parametrize("value_type", ["long", "double"])
def test_best_per_group_edge_values(spark, value_type):
    rows = _ARGMAX_ROWS if value_type == "long" else [(k, None if v is None else float(v % 1000), c) for k, v, c in _ARGMAX_ROWS]
    df = spark.createDataFrame(rows, f"k string, v {value_type}, c int")
    best = rel.best_per_group(df, ["k"], value="v", code="c")
    assert {r.k: (r.c, r.v) for r in best.collect()} == _argmax_brute(rows)
    assert best.schema["v"].dataType == df.schema["v"].dataType


def test_top_rows_by_number_and_text(golden):
    e = enrich(golden)
    kept = sorted(r._row for r in rel.max_rows_per_group(e, "hotel_name", "discount_diff").collect())
    assert kept == [1, 2, 6, 8]
    kept_text = sorted(r._row for r in rel.max_rows_per_group(e, "hotel_name", "discount_diff", as_text=True).collect())
    assert kept_text == [3, 6, 8]


def test_top_rows_keep_null_keys(spark):
    df = spark.createDataFrame(
        [(None, 5), ("a", None), ("a", 3), ("a", 7), ("a", 7)], "hotel_name string, discount_diff long"
    )
    kept = sorted(rel.max_rows_per_group(df, "hotel_name", "discount_diff").collect(), key=str)
    assert sorted(map(tuple, kept), key=str) == sorted([(None, 5), ("a", None), ("a", 7), ("a", 7)], key=str)


def test_small_matrix(golden):
    m = {(r.hotel_name, r.combo): r.value for r in matrix_of(golden.drop("_row"), hotels=2, dates=2).collect()}
    assert round(m[("Alder", "2015-08-12_1")], 1) == 19.9
    assert m[("Alder", "2015-08-12_2")] == 10.0
    assert m[("Alder", "2015-08-13_2")] == -1.0
    assert m[("Alder", "2015-08-13_4")] == 100.0
    assert m[("Birch", "2015-08-12_1")] == 0.0
    assert m[("Birch", "2015-08-13_2")] == 60.0
    assert len(m) == 10


def test_equal_prices_scale_to_zero(spark):
    rows = [(1, dt.date(2026, 1, 1), dt.date(2026, 2, 1), 1, 100, 90, 1, 1, "A", 3),
            (1, dt.date(2026, 1, 1), dt.date(2026, 2, 1), 1, 100, 90, 2, 1, "B", 3)]
    m = matrix_of(spark.createDataFrame(rows, OFFERS_SCHEMA)).collect()
    assert sorted(r.value for r in m) == [-1.0, -1.0, 0.0, 0.0]
