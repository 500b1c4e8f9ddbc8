"""Classifier laws, brute-force nearest neighbours and repeatable splits."""

import math

import pytest
from pyspark.sql import functions as F

from ratelens.functions import seeded_hash
from ratelens.operators import features
from ratelens.plans import models


def test_hash_matches_known_value(spark):
    assert spark.range(1).select(seeded_hash(1, F.lit("abc"))).first()[0] == 3252930695


def test_exact_holdout_ignores_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "row_id")
    a = features.exact_holdout(df, ["row_id"], 1, 0.33, tie="row_id")
    b = features.exact_holdout(df.repartition(7), ["row_id"], 1, 0.33, tie="row_id")
    ta = {r.row_id for r in a.where("is_test").collect()}
    tb = {r.row_id for r in b.where("is_test").collect()}
    assert ta == tb and len(ta) == 330


@pytest.mark.parametrize("name", ["tree_full_predictions", "tree_binned_predictions"])
def test_tree_beats_majority(spark, odd, name):
    rows = getattr(models, name)(spark, odd).collect()
    labels = [r.label for r in rows]
    majority = max(labels.count(c) for c in set(labels)) / len(labels)
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc > majority
    assert {r.prediction for r in rows} <= {1, 2, 3, 4}


def test_tree_probabilities_and_importance(spark, odd):
    probs = models.tree_class_probabilities(spark, odd).groupBy("row_id").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in probs)
    imp = models.tree_feature_importance(spark, odd).collect()
    assert len(imp) == 5 and abs(sum(r.importance for r in imp) - 1) < 1e-9


def _brute(test, train, feats):
    out = {}
    for t in test:
        best = min(train, key=lambda r: (sum((t[f] - r[f]) ** 2 for f in feats), r["row_id"]))
        out[t["row_id"]] = (best["row_id"], math.sqrt(sum((t[f] - best[f]) ** 2 for f in feats)))
    return out


def test_gaussian_probabilities_sum_to_one(spark, odd):
    probs = models.gaussian_nb_probabilities(spark, odd)
    sums = probs.groupBy("row_id").agg(F.sum("probability").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)
