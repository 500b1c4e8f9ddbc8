"""Discount-code classifiers trained on encoded best-offer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import classify, features, neighbors
from ratelens.operators.exact_tree import grow_tree
from ratelens.schema import CODE_FEATURES
from ratelens.sources.tables import read_table

FIVE = list(CODE_FEATURES)
FOUR = FIVE[:4]


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "code_training_rows").withColumnRenamed("discount_code", "label")


def _exact(spark: SparkSession, folder: str, seed: int = 1, share: float = 0.25) -> DataFrame:
    return features.exact_holdout(_rows(spark, folder), ["row_id"], seed, share, tie="row_id")


def _weighted(spark: SparkSession, folder: str) -> DataFrame:
    return features.weighted_holdout(_rows(spark, folder), ["row_id"], seed=0, train_share=0.6)


def _materialised(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = split.checkpoint(eager=True)
    return split.where(~F.col("is_test")), split.where(F.col("is_test"))


def exact_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly a quarter of the rows held out by seeded hash (seed 1)."""
    return _exact(spark, folder).select("row_id", "is_test")


def weighted_split(spark: SparkSession, folder: str) -> DataFrame:
    """About 40% of the rows held out, row by row, by seeded hash (seed 0)."""
    return _weighted(spark, folder).select("row_id", "is_test")


def tree_full_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Unpruned Gini tree on five features; predictions for the held-out quarter."""
    train, test = _materialised(_exact(spark, folder))
    return grow_tree(train, test, FIVE).scored.select("row_id", "label", "prediction")


def tree_class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf class shares of the unpruned tree for every held-out row and class."""
    train, test = _materialised(_exact(spark, folder))
    tree = grow_tree(train, test, FIVE)
    return classify.explode_probs(tree.scored, "row_id", tree.classes)


def tree_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's share of the unpruned tree's total Gini decrease."""
    train, _ = _materialised(_exact(spark, folder))
    return spark.createDataFrame(grow_tree(train, train.limit(0), FIVE).importances(), "feature string, importance double")


def tree_binned_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-20, 32-bin Gini tree on four features over the weighted split."""
    train, test = _materialised(_weighted(spark, folder))
    model = classify.fit_tree(train, FOUR, max_depth=20, max_bins=32)
    return model.transform(test).select("row_id", "label", "prediction")


def gaussian_nb_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes on five features; predictions for the held-out quarter."""
    train, test = _materialised(_exact(spark, folder))
    model = classify.fit_gaussian_nb(train, FIVE)
    return model.predict(test).select("row_id", "label", "prediction")


def gaussian_nb_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes posterior of every class for every held-out row."""
    train, test = _materialised(_exact(spark, folder))
    model = classify.fit_gaussian_nb(train, FIVE)
    return classify.explode_probs(model.probabilities(test), "row_id", model.classes)


def multinomial_nb_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing on four features, weighted split."""
    train, test = _materialised(_weighted(spark, folder))
    model = classify.fit_multinomial_nb(train, FOUR)
    return model.predict(test).select("row_id", "label", "prediction")


def knn_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Label of the nearest training row (smallest row_id among ties), seed-42 split of 33%."""
    train, test = _materialised(_exact(spark, folder, seed=42, share=0.33))
    nn = neighbors.classify_nearest(test, train, FIVE)
    return nn.select("row_id", "label", "prediction", "neighbour_id")


def approx_knn_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Label of a training row within 1.1 x the least distance, for a cheaper search."""
    train, test = _materialised(_exact(spark, folder, seed=42, share=0.33))
    nn = neighbors.classify_nearest(test, train, FIVE, slack=1.1)
    return nn.select("row_id", "label", "neighbour_id", "distance", "prediction")


# ---- reference SQL (DuckDB) ---------------------------------------------------


def _split_cte(seed: int, num: int, den: int) -> str:
    return f"""r AS (
  SELECT *, ('0x' || substr(md5('{seed}|' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT AS h FROM code_training_rows
), o AS (
  SELECT *, row_number() OVER (ORDER BY h, row_id) - 1 AS rk, count(*) OVER () AS n FROM r
), s AS (
  SELECT *, rk < (n * {num} + {den - 1}) // {den} AS is_test FROM o
)"""


_WEIGHTED_CTE = """s AS (
  SELECT *, ('0x' || substr(md5('0|' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 >= 0.6 AS is_test
  FROM code_training_rows
)"""

EXACT_HOLDOUT_SPLIT_SQL = f"WITH {_split_cte(1, 1, 4)} SELECT row_id, is_test FROM s"
WEIGHTED_SPLIT_SQL = f"WITH {_WEIGHTED_CTE} SELECT row_id, is_test FROM s"

_F5 = ["snapshot_code", "checkin_code", "hotel_code", "weekday_code", "day_diff"]


def _gaussian_cte() -> str:
    stats = ", ".join(f"avg({f}) AS m_{f}, var_pop({f}) + e AS v_{f}" for f in _F5)
    greatest = ", ".join(f"var_pop({f})" for f in _F5)
    joint = " ".join(
        f"- 0.5 * ln(2 * pi() * v_{f}) - ({f} - m_{f}) ^ 2 / (2 * v_{f})" for f in _F5
    )
    return f"""{_split_cte(1, 1, 4)},
tr AS (SELECT * FROM s WHERE NOT is_test), te AS (SELECT * FROM s WHERE is_test),
eps AS (SELECT 1e-9 * greatest({greatest}) AS e FROM tr),
st AS (SELECT discount_code AS c, count(*) AS nc, {stats} FROM tr, eps GROUP BY discount_code, e),
tot AS (SELECT count(*) AS nt FROM tr),
j AS (
  SELECT te.row_id, te.discount_code AS label, st.c, ln(st.nc / tot.nt) {joint} AS lj
  FROM te, st, tot
), b AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY lj DESC, c) AS rn,
         exp(lj - max(lj) OVER (PARTITION BY row_id)) AS ex
  FROM j
)"""


GAUSSIAN_NB_PREDICTIONS_SQL = f"""WITH {_gaussian_cte()}
SELECT row_id, label, CAST(c AS INTEGER) AS prediction FROM b WHERE rn = 1"""
GAUSSIAN_NB_PROBABILITIES_SQL = f"""WITH {_gaussian_cte()}
SELECT row_id, CAST(c AS INTEGER) AS class, ex / sum(ex) OVER (PARTITION BY row_id) AS probability FROM b"""

MULTINOMIAL_NB_PREDICTIONS_SQL = f"""WITH {_WEIGHTED_CTE},
tr AS (SELECT * FROM s WHERE NOT is_test), te AS (SELECT * FROM s WHERE is_test),
st AS (SELECT discount_code AS c, count(*) AS nc, sum(snapshot_code) AS s1, sum(checkin_code) AS s2,
              sum(hotel_code) AS s3, sum(weekday_code) AS s4 FROM tr GROUP BY discount_code),
k AS (SELECT count(*) AS k, sum(nc) AS n FROM st),
p AS (SELECT c, ln((nc + 1) / (n + k)) AS lp,
             ln((s1 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t1, ln((s2 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t2,
             ln((s3 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t3, ln((s4 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t4
      FROM st, k),
j AS (SELECT te.row_id, te.discount_code AS label, p.c,
             lp + snapshot_code * t1 + checkin_code * t2 + hotel_code * t3 + weekday_code * t4 AS sc
      FROM te, p),
b AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY sc DESC, c) AS rn FROM j)
SELECT row_id, label, CAST(c AS INTEGER) AS prediction FROM b WHERE rn = 1"""

KNN_PREDICTIONS_SQL = f"""WITH {_split_cte(42, 33, 100)},
tr AS (SELECT * FROM s WHERE NOT is_test), te AS (SELECT * FROM s WHERE is_test),
c AS (
  SELECT te.row_id, te.discount_code AS label, tr.row_id AS nid, tr.discount_code AS nl,
         {' + '.join(f'(te.{f} - tr.{f}) * (te.{f} - tr.{f})' for f in _F5)} AS d2
  FROM te, tr
), b AS (SELECT row_id, any_value(label) AS label, arg_min((nl, nid), (d2, nid)) AS best FROM c GROUP BY row_id)
SELECT row_id, label, best[1] AS prediction, best[2] AS neighbour_id FROM b"""
