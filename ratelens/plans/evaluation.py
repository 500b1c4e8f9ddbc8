"""Hold-out evaluation jobs over a table of model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import metrics
from ratelens.operators.reshape import pivot_unique
from ratelens.sources.tables import read_table


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "code_predictions")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, hold-out counts by true and predicted discount code, zeros included."""
    return metrics.confusion_matrix(_predictions(spark, folder))


def model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, test-set size and share of correct predictions."""
    return metrics.accuracy(_predictions(spark, folder))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and code, TP, FP, FN and TN."""
    return metrics.class_counts(_predictions(spark, folder))


def class_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and code present among true labels, TP rate and FP rate."""
    return metrics.class_rates(_predictions(spark, folder))


def micro_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, micro-averaged precision and recall."""
    return metrics.micro_precision_recall(_predictions(spark, folder))


def roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, one-vs-rest ROC points per code plus micro and macro curves."""
    return metrics.roc_points(_predictions(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, area under each ROC curve."""
    return metrics.roc_auc(_predictions(spark, folder))


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, one row of hold-out quality figures."""
    return metrics.scorecard(_predictions(spark, folder))


COMPARED_MODELS = ["tree", "bayes", "knn"]


def side_by_side(predictions: DataFrame, models: list[str] = COMPARED_MODELS) -> DataFrame:
    """One row per test row with each model's prediction and how many of them are right.

    A model without a prediction has NULL; one with two for a test row fails the job.
    """
    wide = pivot_unique(predictions, ["pred_id", "label"], "model", "prediction", models)
    right = [F.coalesce((F.col(m) == F.col("label")).cast("int"), F.lit(0)) for m in models]
    return wide.withColumn("correct", sum(right[1:], right[0]))


def predictions_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """The three models' predictions of every test row next to each other."""
    return side_by_side(_predictions(spark, folder))


# ---- reference SQL (DuckDB) ---------------------------------------------------

_CODES = "(VALUES (1), (2), (3), (4)) AS v(code)"

CONFUSION_MATRIX_SQL = f"""
WITH m AS (SELECT DISTINCT model FROM code_predictions),
g AS (SELECT m.model, t.code AS true_code, p.code AS predicted_code
      FROM m, {_CODES.replace('v(code)', 't(code)')}, {_CODES.replace('v(code)', 'p(code)')}),
n AS (SELECT model, label AS true_code, prediction AS predicted_code, count(*) AS n
      FROM code_predictions GROUP BY ALL)
SELECT g.model, CAST(g.true_code AS INTEGER) AS true_code, CAST(g.predicted_code AS INTEGER) AS predicted_code,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN n ON g.model = n.model AND g.true_code = n.true_code AND g.predicted_code = n.predicted_code
"""

MODEL_ACCURACY_SQL = """
SELECT model, count(*) AS test_rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM code_predictions GROUP BY model
"""

_CLASS_COUNTS_CTE = f"""cc AS (
  SELECT m.model, CAST(v.code AS INTEGER) AS code,
         CAST(sum(CASE WHEN p.label = v.code AND p.prediction = v.code THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(sum(CASE WHEN p.label <> v.code AND p.prediction = v.code THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(sum(CASE WHEN p.label = v.code AND p.prediction <> v.code THEN 1 ELSE 0 END) AS BIGINT) AS fn,
         CAST(sum(CASE WHEN p.label <> v.code AND p.prediction <> v.code THEN 1 ELSE 0 END) AS BIGINT) AS tn
  FROM (SELECT DISTINCT model FROM code_predictions) m CROSS JOIN {_CODES}
  JOIN code_predictions p ON p.model = m.model
  GROUP BY m.model, v.code
)"""

CLASS_COUNTS_SQL = f"WITH {_CLASS_COUNTS_CTE} SELECT model, code, tp, fp, fn, tn FROM cc"

CLASS_RATES_SQL = f"""
WITH {_CLASS_COUNTS_CTE}
SELECT model, code, tp / (tp + fn) AS tpr, CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS fpr
FROM cc WHERE tp + fn > 0
"""

_MICRO_CTE = """pr AS (
  SELECT model, sum(tp) / (sum(tp) + sum(fp)) AS precision, sum(tp) / (sum(tp) + sum(fn)) AS recall
  FROM cc GROUP BY model
)"""

MICRO_PRECISION_RECALL_SQL = f"WITH {_CLASS_COUNTS_CTE}, {_MICRO_CTE} SELECT model, precision, recall FROM pr"

_ROC_CTE = """s AS (
  SELECT model, label, CAST(i AS INTEGER) AS class, probs[i] AS score
  FROM code_predictions, range(1, 5) AS r(i)
), d AS (
  SELECT model, CAST(class AS VARCHAR) AS curve, score,
         sum(CASE WHEN label = class THEN 1 ELSE 0 END) AS npos,
         sum(CASE WHEN label <> class THEN 1 ELSE 0 END) AS nneg
  FROM s GROUP BY model, class, score
  UNION ALL
  SELECT model, 'micro', score,
         sum(CASE WHEN label = class THEN 1 ELSE 0 END), sum(CASE WHEN label <> class THEN 1 ELSE 0 END)
  FROM s GROUP BY model, score
), t AS (
  SELECT model, curve, sum(npos) AS P, sum(nneg) AS N FROM d GROUP BY model, curve
  HAVING sum(npos) > 0 AND sum(nneg) > 0
), pts AS (
  SELECT d.model, d.curve, d.score AS threshold,
         sum(d.nneg) OVER w / t.N AS fpr, sum(d.npos) OVER w / t.P AS tpr
  FROM d JOIN t ON d.model = t.model AND d.curve = t.curve
  WINDOW w AS (PARTITION BY d.model, d.curve ORDER BY d.score DESC ROWS UNBOUNDED PRECEDING)
), allp AS (
  SELECT model, curve, threshold, fpr, tpr FROM pts
  UNION ALL SELECT model, curve, NULL, 0.0, 0.0 FROM t
), cls AS (
  SELECT model, curve, fpr, min(tpr) AS tmin, max(tpr) AS tmax FROM allp WHERE curve <> 'micro' GROUP BY ALL
), xs AS (SELECT DISTINCT model, fpr AS x FROM cls),
q AS (SELECT xs.model, c.curve, xs.x FROM xs JOIN (SELECT DISTINCT model, curve FROM cls) c ON xs.model = c.model),
lft AS (SELECT q.model, q.curve, q.x, a.fpr AS lx, a.tmax AS ly
        FROM q ASOF JOIN cls a ON q.model = a.model AND q.curve = a.curve AND q.x >= a.fpr),
rgt AS (SELECT q.model, q.curve, q.x, a.fpr AS rx, a.tmin AS ry
        FROM q ASOF JOIN cls a ON q.model = a.model AND q.curve = a.curve AND q.x <= a.fpr),
macro AS (
  SELECT l.model, l.x AS fpr,
         avg(CASE WHEN l.lx = l.x THEN l.ly ELSE l.ly + (r.ry - l.ly) * (l.x - l.lx) / (r.rx - l.lx) END) AS tpr
  FROM lft l JOIN rgt r ON l.model = r.model AND l.curve = r.curve AND l.x = r.x
  GROUP BY l.model, l.x
), curves AS (
  SELECT model, curve, threshold, fpr, tpr FROM allp
  UNION ALL SELECT model, 'macro', NULL, fpr, tpr FROM macro
), auc AS (
  SELECT model, curve, sum((fpr - pf) * (tpr + pt) / 2) AS auc
  FROM (SELECT *, lag(fpr) OVER w AS pf, lag(tpr) OVER w AS pt FROM curves
        WINDOW w AS (PARTITION BY model, curve ORDER BY fpr, tpr))
  WHERE pf IS NOT NULL GROUP BY model, curve
)"""

ROC_POINTS_SQL = f"WITH {_ROC_CTE} SELECT model, curve, threshold, fpr, tpr FROM curves"
ROC_AUC_SQL = f"WITH {_ROC_CTE} SELECT model, curve, auc FROM auc"
MODEL_SCORECARD_SQL = f"""
WITH {_ROC_CTE}, {_CLASS_COUNTS_CTE}, {_MICRO_CTE},
acc AS (SELECT model, count(*) AS test_rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM code_predictions GROUP BY model)
SELECT acc.model, acc.test_rows, acc.accuracy, pr.precision, pr.recall,
       mi.auc AS micro_auc, ma.auc AS macro_auc
FROM acc LEFT JOIN pr ON acc.model = pr.model
LEFT JOIN (SELECT model, auc FROM auc WHERE curve = 'micro') mi ON acc.model = mi.model
LEFT JOIN (SELECT model, auc FROM auc WHERE curve = 'macro') ma ON acc.model = ma.model
"""

_OF_MODELS = ", ".join(f"max(CASE WHEN model = '{m}' THEN prediction END) AS {m}" for m in COMPARED_MODELS)
PREDICTIONS_SIDE_BY_SIDE_SQL = f"""
SELECT pred_id, label, tree, bayes, knn,
       CAST(coalesce(CAST(tree = label AS INTEGER), 0) + coalesce(CAST(bayes = label AS INTEGER), 0)
            + coalesce(CAST(knn = label AS INTEGER), 0) AS INTEGER) AS correct
FROM (SELECT pred_id, label, {_OF_MODELS} FROM code_predictions
      WHERE model IN ('tree', 'bayes', 'knn') GROUP BY pred_id, label)
"""
