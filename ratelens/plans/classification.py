"""Discount-code classification from raw offers: feature coding, training and reports.

Two row choices feed the classifiers.  Best offers give one row per offer
group with its best code; features are coded in sorted order.  Per-hotel
top-discount rows keep every row tied at a hotel's largest discount;
features are coded by descending frequency.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions import iso_date
from ratelens.functions.hashing import split_key
from ratelens.operators import classify, features, metrics, neighbors
from ratelens.operators import relational as rel
from ratelens.operators.exact_tree import grow_tree
from ratelens.plans.offers import complete_top_rows, enrich
from ratelens.schema import GROUP_KEYS, VALID_CODES
from ratelens.session import new_run_dir
from ratelens.sources import feed
from ratelens.sources.tables import offers, read_table

CODED = ["snapshot_date", "checkin_date", "hotel_name", "week_day"]
CODE_NAMES = {"snapshot_date": "snapshot_code", "checkin_date": "checkin_code", "hotel_name": "hotel_code", "week_day": "weekday_code"}
FIVE = ["snapshot_code", "checkin_code", "hotel_code", "weekday_code", "day_diff"]
FOUR = FIVE[:4]


def best_rows(df: DataFrame) -> DataFrame:
    """Best offers whose best code is a valid one."""
    return rel.best_offers(enrich(df)).where(F.col("discount_code").isin(*VALID_CODES))


def top_rows(df: DataFrame) -> DataFrame:
    """Per-hotel top-discount rows with complete keys and a valid code."""
    cols = ["snapshot_date", "checkin_date", "discount_code", "hotel_name", "day_diff", "week_day", "discount_diff"]
    return complete_top_rows(rel.max_rows_per_group(enrich(df).select(*cols), "hotel_name", "discount_diff"))


def coded(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows with the four coded features and ``label``."""
    out = features.apply_codes(rows, dictionary, CODED, bounded=["snapshot_date", "checkin_date", "week_day"])
    out = out.withColumnsRenamed({f"{f}_code": CODE_NAMES[f] for f in CODED})
    return out.withColumn("label", F.col("discount_code"))


def feature_rows(df: DataFrame) -> DataFrame:
    """Five-feature labelled training set of best offers, codes in sorted order."""
    rows = best_rows(df).checkpoint(eager=True)
    d = features.code_dictionary(rows, CODED)
    return coded(rows, d).select(
        "snapshot_date", "checkin_date", "hotel_name", *[CODE_NAMES[f] for f in CODED], "day_diff", "label"
    )


def hotel_feature_rows(df: DataFrame) -> DataFrame:
    """Four-feature labelled per-hotel top-discount rows, codes by frequency."""
    rows = top_rows(df).checkpoint(eager=True)
    d = features.code_dictionary(rows, CODED, by_frequency=True)
    return coded(rows, d)


@dataclass
class CodeReport:
    """Hold-out figures of one classifier; each field is a lazy DataFrame."""

    predictions: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def confusion(self) -> DataFrame:
        return metrics.confusion_matrix(self.predictions, by=())

    @property
    def accuracy(self) -> DataFrame:
        return metrics.accuracy(self.predictions, by=())

    @property
    def class_counts(self) -> DataFrame:
        return metrics.class_counts(self.predictions, by=())

    @property
    def class_rates(self) -> DataFrame:
        return metrics.class_rates(self.predictions, by=())

    @property
    def precision_recall(self) -> DataFrame:
        return metrics.micro_precision_recall(self.predictions, by=())

    @cached_property
    def roc_curves(self) -> DataFrame:
        return metrics.roc_curves(self.predictions, by=())

    @property
    def roc_points(self) -> DataFrame:
        return metrics.curve_points(self.roc_curves, by=())

    @property
    def roc_auc(self) -> DataFrame:
        return metrics.curve_areas(self.roc_curves, by=())

    def save(self, path: str, tables: Sequence[str]) -> None:
        """Write the named figures and the confusion matrix as Parquet tables below ``path``."""
        self.predictions = self.predictions.checkpoint()
        for name in ("confusion", *tables):
            table = self.extra[name] if name in self.extra else getattr(self, name)
            table.write.parquet(f"{path}/{name}")


CURVE_TABLES = ("accuracy", "class_counts", "roc_points", "roc_auc")
RATE_TABLES = ("accuracy", "class_rates", "precision_recall")


def _key(seed: int, with_code: bool = False):
    parts = [iso_date("snapshot_date"), iso_date("checkin_date"), F.col("hotel_name")]
    if with_code:
        parts.append(F.col("discount_code"))
    return parts


def _aligned_probs(scored: DataFrame, classes: list[int]) -> DataFrame:
    """``probs`` over codes 1..4, zero for codes the model never saw."""
    pos = {c: i for i, c in enumerate(classes)}
    arr = [F.col("probs")[pos[c]] if c in pos else F.lit(0.0) for c in VALID_CODES]
    return scored.withColumn("probs", F.array(*arr))


def _split(rows: DataFrame, seed: int, share: float) -> tuple[DataFrame, DataFrame]:
    s = features.exact_holdout(rows, _key(seed), seed, share).checkpoint(eager=True)
    return s.where(~F.col("is_test")), s.where(F.col("is_test"))


# The first three reports take the rows of ``feature_rows``.


def tree_report(rows: DataFrame) -> CodeReport:
    train, test = _split(rows, 1, 0.25)
    tree = grow_tree(train, test, FIVE)
    pred = _aligned_probs(tree.scored, tree.classes)
    imp = train.sparkSession.createDataFrame(tree.importances(), "feature string, importance double")
    return CodeReport(pred, {"feature_importance": imp})


def bayes_report(rows: DataFrame) -> CodeReport:
    train, test = _split(rows, 1, 0.25)
    model = classify.fit_gaussian_nb(train, FIVE)
    pred = _aligned_probs(model.probabilities(model.predict(test)), model.classes)
    return CodeReport(pred)


def knn_report(rows: DataFrame) -> CodeReport:
    train, test = _split(rows.withColumn("_k", split_key(42, *_key(42))), 42, 0.33)
    pred = neighbors.classify_nearest(test, train, FIVE, key="_k")
    onehot = F.array(*[(F.col("prediction") == F.lit(c)).cast("double") for c in VALID_CODES])
    return CodeReport(pred.withColumn("probs", onehot))


def hotel_tree_report(rows: DataFrame) -> CodeReport:
    """As the others, from the rows of ``hotel_feature_rows``."""
    split = features.weighted_holdout(rows, _key(0, with_code=True), seed=0, train_share=0.6).checkpoint(eager=True)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    model = classify.fit_tree(train, FOUR, max_depth=20, max_bins=32)
    return CodeReport(_aligned_probs(model.transform(test), model.classes))


# ---- jobs -------------------------------------------------------------------

def sorted_feature_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted-order code dictionaries of the best-offer features."""
    rows = best_rows(offers(spark, folder))
    return features.code_dictionary(rows, CODED).select("feature", "value", "code")


def frequency_feature_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-order code dictionaries of the per-hotel top-discount features."""
    return features.code_dictionary(top_rows(offers(spark, folder)), CODED, by_frequency=True)


def best_offer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Five-feature labelled training set of best offers."""
    return feature_rows(offers(spark, folder))


def _delivered(report: CodeReport, name: str, tables: Sequence[str]) -> DataFrame:
    """Save a report's tables in a new folder and return its confusion matrix from there."""
    spark = report.predictions.sparkSession
    path = new_run_dir(spark, name)
    report.save(path, tables)
    return spark.read.parquet(f"{path}/confusion")


def discount_code_tree_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out confusion matrix of the unpruned tree on best offers.

    Accuracy, counts per code, feature importances, ROC curves and their areas are saved beside it.
    """
    return _delivered(tree_report(best_offer_features(spark, folder)), "tree_report", (*CURVE_TABLES, "feature_importance"))


def discount_code_bayes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out confusion matrix of Gaussian naive Bayes on best offers; accuracy, counts and ROC are saved beside it."""
    return _delivered(bayes_report(best_offer_features(spark, folder)), "bayes_report", CURVE_TABLES)


def discount_code_knn_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out confusion matrix of the nearest-neighbour classifier; accuracy, counts and ROC are saved beside it."""
    return _delivered(knn_report(best_offer_features(spark, folder)), "knn_report", CURVE_TABLES)


def discount_code_hotel_tree_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out confusion matrix of the binned tree on per-hotel top-discount rows.

    Accuracy, rates per code, precision and recall are saved beside it.
    """
    return _delivered(hotel_tree_report(hotel_feature_rows(offers(spark, folder))), "hotel_tree_report", RATE_TABLES)


def discount_code_tree_roc(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest ROC curves of the unpruned tree on best offers, scored by leaf shares."""
    return tree_report(best_offer_features(spark, folder)).roc_points


def _figures(model: str, table: DataFrame, measures: Sequence[str], item: str | None = None) -> DataFrame:
    """The columns ``measures`` as rows (model, measure, item, value)."""
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    named = table.select((F.col(item).cast("string") if item else F.lit("all")).alias("item"), F.inline(values))
    return named.where(F.col("value").isNotNull()).select(F.lit(model).alias("model"), "measure", "item", "value")


def discount_code_model_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every hold-out figure of the four discount-code classifiers, one per row."""
    best = best_offer_features(spark, folder).checkpoint()
    top = hotel_feature_rows(offers(spark, folder))
    path = new_run_dir(spark, "model_reports")
    for model, build, rows in (("tree", tree_report, best), ("bayes", bayes_report, best), ("knn", knn_report, best), ("hotel_tree", hotel_tree_report, top)):
        report = build(rows)
        report.predictions = report.predictions.checkpoint()
        figures = _figures(model, report.accuracy, ["accuracy"])
        if model == "hotel_tree":
            figures = figures.union(_figures(model, report.class_rates, ["tpr", "fpr"], "code"))
            figures = figures.union(_figures(model, report.precision_recall, ["precision", "recall"]))
        else:
            figures = figures.union(_figures(model, report.class_counts, ["tp", "fp", "fn"], "code"))
            figures = figures.union(_figures(model, report.roc_auc, ["auc"], "curve"))
        if "feature_importance" in report.extra:
            importance = report.extra["feature_importance"].replace({code: name for name, code in CODE_NAMES.items()}, subset="feature")
            figures = figures.union(_figures(model, importance, ["importance"], "feature"))
        figures.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def suggest_codes(stored: DataFrame, crawled: DataFrame) -> DataFrame:
    """The likeliest best code of every crawled (snapshot_date, checkin_date, hotel_name), and its probability.

    Gaussian naive Bayes learns from the best offers in ``stored``.  Features
    are coded over both tables, so hotels and dates seen for the first time
    have codes too.
    """
    columns = [*GROUP_KEYS, "day_diff", "week_day", "discount_code"]
    new = enrich(crawled.select(*GROUP_KEYS, *[F.lit(0).alias(c) for c in ("original_price", "discount_price")]).dropna().distinct())
    rows = best_rows(stored).select(*columns).unionByName(new.withColumn("discount_code", F.lit(None).cast("int")).select(*columns)).checkpoint()
    every = coded(rows, features.code_dictionary(rows, CODED)).checkpoint()
    model = classify.fit_gaussian_nb(every.where(F.col("label").isNotNull()), FIVE)
    scored = model.probabilities(model.predict(every.where(F.col("label").isNull())))
    return scored.select(*GROUP_KEYS, F.col("prediction").alias("suggested_code"), F.array_max("probs").alias("probability"))


def suggest_discount_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a discount code for every hotel, check-in and snapshot in the landed crawl exports."""
    crawled = feed.checked_lines(read_table(spark, folder, "offer_feed_lines")).where("valid")
    return suggest_codes(offers(spark, folder), crawled)


def discount_code_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out size and accuracy of the tree, Bayes and nearest-neighbour classifiers."""
    rows = best_offer_features(spark, folder).checkpoint()
    parts = []
    for name, build in (("tree", tree_report), ("bayes", bayes_report), ("knn", knn_report)):
        parts.append(build(rows).accuracy.select(F.lit(name).alias("model"), "test_rows", "accuracy").checkpoint(eager=True))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---- reference SQL (DuckDB) ---------------------------------------------------

_BEST_CTE = """e AS (
  SELECT snapshot_date, checkin_date, hotel_name, discount_code,
         original_price - discount_price AS discount_diff
  FROM hotel_offers
  WHERE snapshot_date IS NOT NULL AND checkin_date IS NOT NULL AND hotel_name IS NOT NULL
    AND original_price - discount_price IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, checkin_date, hotel_name
                               ORDER BY discount_diff DESC, discount_code ASC NULLS LAST) AS rn
  FROM e
), best AS (
  SELECT snapshot_date, checkin_date, hotel_name, CAST(checkin_date - snapshot_date AS INTEGER) AS day_diff,
         dayname(checkin_date) AS week_day, discount_code
  FROM r WHERE rn = 1 AND discount_code IN (1, 2, 3, 4)
), vals AS (
  SELECT 'snapshot_date' AS feature, strftime(snapshot_date, '%Y-%m-%d') AS value FROM best
  UNION ALL SELECT 'checkin_date', strftime(checkin_date, '%Y-%m-%d') FROM best
  UNION ALL SELECT 'hotel_name', hotel_name FROM best
  UNION ALL SELECT 'week_day', week_day FROM best
), dict AS (
  SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT feature, value FROM vals)
), feats AS (
  SELECT b.snapshot_date, b.checkin_date, b.hotel_name,
         ds.code AS snapshot_code, dc.code AS checkin_code, dh.code AS hotel_code, dw.code AS weekday_code,
         b.day_diff, b.discount_code AS label
  FROM best b
  JOIN dict ds ON ds.feature = 'snapshot_date' AND ds.value = strftime(b.snapshot_date, '%Y-%m-%d')
  JOIN dict dc ON dc.feature = 'checkin_date' AND dc.value = strftime(b.checkin_date, '%Y-%m-%d')
  JOIN dict dh ON dh.feature = 'hotel_name' AND dh.value = b.hotel_name
  JOIN dict dw ON dw.feature = 'week_day' AND dw.value = b.week_day
)"""

SORTED_FEATURE_CODES_SQL = f"WITH {_BEST_CTE} SELECT feature, value, code FROM dict"
BEST_OFFER_FEATURES_SQL = f"WITH {_BEST_CTE} SELECT * FROM feats"

FREQUENCY_FEATURE_CODES_SQL = """
WITH e AS (
  SELECT snapshot_date, checkin_date, discount_code, hotel_name, dayname(checkin_date) AS week_day,
         original_price - discount_price AS discount_diff
  FROM hotel_offers
), m AS (
  SELECT hotel_name AS h, max(discount_diff) AS top FROM e
  WHERE hotel_name IS NOT NULL AND discount_diff IS NOT NULL GROUP BY hotel_name
), kept AS (
  SELECT e.* FROM e LEFT JOIN m ON e.hotel_name = m.h
  WHERE e.hotel_name IS NULL OR e.discount_diff IS NULL OR e.discount_diff = m.top
), rows AS (
  SELECT * FROM kept WHERE snapshot_date IS NOT NULL AND checkin_date IS NOT NULL AND hotel_name IS NOT NULL
    AND discount_code IN (1, 2, 3, 4)
), vals AS (
  SELECT 'snapshot_date' AS feature, strftime(snapshot_date, '%Y-%m-%d') AS value FROM rows
  UNION ALL SELECT 'checkin_date', strftime(checkin_date, '%Y-%m-%d') FROM rows
  UNION ALL SELECT 'hotel_name', hotel_name FROM rows
  UNION ALL SELECT 'week_day', week_day FROM rows
), c AS (SELECT feature, value, count(*) AS n FROM vals GROUP BY feature, value)
SELECT feature, value, n, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INTEGER) AS code
FROM c
"""


def _report_split_cte(seed: int, num: int, den: int) -> str:
    return f"""kk AS (
  SELECT *, '{seed}|' || strftime(snapshot_date, '%Y-%m-%d') || '|' || strftime(checkin_date, '%Y-%m-%d')
            || '|' || hotel_name AS k
  FROM feats
), hh AS (SELECT *, ('0x' || substr(md5(k), 1, 8))::BIGINT AS h FROM kk),
o AS (SELECT *, row_number() OVER (ORDER BY h, k) - 1 AS rk, count(*) OVER () AS n FROM hh),
s AS (SELECT *, rk < (n * {num} + {den - 1}) // {den} AS is_test FROM o),
tr AS (SELECT * FROM s WHERE NOT is_test), te AS (SELECT * FROM s WHERE is_test)"""


_GRID = """grid AS (SELECT t.c AS true_code, p.c AS predicted_code
  FROM (VALUES (1), (2), (3), (4)) t(c), (VALUES (1), (2), (3), (4)) p(c))"""


def _confusion_from(pred: str) -> str:
    return f"""SELECT CAST(g.true_code AS INTEGER) AS true_code, CAST(g.predicted_code AS INTEGER) AS predicted_code,
       CAST(count(p.label) AS BIGINT) AS n
FROM grid g LEFT JOIN {pred} p ON p.label = g.true_code AND p.prediction = g.predicted_code
GROUP BY g.true_code, g.predicted_code"""


_F5 = FIVE
_STATS = ", ".join(f"avg({f}) AS m_{f}, var_pop({f}) + e AS v_{f}" for f in _F5)
_GREATEST = ", ".join(f"var_pop({f})" for f in _F5)
_JOINT = " ".join(f"- 0.5 * ln(2 * pi() * v_{f}) - ({f} - m_{f}) ^ 2 / (2 * v_{f})" for f in _F5)

DISCOUNT_CODE_BAYES_REPORT_SQL = f"""
WITH {_BEST_CTE}, {_report_split_cte(1, 1, 4)},
eps AS (SELECT 1e-9 * greatest({_GREATEST}) AS e FROM tr),
st AS (SELECT label AS c, count(*) AS nc, {_STATS} FROM tr, eps GROUP BY label, e),
tot AS (SELECT count(*) AS nt FROM tr),
j AS (SELECT te.k, te.label, st.c, ln(st.nc / tot.nt) {_JOINT} AS lj FROM te, st, tot),
b AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY lj DESC, c) AS rn FROM j),
pred AS (SELECT label, c AS prediction FROM b WHERE rn = 1),
{_GRID}
{_confusion_from('pred')}
"""

DISCOUNT_CODE_KNN_REPORT_SQL = f"""
WITH {_BEST_CTE}, {_report_split_cte(42, 33, 100)},
c AS (
  SELECT te.k, te.label, tr.k AS nk, tr.label AS nl,
         {' + '.join(f'(te.{f} - tr.{f}) * (te.{f} - tr.{f})' for f in _F5)} AS d2
  FROM te, tr
), pred AS (SELECT any_value(label) AS label, arg_min(nl, (d2, nk)) AS prediction FROM c GROUP BY k),
{_GRID}
{_confusion_from('pred')}
"""
