"""Saved reports, the long table of figures and suggested codes agree with their predictions."""

import numpy as np
import pytest

from ratelens.plans import classification


def test_saved_tables_agree_with_the_confusion_matrix(spark, sf0001, tmp_path):
    report = classification.bayes_report(classification.best_offer_features(spark, sf0001))
    report.save(str(tmp_path), classification.CURVE_TABLES)
    saved = {name: spark.read.parquet(f"{tmp_path}/{name}").toPandas() for name in ("confusion", *classification.CURVE_TABLES)}
    cells = saved["confusion"].pivot(index="true_code", columns="predicted_code", values="n")
    assert saved["accuracy"].accuracy[0] == pytest.approx(np.trace(cells) / cells.values.sum())
    counts = saved["class_counts"].set_index("code")
    for code in (1, 2, 3, 4):
        assert counts.tp[code] == cells.loc[code, code]
        assert counts.fn[code] + counts.tp[code] == cells.loc[code].sum()
    assert {"micro", "macro"} <= set(saved["roc_auc"].curve) == set(saved["roc_points"].curve)


def test_suggested_codes(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/hotel_offers.parquet")
    crawled = stored.limit(300).union(stored.limit(20))
    got = classification.suggest_codes(stored, crawled).toPandas()
    keys = ["snapshot_date", "checkin_date", "hotel_name"]
    assert len(got) == crawled.select(*keys).dropna().distinct().count() and not got.duplicated(keys).any()
    train = classification.feature_rows(stored).toPandas()
    x, y = train[classification.FIVE].to_numpy(float), train.label.to_numpy()
    codes = sorted(set(y))
    eps = 1e-9 * x.var(axis=0).max()
    both = got.merge(train, on=keys)
    assert len(both)
    joint = []
    for c in codes:
        mean, var = x[y == c].mean(axis=0), x[y == c].var(axis=0) + eps
        joint.append(np.log((y == c).mean()) - (0.5 * np.log(2 * np.pi * var) + (both[classification.FIVE].to_numpy(float) - mean) ** 2 / (2 * var)).sum(axis=1))
    share = np.exp(np.array(joint) - np.max(joint, axis=0))
    share /= share.sum(axis=0)
    assert np.allclose(both.probability, share.max(axis=0), atol=1e-6)
    assert (both.suggested_code == np.array(codes)[share.argmax(axis=0)]).all()


def test_all_reports_agree_with_their_predictions(spark, sf0001):
    """Figures recomputed with pandas from each model's own predictions."""
    rows = classification.best_offer_features(spark, sf0001).checkpoint()
    top = classification.hotel_feature_rows(spark.read.parquet(f"{sf0001}/hotel_offers.parquet"))
    figures = {(r.model, r.measure, r["item"]): r.value for r in classification.discount_code_model_reports(spark, sf0001).collect()}
    compared = {r.model: r for r in classification.discount_code_model_comparison(spark, sf0001).collect()}
    for model, build, own in (("tree", classification.tree_report, rows), ("hotel_tree", classification.hotel_tree_report, top)):
        pred = build(own).predictions.select("label", "prediction", "probs").toPandas()
        right = pred.label == pred.prediction
        assert figures[model, "accuracy", "all"] == pytest.approx(right.mean())
        for code in (1, 2, 3, 4):
            hit, miss = (right & (pred.label == code)).sum(), (~right & (pred.label == code)).sum()
            if model == "tree":
                assert (figures[model, "tp", str(code)], figures[model, "fn", str(code)]) == (hit, miss)
            elif hit + miss:
                assert figures[model, "tpr", str(code)] == pytest.approx(hit / (hit + miss))
        if model == "hotel_tree":
            assert figures[model, "precision", "all"] == pytest.approx(right.mean())
            continue
        assert (compared[model].test_rows, compared[model].accuracy) == (len(pred), pytest.approx(right.mean()))
        assert sum(v for (m, measure, _), v in figures.items() if (m, measure) == (model, "importance")) == pytest.approx(1)
        curves = classification.discount_code_tree_roc(spark, sf0001).toPandas()
        for code in (1, 2, 3, 4):
            points = curves[curves.curve == str(code)].sort_values(["fpr", "tpr"])
            area = np.trapezoid(points.tpr, points.fpr)
            score, positive = pred.probs.str[code - 1].to_numpy(), (pred.label == code).to_numpy()
            above = score[positive][:, None] - score[~positive][None, :]
            assert figures[model, "auc", str(code)] == pytest.approx(area) == pytest.approx(((above > 0) + (above == 0) / 2).mean())
