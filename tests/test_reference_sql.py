"""Every job with reference SQL agrees with DuckDB over the same tables."""


import pytest

from ratelens.plans import classification, evaluation, models, offers, profiles, trends
from tests.oracle import assert_same_rows

CASES = [
    (offers, ["enrich_offers", "write_offers_csv", "offer_counts_by_hotel", "offer_counts_by_checkin_date",
              "distinct_discount_codes", "best_offers", "hotel_top_discount_rows", "hotel_top_discount_rows_text"]),
    (profiles, ["top_hotels", "top_checkin_dates", "top_hotel_date_offers", "cheapest_cells", "cheapest_cells_text",
                "checkin_code_grid", "price_profile_cells", "cell_price_range", "price_profile_matrix"]),
    (evaluation, ["confusion_matrix", "model_accuracy", "class_counts", "class_rates", "micro_precision_recall",
                  "roc_points", "roc_auc", "model_scorecard"]),
    (models, ["exact_holdout_split", "weighted_split", "gaussian_nb_predictions", "gaussian_nb_probabilities",
              "multinomial_nb_predictions", "knn_predictions"]),
    (classification, ["sorted_feature_codes", "frequency_feature_codes", "best_offer_features",
                      "discount_code_bayes_report"]),
    (trends, ["offer_price_history", "lead_time_discounts", "price_drops"]),
]
PARAMS = [(m, n) for m, names in CASES for n in names]


@pytest.mark.parametrize("module,name", PARAMS, ids=[n for _, n in PARAMS])
def test_matches_reference_sql(spark, odd, module, name):
    df = getattr(module, name)(spark, odd)
    assert_same_rows(df, getattr(module, name.upper() + "_SQL"), odd)


@pytest.mark.parametrize("name", ["top_hotels", "top_checkin_dates", "price_profile_matrix"])
def test_smallest_scale_ties(spark, sf0001, name):
    assert_same_rows(getattr(profiles, name)(spark, sf0001), getattr(profiles, name.upper() + "_SQL"), sf0001)


def test_predictions_side_by_side(spark, sf0001):
    assert_same_rows(evaluation.predictions_side_by_side(spark, sf0001), evaluation.PREDICTIONS_SIDE_BY_SIDE_SQL, sf0001)


def test_second_prediction_for_a_test_row_fails(spark):
    schema = "model string, pred_id long, label int, prediction int"
    rows = [("tree", 1, 2, 2), ("knn", 1, 2, 3), ("other", 1, 2, 4), ("bayes", 2, 1, 1)]
    got = evaluation.side_by_side(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 2, None, 3, 1), (2, 1, None, 1, None, 1)]
    with pytest.raises(Exception, match="more than one value"):
        evaluation.side_by_side(spark.createDataFrame([*rows, rows[0]], schema)).count()


def test_knn_report_on_smallest_scale(spark, sf0001):
    df = classification.discount_code_knn_report(spark, sf0001)
    assert_same_rows(df, classification.DISCOUNT_CODE_KNN_REPORT_SQL, sf0001)
