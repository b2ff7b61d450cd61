"""Tests for the price classifiers and sale regression models, evaluated on held-out listings."""

import logging
from dataclasses import replace

import numpy as np
import pytest

from bidyard.errors import MissingInputError, ModelError
from bidyard.functions.formulas import with_expressions
from bidyard.functions.pricing import PREDICTED, PROBABILITY_COLUMNS, TARGET
from bidyard.jobs import layout
from bidyard.ml import regression
from bidyard.plans.feature_catalog import PRICE_MODEL_FEATURES
from bidyard.queries import models
from bidyard.sources.tables import read_input
from tests.support import (
    REFERENCE_SQL,
    to_pandas_by_listing,
    read_published_json,
    run_sql,
)


def get_probabilities(scored):
    return scored[list(PROBABILITY_COLUMNS)].to_numpy()


def log_loss(scored):
    return -np.log(
        get_probabilities(scored)[np.arange(len(scored)), scored[TARGET]]
    ).mean()


def assert_predictions_consistent(scored):
    assert get_probabilities(scored).min() >= 0 and get_probabilities(scored).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-9)
    assert (get_probabilities(scored).argmax(axis=1) == scored[PREDICTED]).all()


def test_logistic_baseline_minimises_regularised_loss(spark, sample_dir):
    scored = to_pandas_by_listing(models.logistic_price_model(spark, sample_dir))
    assert_predictions_consistent(scored)
    train = scored[scored.split == "train"]
    matrix = to_pandas_by_listing(
        run_sql(REFERENCE_SQL["price_model_matrix"], sample_dir)
    ).loc[train.index, PRICE_MODEL_FEATURES]
    inputs = np.column_stack(
        [(matrix - matrix.mean()) / matrix.std(ddof=0), np.ones(len(train))]
    )
    sample_weights = (len(train) / 3 / np.bincount(train[TARGET]))[train[TARGET], None]
    coefficients = np.zeros((23, 3))
    penalty_mask = np.append(np.ones(22), 0)[:, None]
    for _ in range(5000):
        exp_logits = np.exp(inputs @ coefficients)
        expected_probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = (
            inputs.T @ (sample_weights * (expected_probs - np.eye(3)[train[TARGET]]))
            + penalty_mask * coefficients
        )
        coefficients -= gradient / len(train)
    assert get_probabilities(train) == pytest.approx(expected_probs, abs=2e-3)


def test_second_tree_learner_is_calibrated_on_train_split(spark, sample_dir, tmp_path):
    scored = to_pandas_by_listing(
        models.second_tree_learner(spark, sample_dir, str(tmp_path))
    )
    train, validation, test = (
        scored[scored.split == split] for split in ("train", "validation", "test")
    )
    assert_predictions_consistent(scored)
    assert get_probabilities(train).mean(axis=0) == pytest.approx(
        np.bincount(train[TARGET]) / len(train), abs=0.01
    )
    assert scored.validation_loss.iloc[0] == pytest.approx(log_loss(validation))
    (report,) = read_published_json(
        spark, tmp_path / layout.TRAINING / "comparison_test"
    )
    assert (
        report["accuracy"] == round((test[TARGET] == test[PREDICTED]).mean(), 4) >= 0.55
    )


def test_feature_importances_sum_to_one_and_rank_price_in_top_five(spark, sample_dir):
    ranked = (
        models.learned_feature_importance(spark, sample_dir).orderBy("rank").toPandas()
    )
    assert (
        ranked["rank"].tolist() == list(range(1, 23))
        and ranked.importance.is_monotonic_decreasing
    )
    assert ranked.importance.sum() == pytest.approx(1) and "log_asking_price" in set(
        ranked.feature[:5]
    )


@pytest.mark.parametrize(
    "query", [models.top_model_features, models.score_price_requests]
)
def test_missing_model_raises_missing_input_error(spark, tmp_path, query):
    with pytest.raises(MissingInputError, match="saved price model"):
        query(spark, str(tmp_path))


def test_days_to_sale_model_beats_train_median_baseline(spark, sample_dir):
    result = to_pandas_by_listing(models.predict_days_to_sale(spark, sample_dir))
    test = result[result.split == "test"]
    baseline = result[result.split == "train"].days_on_market.median()
    assert (test.predicted_days - test.days_on_market).abs().mean() <= 0.9 * (
        baseline - test.days_on_market
    ).abs().mean()


def test_recommended_prices_beat_category_median_baseline(spark, sample_dir):
    result = to_pandas_by_listing(models.recommend_listing_price(spark, sample_dir))
    result["category"] = to_pandas_by_listing(
        run_sql("FROM listings", sample_dir)
    ).category
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    baseline = test.category.map(train.groupby("category").final_price.median()).fillna(
        train.final_price.median()
    )
    errors = [
        (predicted / test.final_price - 1).abs().median()
        for predicted in (test.recommended_price, baseline)
    ]
    assert errors[0] <= 0.75 * errors[1]


def test_recommends_price_per_make_at_high_cardinality(spark):
    varying = {
        "listing_id": "string(id)",
        "make": "string(id % 400)",
        "final_price": "1000 * exp(id % 400 / 100)",
    }
    constants = {
        "category": "'Cranes'",
        "condition": "'Good'",
        "region": "'North'",
        "list_date": "date'2022-01-01'",
    }
    sales = with_expressions(
        spark.range(24_000),
        **varying,
        **constants,
        sold="true",
        year="2010",
        hours_used="100D",
    )
    result = to_pandas_by_listing(regression.recommend_prices(sales))
    assert result.recommended_price.to_numpy() == pytest.approx(
        result.final_price.to_numpy(), rel=0.06
    )


def test_asking_prices_and_test_labels_do_not_leak_into_recommendations(
    spark, sample_dir
):
    listings = read_input(spark, sample_dir, "listings")
    expected = regression.recommend_prices(listings)
    with_split = listings.join(expected.select("listing_id", "split"), "listing_id")
    perturbed = with_expressions(
        with_split,
        asking_price="1D",
        final_price="IF(split = 'test', 9, 1) * final_price",
    ).drop("split")
    actual = regression.recommend_prices(perturbed)
    assert to_pandas_by_listing(actual).recommended_price.equals(
        to_pandas_by_listing(expected).recommended_price
    )


@pytest.mark.parametrize(
    ("query", "usable"),
    [
        (models.predict_days_to_sale, "sold AND days_on_market IS NOT NULL"),
        (models.recommend_listing_price, "sold AND final_price > 0"),
    ],
)
def test_regression_models_handle_edge_cases(spark, odd_dir, empty_dir, query, usable):
    result = to_pandas_by_listing(query(spark, odd_dir))
    assert np.isfinite(result.iloc[:, -1]).all() and (result.iloc[:, -1] >= 0).all()
    labelled_ids = to_pandas_by_listing(
        run_sql(f"FROM listings WHERE {usable}", odd_dir)
    ).index
    assert result.index[result.split != regression.UNLABELLED].equals(labelled_ids)
    with pytest.raises(ModelError, match="no sales"):
        query(spark, empty_dir)
