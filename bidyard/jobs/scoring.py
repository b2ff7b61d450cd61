"""Refresh the served segments and predictions for stored listings. Each run replaces the previous output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions, round_half_up
from bidyard.functions.pricing import PROBABILITY_COLUMNS, TARGET, default_to_fair
from bidyard.jobs import layout
from bidyard.ml import metrics
from bidyard.ml.boosting import BoostedModel
from bidyard.ml.segment_model import SegmentModel
from bidyard.plans.matrices import FeatureSet, build_segment_features
from bidyard.plans.pricing import (
    PROBABILITY_DIGITS,
    format_predictions,
    build_rule_based_predictions,
    with_price_labels,
)
from bidyard.plans.requests import request_features
from bidyard.sources.tables import publish


def assign_segments(
    listings: DataFrame, model: SegmentModel, out_dir: str
) -> DataFrame:
    """Publish each listing's nearest segment with an assignment timestamp."""
    segmented = model.assign(build_segment_features(listings))
    assignments = segmented.select(
        "listing_id", "segment_kmeans", "segment_label", "distance"
    )
    return _publish_with_timestamp(
        assignments, "assigned_at", f"{out_dir}/{layout.SEGMENT_ASSIGNMENTS}"
    )


def predict_with_model(
    listings: DataFrame, sellers: DataFrame, model: BoostedModel, out_dir: str
) -> DataFrame:
    """Publish the model's prediction for each listing."""
    predictions = format_predictions(_score(listings, sellers, model))
    return _publish_with_timestamp(
        predictions, "predicted_at", f"{out_dir}/{layout.PREDICTIONS}"
    )


def evaluate(listings: DataFrame, sellers: DataFrame, model: BoostedModel) -> DataFrame:
    """Return per-class metrics against the current price labels, with probabilities rounded as in serving."""
    rounded_probs = {
        name: round_half_up(name, PROBABILITY_DIGITS) for name in PROBABILITY_COLUMNS
    }
    scored = _score(listings, sellers, model, also=[TARGET])
    eval_df = with_expressions(
        scored,
        model_name="'saved'",
        **rounded_probs,
        **{TARGET: default_to_fair(TARGET)},
    )
    return metrics.class_report(metrics.class_metrics(eval_df)).drop("model_name")


def predict_by_rule(listings: DataFrame, out_dir: str) -> DataFrame:
    """Publish rule-based fallback predictions derived from each listing's price label."""
    predictions = build_rule_based_predictions(with_price_labels(listings))
    return _publish_with_timestamp(
        predictions, "predicted_at", f"{out_dir}/{layout.PREDICTIONS}"
    )


def score_request_batch(score_requests: DataFrame, model: BoostedModel) -> DataFrame:
    """Score caller-supplied feature values. Deduplicate after dropping the feature columns, when rows are narrow."""
    inputs = request_features(score_requests, model.trees.features)
    responses = format_predictions(
        model.trees.score(inputs, inputs.columns[1:]), key="request_id"
    ).distinct()
    return responses.withColumnsRenamed(
        {"price_label_pred": "price_label", "price_label_enc_pred": "price_label_enc"}
    )


def _score(
    listings: DataFrame,
    sellers: DataFrame,
    model: BoostedModel,
    also: Sequence[str] = (),
) -> DataFrame:
    """Score listings, computing only the features used in tree splits and the extra columns in ``also``."""
    split_features = [name for name in model.features if name in model.trees.features]
    matrix = FeatureSet.from_listings(listings, split_features, sellers, also).matrix(
        **{name: name for name in also}
    )
    return model.trees.score(matrix, split_features)


def _publish_with_timestamp(df: DataFrame, timestamp_col: str, path: str) -> DataFrame:
    return publish(with_expressions(df, **{timestamp_col: "current_timestamp()"}), path)
