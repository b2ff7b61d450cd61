"""Queries for price model training, scoring and evaluation, and for sales forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidyard.functions.formulas import with_expressions, literal
from bidyard.jobs import scoring, training
from bidyard.ml import metrics, regression
from bidyard.ml.boosting import SECOND_LEARNER, BoostedModel, BoostingSettings
from bidyard.ml.training import TrainingSet
from bidyard.ml.tree_table import most_used_features, read_nodes
from bidyard.plans.matrices import build_price_model_features
from bidyard.plans.pricing import with_price_labels
from bidyard.plans.score_log import join_scores_with_labels
from bidyard.runtime import resolve_output_dir
from bidyard.sources.tables import input_path, read_input


def train_price_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit a linear baseline and two tree models, compare them on held-out listings and save the results."""
    return training.train_and_compare(
        _load_training_set(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        settings,
    )


def logistic_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the logistic regression baseline and return its class probabilities for every listing."""
    training_set = _load_training_set(spark, data_dir)
    model = training.train_logistic(training_set, resolve_output_dir(spark, out_dir))
    return model.score(training_set.rows).select(*training.PREDICTION_COLUMNS)


def boosted_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train and save the boosted price classifier, and return its class probabilities for every listing."""
    training_set = _load_training_set(spark, data_dir)
    model = training.train_boosted(
        training_set, resolve_output_dir(spark, out_dir), settings
    ).model
    return model.score(training_set.rows).select(*training.PREDICTION_COLUMNS)


def train_price_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train the boosted price classifier, save trees up to the best round, and return all nodes with their losses."""
    training_set = _load_training_set(spark, data_dir)
    result = training.train_boosted(
        training_set, resolve_output_dir(spark, out_dir), settings
    )
    return training.boosting_history(result, training_set)


def second_tree_learner(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = SECOND_LEARNER,
) -> DataFrame:
    """Train the comparison tree model and return its class probabilities for every listing."""
    training_set = _load_training_set(spark, data_dir)
    result = training.train_comparison(
        training_set, resolve_output_dir(spark, out_dir), settings
    )
    predictions = result.model.score(training_set.rows).select(
        *training.PREDICTION_COLUMNS
    )
    return with_expressions(
        predictions,
        rounds_kept=literal(result.best_round),
        validation_loss=literal(min(result.losses)),
    )


def learned_feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train the boosted price classifier and rank its features by normalised split count."""
    model = training.train_boosted(
        _load_training_set(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        settings,
    ).model
    return model.importances(spark)


def top_model_features(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """List the features that the saved price model splits on most often."""
    return most_used_features(
        read_nodes(spark, input_path(data_dir, "price_trees")), count
    )


def score_listings_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every stored listing with the saved price model, and refresh the predictions table."""
    model = BoostedModel.load(spark, input_path(data_dir, "price_trees"))
    listings = read_input(spark, data_dir, "listings")
    sellers = read_input(spark, data_dir, "sellers")
    return scoring.predict_with_model(
        listings, sellers, model, resolve_output_dir(spark, out_dir)
    ).drop("predicted_at")


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved price model against today's labels, class by class, to see whether it needs retraining."""
    model = BoostedModel.load(spark, input_path(data_dir, "price_trees"))
    return scoring.evaluate(
        read_input(spark, data_dir, "listings"),
        read_input(spark, data_dir, "sellers"),
        model,
    )


def score_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved price model on the feature values that callers sent, missing ones counting as 0."""
    model = BoostedModel.load(spark, input_path(data_dir, "price_trees"))
    return scoring.score_request_batch(
        read_input(spark, data_dir, "score_requests"), model
    )


def rule_based_price_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rule-based fallback predictions served when no model is available."""
    listings = read_input(spark, data_dir, "listings")
    return scoring.predict_by_rule(listings, resolve_output_dir(spark, out_dir)).drop(
        "predicted_at"
    )


def compare_logged_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each model in the score log against the price labels and flag the best one."""
    return training.compare_logged(
        _load_labelled_scores(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and ROC AUC for each logged model, with weighted averages."""
    return metrics.class_report(
        metrics.class_metrics(_load_labelled_scores(spark, data_dir))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price class confusion matrix for each logged model."""
    return metrics.confusion_matrix(_load_labelled_scores(spark, data_dir))


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's calibration curve: observed class frequency per predicted probability bin."""
    return metrics.reliability(_load_labelled_scores(spark, data_dir))


def predict_days_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression on historical sales and predict days to sale for every listing."""
    listings = read_input(spark, data_dir, "listings")
    sellers = read_input(spark, data_dir, "sellers")
    return regression.predict_days_to_sale(listings, sellers)


def recommend_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression on final sale prices and recommend a price for every listing."""
    return regression.recommend_prices(read_input(spark, data_dir, "listings"))


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    listings = read_input(spark, data_dir, "listings")
    sellers = read_input(spark, data_dir, "sellers")
    return TrainingSet.of(build_price_model_features(listings, sellers))


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = with_price_labels(read_input(spark, data_dir, "listings"))
    return join_scores_with_labels(read_input(spark, data_dir, "score_log"), labelled)
