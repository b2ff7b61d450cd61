"""Read the model score log, which may contain duplicates, late-arriving rows and missing probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.functions.pricing import (
    HAS_ALL_PROBABILITIES,
    PREDICTED,
    PROBABILITY_COLUMNS,
    TARGET,
    most_likely_class,
    default_to_fair,
)
from bidyard.operators.grouping import summarize


def get_latest_scores(
    score_log: DataFrame, keys: Sequence[str] = ("listing_id",)
) -> DataFrame:
    """Return the probabilities from the latest complete score for each key.

    Rows with the same ``score_id`` are duplicates, so applying ``max_by`` per column never mixes two scores.
    """
    latest_aggs = {name: f"max_by({name}, score_id)" for name in PROBABILITY_COLUMNS}
    return summarize(score_log.filter(HAS_ALL_PROBABILITIES), keys, **latest_aggs)


def join_scores_with_labels(score_log: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the latest score per model and stored listing, with the predicted and true classes."""
    scores = get_latest_scores(score_log, ["model_name", "listing_id"])
    true_labels = labelled.select(
        "listing_id", *aliased_columns(**{TARGET: default_to_fair(TARGET)})
    )
    return with_expressions(
        scores.join(true_labels, "listing_id"), **{PREDICTED: most_likely_class()}
    )
