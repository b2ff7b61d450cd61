"""The three price classes and their classification rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidyard.functions.formulas import (
    with_expressions,
    literal,
    position_of,
    map_values_expr,
)

# Class names ordered by class ID, and the maximum price-to-peer ratios for the first two.
PRICE_CLASSES = ("underpriced", "fair_priced", "overpriced")
UNDERPRICED, FAIR_PRICED, OVERPRICED = range(3)
UNDERPRICED_MAX_RATIO = 0.8
FAIR_MAX_RATIO = 1.2

TARGET = "price_label_enc"
PREDICTED = "price_label_enc_pred"
PROBABILITY_COLUMNS = tuple(f"prob_{name}" for name in PRICE_CLASSES)
HAS_ALL_PROBABILITIES = " AND ".join(
    f"{name} IS NOT NULL" for name in PROBABILITY_COLUMNS
)
PRICE_SCORE = f"100 * {PROBABILITY_COLUMNS[FAIR_PRICED]}"
PEER_KEYS = ("category", "condition")
PEER_RATIO = "try_divide(asking_price, peer_median)"


def price_class(ratio: str) -> str:
    """Map a price-to-peer ratio to its class ID, preserving nulls."""
    return _case_by_ratio(ratio, UNDERPRICED, FAIR_PRICED, OVERPRICED)


def price_label(ratio: str) -> str:
    """Map a price-to-peer ratio to its class name, preserving nulls."""
    return _case_by_ratio(ratio, *PRICE_CLASSES)


def _case_by_ratio(
    ratio: str, underpriced: int | str, fair_priced: int | str, overpriced: int | str
) -> str:
    return (
        f"CASE WHEN {ratio} <= {literal(UNDERPRICED_MAX_RATIO)} THEN {literal(underpriced)}"
        f" WHEN {ratio} <= {literal(FAIR_MAX_RATIO)} THEN {literal(fair_priced)}"
        f" WHEN {ratio} IS NOT NULL THEN {literal(overpriced)} END"
    )


def class_name(class_id: str) -> str:
    """Map a class ID to its name."""
    return map_values_expr(class_id, dict(enumerate(PRICE_CLASSES)))


def default_to_fair(class_id: str) -> str:
    """Default a null class ID to fair-priced, for listings with no peer comparison."""
    return f"coalesce({class_id}, {FAIR_PRICED})"


def most_likely_class(scores: Sequence[str] = PROBABILITY_COLUMNS) -> str:
    """Return an expression for the argmax of ``scores``, breaking ties by lowest class ID."""
    return position_of(f"greatest({', '.join(scores)})", scores)


def with_probabilities(df: DataFrame, margins: Sequence[str]) -> DataFrame:
    """Add softmax probabilities and the predicted (highest-margin) class, given one margin per class."""
    logits = {
        f"_margin_{name}": margin
        for name, margin in zip(PRICE_CLASSES, margins, strict=True)
    }
    exps = {
        f"_odds{name}": f"exp({name} - greatest({', '.join(logits)}))"
        for name in logits
    }
    probs = {
        name: f"{term} / ({' + '.join(exps)})"
        for name, term in zip(PROBABILITY_COLUMNS, exps, strict=True)
    }
    exp_df = with_expressions(with_expressions(df, **logits), **exps)
    return with_expressions(
        exp_df, **{PREDICTED: most_likely_class(list(logits))}, **probs
    ).drop(*logits, *exps)
