"""Compare listing prices with their peer groups to derive labels, value picks, alerts and outcomes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bidyard.functions.formulas import (
    with_expressions,
    literal,
    aliased_columns,
    round_half_up,
    map_values_expr,
)
from bidyard.functions.listing import IS_SOLD, SOLD_RATE
from bidyard.functions.pricing import (
    FAIR_PRICED,
    OVERPRICED,
    PREDICTED,
    PRICE_CLASSES,
    PRICE_SCORE,
    PROBABILITY_COLUMNS,
    TARGET,
    UNDERPRICED,
    class_name,
)
from bidyard.operators.grouping import summarize
from bidyard.operators.quantiles import Quantile
from bidyard.operators.ranking import with_rank
from bidyard.plans.features import with_features
from bidyard.runtime import create_local_dataframe

PEER_COLUMNS = ("peer_median", "price_vs_cond_median", "price_label", "price_label_enc")
PROBABILITY_DIGITS = 4

# Unnormalized weights for rule-based fallback scores: the listing's own class and each of the other two.
PREDICTED_CLASS_WEIGHT = 0.75
OTHER_CLASS_WEIGHT = 0.10


def with_price_labels(listings: DataFrame) -> DataFrame:
    """Add the peer median price (same category and condition), the price-to-median ratio and the price label."""
    return with_features(listings, PEER_COLUMNS)


def format_predictions(
    scored: DataFrame, key: str = "listing_id", kept: Sequence[str] = ()
) -> DataFrame:
    """Format predictions for serving; ``price_score`` is the fair-price probability as a percentage."""
    return scored.select(
        key,
        *kept,
        *aliased_columns(
            price_label_pred=class_name(PREDICTED),
            price_label_enc_pred=PREDICTED,
            **{
                name: round_half_up(name, PROBABILITY_DIGITS)
                for name in PROBABILITY_COLUMNS
            },
            price_score=round_half_up(PRICE_SCORE, 1),
        ),
    )


def build_rule_based_predictions(labelled: DataFrame) -> DataFrame:
    """Build fixed-probability predictions from ``price_label``, as a fallback when no model is available."""
    total_weight = PREDICTED_CLASS_WEIGHT + 2 * OTHER_CLASS_WEIGHT
    predicted_prob = literal(PREDICTED_CLASS_WEIGHT / total_weight)
    other_prob = literal(OTHER_CLASS_WEIGHT / total_weight)
    class_ids = {name: class_id for class_id, name in enumerate(PRICE_CLASSES)}
    predictions = with_expressions(
        labelled, **{PREDICTED: map_values_expr("price_label", class_ids, FAIR_PRICED)}
    )
    prob_exprs = {
        name: f"IF({PREDICTED} = {class_id}, {predicted_prob}, {other_prob})"
        for class_id, name in enumerate(PROBABILITY_COLUMNS)
    }
    return format_predictions(with_expressions(predictions, **prob_exprs))


def class_balance(labelled: DataFrame) -> DataFrame:
    """Compute the count, share and balanced training weight of each price class."""
    label_counts = Counter(dict(labelled.groupBy(TARGET).count().collect()))
    unlabelled_count = label_counts.pop(None, 0)
    target_counts = label_counts + Counter({FAIR_PRICED: unlabelled_count})
    rows = [
        (class_id, name, label_counts[class_id], target_counts[class_id])
        for class_id, name in enumerate(PRICE_CLASSES)
    ]
    schema = (
        f"{TARGET} int, price_label string, labelled_count bigint, target_count bigint"
    )
    return create_local_dataframe(labelled.sparkSession, rows, schema).selectExpr(
        TARGET,
        "price_label",
        "labelled_count",
        f"try_divide(labelled_count, {label_counts.total()}) AS labelled_share",
        "target_count",
        f"try_divide({target_counts.total()}, {len(target_counts)} * target_count) AS class_weight",
    )


def value_picks(labelled: DataFrame) -> DataFrame:
    """Return unsold, underpriced listings, ranked by ascending price ratio within each category."""
    picks = labelled.filter(
        f"NOT {IS_SOLD} AND price_label_enc = {UNDERPRICED}"
    ).select(
        "listing_id",
        "category",
        "asking_price",
        "peer_median",
        *aliased_columns(
            price_ratio="price_vs_cond_median", saving="peer_median - asking_price"
        ),
    )
    return with_rank(
        picks, "category_rank", ["price_ratio", "listing_id"], keys=["category"]
    )


def overpriced_seller_alerts(labelled: DataFrame) -> DataFrame:
    """Return one alert per seller with unsold, overpriced listings, identifying the most overpriced one."""
    overpriced_filter = f"FILTER (WHERE price_label_enc = {OVERPRICED})"
    seller_stats = summarize(
        labelled.filter(f"NOT {IS_SOLD}"),
        ["seller_id"],
        unsold_count="count(*)",
        overpriced_count=f"count(*) {overpriced_filter}",
        excess_price=f"sum(asking_price - peer_median) {overpriced_filter}",
        worst_listing_id=f"min_by(listing_id, struct(-price_vs_cond_median, listing_id)) {overpriced_filter}",
        worst_ratio=f"max(price_vs_cond_median) {overpriced_filter}",
    )
    return seller_stats.filter("overpriced_count > 0")


def label_outcomes(labelled: DataFrame) -> DataFrame:
    """Compute sold rate, days on market and final-to-asking price ratio per category and price label."""
    valid_sale_filter = (
        f"FILTER (WHERE {IS_SOLD} AND final_price IS NOT NULL AND asking_price > 0)"
    )
    return summarize(
        labelled.filter("price_label IS NOT NULL"),
        ["category", "price_label"],
        listing_count="count(*)",
        category_share="count(*) / sum(count(*)) OVER (PARTITION BY category)",
        sold_rate=SOLD_RATE,
        avg_days_on_market="avg(days_on_market)",
        median_days_on_market=Quantile("days_on_market"),
        paid_ratio=f"try_divide(sum(final_price) {valid_sale_filter}, sum(asking_price) {valid_sale_filter})",
    )
