"""Single-pass estimates from mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions, literal, aliased_columns
from bidyard.functions.listing import LIST_PERIOD
from bidyard.functions.pricing import PEER_KEYS, PEER_RATIO, price_label
from bidyard.operators.grouping import summarize
from bidyard.operators.joins import Lookup, join_lookups

PRICE_QUANTILES = {"q005": 0.005, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q995": 0.995}

# The rank error of an approximate quantile is at most 1 / 2000 of the group size.
RANK_ACCURACY = 2000
# A HyperLogLog distinct count with 2^14 registers has a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_peer_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate the price capping bounds and quartiles per category and condition."""
    fractions = ", ".join(literal(fraction) for fraction in PRICE_QUANTILES.values())
    percentiles_expr = (
        f"percentile_approx(asking_price, array({fractions}), {RANK_ACCURACY})"
    )
    quantile_exprs = {
        name: f"{percentiles_expr}[{index}]"
        for index, name in enumerate(PRICE_QUANTILES)
    }
    return summarize(
        listings.filter("condition IS NOT NULL"),
        PEER_KEYS,
        listing_count="count(*)",
        **quantile_exprs,
    )


def with_estimated_price_labels(listings: DataFrame) -> DataFrame:
    """Add an estimated ``peer_median`` and the ``price_label`` derived from it."""
    medians_df = estimate_peer_price_quantiles(listings).select(
        *PEER_KEYS, *aliased_columns(peer_median="q50")
    )
    return with_expressions(
        join_lookups(listings, Lookup.store(medians_df, PEER_KEYS)),
        price_label=price_label(PEER_RATIO),
    )


def estimate_distinct_sellers_and_makes(listings: DataFrame) -> DataFrame:
    """Estimate distinct seller and make counts overall and per category, region and quarter."""
    # Sketches ignore empty strings, so hash the values first; this also reads a long make only once.
    hashed_df = with_expressions(
        listings,
        seller="xxhash64(seller_id)",
        brand="IF(make IS NULL, NULL, xxhash64(make))",
    )
    stack_expr = f"stack(4, 'all', 'all', 'category', category, 'region', region, 'list_period', {LIST_PERIOD})"
    return summarize(
        hashed_df.selectExpr(
            "seller", "brand", f"{stack_expr} AS (dimension, group_name)"
        ).filter("group_name IS NOT NULL"),
        ["dimension", "group_name"],
        listing_count="count(*)",
        seller_count=f"hll_sketch_estimate(hll_sketch_agg(seller, {REGISTER_BITS}))",
        make_count=f"hll_sketch_estimate(hll_sketch_agg(brand, {REGISTER_BITS}))",
    )
