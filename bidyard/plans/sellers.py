"""Build the seller profiles used to enrich listings.

Profiles are joined and imputed at one row per seller. Only the final table is joined to the
listings, which can be heavily skewed by seller.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions, literal, aliased_columns
from bidyard.operators.grouping import summarize
from bidyard.operators.joins import Lookup, total_bytes_expr
from bidyard.operators.quantiles import Quantile, collect_global_quantiles
from bidyard.runtime import checkpoint_with_metrics
from bidyard.sources.schemas import SELLER_SCHEMA

log = logging.getLogger(__name__)

UNKNOWN_SELLER_TYPE = "unknown"
PROFILE_COLUMNS = {
    f"seller_{name}": name for name in SELLER_SCHEMA if name != "seller_id"
}
MEDIAN_IMPUTED_COLUMNS = ("seller_tenure_years", "seller_avg_rating")


@dataclass(frozen=True)
class SellerProfiles:
    """Imputed profiles for all sellers that have listings."""

    lookup: Lookup
    listings_without_seller: int


def join_profiles(seller_stats: DataFrame, sellers: DataFrame) -> DataFrame:
    """Left-join the profile columns and a ``seller_known`` flag to a table with few rows per ``seller_id``."""
    profiles = sellers.select(
        "seller_id", *aliased_columns(**PROFILE_COLUMNS, seller_known="true")
    )
    return with_expressions(
        seller_stats.join(profiles, "seller_id", "left"),
        seller_seller_type=f"coalesce(seller_seller_type, {literal(UNKNOWN_SELLER_TYPE)})",
        seller_verified="coalesce(seller_verified, false)",
        seller_known="coalesce(seller_known, false)",
    )


def join_and_impute_profiles(
    activity: DataFrame,
    sellers: DataFrame,
    impute_columns: Sequence[str] = MEDIAN_IMPUTED_COLUMNS,
) -> SellerProfiles:
    """Join profiles to ``activity`` and impute nulls in ``impute_columns`` with the median over all listings.

    ``activity`` has one row per seller, so the medians are weighted by ``seller_listings``.
    """
    joined = join_profiles(activity, sellers)
    checkpointed, metrics = checkpoint_with_metrics(
        joined,
        size=total_bytes_expr(joined),
        unknown="coalesce(sum(IF(seller_known, 0, seller_listings)), 0)",
    )
    log.log(
        logging.WARNING if metrics["unknown"] else logging.INFO,
        "%d listings have no known seller",
        metrics["unknown"],
    )
    medians = collect_global_quantiles(
        checkpointed,
        {name: Quantile(name) for name in impute_columns},
        weight="seller_listings",
    )
    imputed = with_expressions(
        checkpointed,
        **{
            name: f"coalesce({name}, {literal(value)})"
            for name, value in medians.items()
        },
    )
    return SellerProfiles(
        Lookup(imputed.drop("seller_known"), ("seller_id",), metrics["size"]),
        metrics["unknown"],
    )


def build_seller_profiles(listings: DataFrame, sellers: DataFrame) -> SellerProfiles:
    """Build profiles for the sellers in ``listings``, with defaults for unknown sellers and missing values."""
    return join_and_impute_profiles(
        summarize(listings, ["seller_id"], seller_listings="count(*)"), sellers
    )
