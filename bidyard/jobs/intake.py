"""Assign segments and price scores to new listings using a saved snapshot of market statistics.

New listings are excluded from those statistics, so a listing's result is independent of the rest of its batch.
"""

from __future__ import annotations

import json
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidyard.functions.formulas import with_expressions
from bidyard.functions.listing import with_age
from bidyard.jobs import layout
from bidyard.ml.boosting import BoostedModel
from bidyard.ml.segment_model import SegmentModel
from bidyard.operators.joins import Lookup, join_lookups
from bidyard.operators.quantiles import Quantile, collect_global_quantiles
from bidyard.operators.upsert import upsert
from bidyard.plans.feature_catalog import (
    FEATURES,
    PRICE_MODEL_FEATURES,
    SEGMENT_FEATURES,
)
from bidyard.plans.features import MarketStatistics
from bidyard.plans.feed import get_latest_listings
from bidyard.plans.matrices import FeatureSet, compute_median_fill_values
from bidyard.plans.pricing import format_predictions
from bidyard.plans.sellers import join_profiles, build_seller_profiles
from bidyard.runtime import run_concurrently, materialize
from bidyard.sources import files
from bidyard.sources.tables import (
    is_published,
    resolve_data_path,
    mark_complete,
    next_version_path,
    publish,
    read_table,
)

MODEL_FEATURES = tuple(dict.fromkeys([*SEGMENT_FEATURES, *PRICE_MODEL_FEATURES]))
# Derived from the seller's profile rather than from market statistics.
_PROFILE_FEATURES = ("seller_verified_flag", "seller_tenure_years", "seller_avg_rating")
# Aggregated from the seller's stored listings.
_ACTIVITY_FEATURES = ("seller_listing_count", "seller_sold_rate")
_VELOCITY = "seller_listing_velocity"
# These default to 0 rather than null when the seller, category or quarter is missing from the snapshot.
_COUNT_AND_RATE_FEATURES = (
    "seller_listing_count",
    "seller_listing_velocity",
    "category_freq",
    "category_velocity",
)
# The make column is not normalised, because stored makes such as 'JCB' are not in title case.
_NORMALISED_CATEGORICALS = ("category", "condition", "region")


@dataclass(frozen=True)
class MarketSnapshot:
    """Statistics, encodings, fill values and IDs from the stored listings, used to score new ones."""

    statistics: MarketStatistics
    fills: Mapping[str, float]
    listing_ids: DataFrame

    @classmethod
    def learn(cls, listings: DataFrame, sellers: DataFrame) -> MarketSnapshot:
        """Build a snapshot with fill values for all features, as new listings can have nulls where stored ones don't."""
        df = with_age(listings)
        market_features = [
            name for name in MODEL_FEATURES if name not in _PROFILE_FEATURES
        ]
        statistics, profiles = run_concurrently(
            listings.sparkSession,
            lambda: MarketStatistics.learn(df, market_features),
            lambda: build_seller_profiles(listings, sellers),
        )
        activity = _get_seller_activity_lookup(statistics).table
        quarterly_counts = with_expressions(
            activity, seller_listings="explode(map_values(seller_quarters))"
        )
        other_features = [
            name
            for name in market_features
            if name not in (*_ACTIVITY_FEATURES, _VELOCITY)
        ]
        medians = run_concurrently(
            listings.sparkSession,
            lambda: compute_median_fill_values(
                statistics.apply(df, other_features), other_features, other_features
            ),
            lambda: _compute_seller_fill_values(
                profiles.lookup.table, _get_feature_formulas(_PROFILE_FEATURES)
            ),
            lambda: _compute_seller_fill_values(
                activity, _get_feature_formulas(_ACTIVITY_FEATURES)
            ),
            lambda: _compute_seller_fill_values(
                quarterly_counts, {_VELOCITY: "seller_listings"}
            ),
        )
        fill_values = ChainMap(*medians)
        return cls(
            statistics,
            {name: fill_values[name] for name in MODEL_FEATURES},
            listings.select("listing_id"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MarketSnapshot:
        """Load a snapshot published by ``save``."""
        data_dir = resolve_data_path(spark, path, "the saved market statistics")
        index = json.loads(spark.read.text(f"{data_dir}/index.json").first().value)
        lookups = tuple(
            Lookup(
                spark.read.parquet(f"{data_dir}/{lookup_id}"), tuple(keys), size_bytes
            )
            for lookup_id, (keys, size_bytes) in enumerate(index["lookups"])
        )
        return cls(
            MarketStatistics(index["constants"], lookups),
            index["fills"],
            spark.read.parquet(f"{data_dir}/ids"),
        )

    def save(self, path: str) -> None:
        """Publish the snapshot's tables and metadata as a single version."""
        spark = self.listing_ids.sparkSession
        lookups = self.statistics.lookups
        data_dir = next_version_path(spark, path)
        tables = {
            "ids": self.listing_ids,
            **dict(enumerate(lookup.table for lookup in lookups)),
        }
        run_concurrently(
            spark,
            *(
                partial(table.write.parquet, f"{data_dir}/{name}")
                for name, table in tables.items()
            ),
        )
        lookup_metadata = [(lookup.keys, lookup.size_bytes) for lookup in lookups]
        index = {
            "constants": self.statistics.constants,
            "fills": self.fills,
            "lookups": lookup_metadata,
        }
        files.write_text(spark, f"{data_dir}/index.json", json.dumps(index))
        mark_complete(spark, data_dir)

    def describe(self, new_listings: DataFrame, sellers: DataFrame) -> DataFrame:
        """Add model features to listings outside the snapshot, without median imputation."""
        activity = _get_seller_activity_lookup(self.statistics)
        profiles = join_profiles(new_listings.select("seller_id").distinct(), sellers)
        # Combine all seller data into one lookup so the listings are shuffled by seller at most once.
        seller_lookup = Lookup.store(
            profiles.join(activity.for_join(), "seller_id", "left"), ["seller_id"]
        )
        features_df = self.statistics.apply(
            join_lookups(with_age(new_listings), seller_lookup), MODEL_FEATURES
        )
        return features_df.drop(*activity.table.drop("seller_id").columns).fillna(
            0, list(_COUNT_AND_RATE_FEATURES)
        )

    def feature_set(
        self, features_df: DataFrame, features: Sequence[str]
    ) -> FeatureSet:
        """Build a model's feature set from the output of ``describe`` and the snapshot's fill values."""
        return FeatureSet(features_df, {name: self.fills[name] for name in features})


def score_new_listings(
    feed: DataFrame,
    sellers: DataFrame,
    segment_model: SegmentModel,
    price_model: BoostedModel,
    out_dir: str,
) -> DataFrame:
    """Score the feed's new listings against the snapshot in ``out_dir`` and return all scores to date."""
    spark = feed.sparkSession
    path = f"{out_dir}/{layout.NEW_LISTING_SCORES}"
    snapshot = MarketSnapshot.load(spark, f"{out_dir}/{layout.MARKET_SNAPSHOT}")
    new_df = materialize(
        get_latest_listings(feed, _NORMALISED_CATEGORICALS).join(
            snapshot.listing_ids, "listing_id", "left_anti"
        )
    )
    segmented = segment_model.assign(
        snapshot.feature_set(snapshot.describe(new_df, sellers), SEGMENT_FEATURES)
    )
    extra_cols = ("line_no", "price_vs_cond_median", "segment_kmeans", "segment_label")
    matrix = snapshot.feature_set(segmented, price_model.features).matrix(
        **{name: name for name in extra_cols}
    )
    scored = with_expressions(
        format_predictions(price_model.score(matrix), kept=extra_cols),
        scored_at="current_timestamp()",
    )
    if is_published(spark, path):
        scored = upsert(read_table(spark, path), scored, "listing_id").drop("change")
    return publish(scored, path)


def _get_seller_activity_lookup(statistics: MarketStatistics) -> Lookup:
    return next(
        lookup for lookup in statistics.lookups if lookup.keys == ("seller_id",)
    )


def _get_feature_formulas(features: Sequence[str]) -> dict[str, str]:
    return {
        name: FEATURES[name].formula if name in FEATURES else name for name in features
    }


def _compute_seller_fill_values(
    aggregated_df: DataFrame, expressions: Mapping[str, str]
) -> dict[str, float]:
    """Compute exact listing-level medians from pre-aggregated rows, weighted by ``seller_listings``."""
    specs = {name: Quantile(expr) for name, expr in expressions.items()}
    medians = collect_global_quantiles(
        aggregated_df.filter("seller_id IS NOT NULL"), specs, weight="seller_listings"
    )
    return {name: median or 0.0 for name, median in medians.items()}
