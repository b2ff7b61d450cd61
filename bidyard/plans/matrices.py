"""Build imputed and standardised feature matrices for the models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions, literal, aliased_columns
from bidyard.functions.listing import with_age
from bidyard.functions.pricing import TARGET, default_to_fair
from bidyard.operators.grouping import collect_aggregates
from bidyard.operators.quantiles import Quantile, collect_global_quantiles
from bidyard.plans.feature_catalog import (
    FEATURES,
    PRICE_MODEL_FEATURES,
    SEGMENT_FEATURES,
)
from bidyard.plans.features import MarketStatistics
from bidyard.runtime import materialize
from bidyard.sources.tables import require_columns


@dataclass(frozen=True)
class FeatureSet:
    """Listings with a model's raw features, and the median used to impute each feature's nulls.

    Storing them separately lets a single pass supply imputed values to a model and raw values to a report.
    """

    rows: DataFrame
    fills: Mapping[str, float]

    @classmethod
    def from_listings(
        cls,
        listings: DataFrame,
        features: Sequence[str],
        sellers: DataFrame | None = None,
        also: Sequence[str] = (),
    ) -> FeatureSet:
        """Compute ``features`` for stored listings, plus the additional features in ``also``."""
        listings = with_age(listings)
        nullable_features = {
            name: FEATURES[name]
            for name in features
            if name in FEATURES and not FEATURES[name].complete
        }
        row_level_exprs = {name: name for name in features if name in listings.columns}
        row_level_exprs |= {
            name: feature.formula
            for name, feature in nullable_features.items()
            if not feature.needs
        }
        statistics = MarketStatistics.learn(
            listings, [*features, *also], sellers, probed=row_level_exprs
        )
        # Seller features need no imputation, so computing the medians never shuffles listings by seller.
        impute_columns = [
            *statistics.with_gaps,
            *(name for name, feature in nullable_features.items() if feature.needs),
        ]
        fill_values = compute_median_fill_values(
            statistics.apply(listings, impute_columns), impute_columns, features
        )
        return cls(statistics.apply(listings, [*features, *also]), fill_values)

    @classmethod
    def from_table(
        cls, feature_table: DataFrame, features: Sequence[str]
    ) -> FeatureSet:
        """Build a feature set from a table of precomputed ``features``."""
        require_columns(feature_table, ["listing_id", *features], "the feature table")
        impute_columns = _find_features_with_nulls(
            feature_table, {name: name for name in features}
        )
        return cls(
            feature_table,
            compute_median_fill_values(feature_table, impute_columns, features),
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names in model input order."""
        return tuple(self.fills)

    def filled(self) -> dict[str, str]:
        """Return a SQL expression per feature that casts it to double and imputes nulls."""
        return {
            name: f"coalesce(double({name}), {literal(fill_value)})"
            for name, fill_value in self.fills.items()
        }

    def stored(self, *extra_columns: str) -> FeatureSet:
        """Return a copy with the features and ``extra_columns`` materialized for repeated passes."""
        columns = dict.fromkeys(["listing_id", *extra_columns, *self.features])
        return replace(self, rows=materialize(self.rows.select(*columns)))

    def matrix(self, **extra_exprs: str) -> DataFrame:
        """Select ``listing_id``, the imputed features and any ``extra_exprs``."""
        return self.rows.select(
            "listing_id", *aliased_columns(**self.filled(), **extra_exprs)
        )

    def labelled_matrix(self) -> DataFrame:
        """Return the feature matrix with the target price class."""
        return self.matrix(**{TARGET: f"int({default_to_fair(TARGET)})"})


def _find_features_with_nulls(df: DataFrame, exprs: Mapping[str, str]) -> list[str]:
    """Return the names of expressions that are null in any row; only these need an exact median."""
    has_nulls = collect_aggregates(
        df, **{name: f"any(({expr}) IS NULL)" for name, expr in exprs.items()}
    )
    return [name for name in exprs if has_nulls[name]]


def compute_median_fill_values(
    df: DataFrame, impute_columns: Sequence[str], features: Sequence[str]
) -> dict[str, float]:
    """Map each feature to its exact median, or to 0 if it is entirely null or not in ``impute_columns``."""
    medians = collect_global_quantiles(
        df, {name: Quantile(name) for name in impute_columns}
    )
    return {name: medians.get(name) or 0.0 for name in features}


def build_segment_features(listings: DataFrame, also: Sequence[str] = ()) -> FeatureSet:
    """Build the features used to fit and assign segments."""
    return FeatureSet.from_listings(listings, SEGMENT_FEATURES, also=also)


def build_price_model_features(
    listings: DataFrame, sellers: DataFrame, also: Sequence[str] = (TARGET,)
) -> FeatureSet:
    """Build the price model features, including the target class by default."""
    return FeatureSet.from_listings(listings, PRICE_MODEL_FEATURES, sellers, also)


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale used for standardisation."""

    means: Mapping[str, float]
    scales: Mapping[str, float]

    @classmethod
    def learn(cls, matrix: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a scaler using the population standard deviation. Constant features get a scale of 0."""
        moment_exprs = {
            name: f"array(try_divide(sum({name}), count(*)), stddev_pop({name}))"
            for name in features
        }
        moments = collect_aggregates(matrix, **moment_exprs)
        means = {name: mean or 0.0 for name, (mean, _) in moments.items()}
        # Floating-point error can give even a constant feature a small nonzero standard deviation.
        tolerances = {name: 1e-12 * abs(mean) for name, mean in means.items()}
        return cls(
            means,
            {
                name: scale if (scale or 0.0) > tolerances[name] else 0.0
                for name, (_, scale) in moments.items()
            },
        )

    def standardised(self, feature: str, expr: str) -> str:
        """Return SQL for the z-score of ``expr`` using the mean and scale of ``feature``; 0 for a constant feature."""
        scale = self.scales[feature]
        return (
            f"({expr} - {literal(self.means[feature])}) * {literal(1 / scale)}"
            if scale
            else "0D"
        )

    def apply(self, matrix: DataFrame) -> DataFrame:
        """Replace the feature columns of a matrix with their standardised values."""
        return with_expressions(
            matrix, **{name: self.standardised(name, name) for name in self.means}
        )
