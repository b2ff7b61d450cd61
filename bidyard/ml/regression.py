"""Predict a listing's time to sale and sale price.

Both targets are multiplicative and long-tailed, so both use ridge regression on the log scale, which
predicts a median rather than a mean. The normal equations are built in one pass.
Categorical features of any cardinality are target encoded: a smoothed mean per value is joined back to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from bidyard.errors import ModelError
from bidyard.functions.formulas import (
    clip,
    with_expressions,
    linear,
    literal,
    aliased_columns,
)
from bidyard.functions.listing import CONDITION_SCORE, IS_SOLD, age_years
from bidyard.ml.training import with_vector
from bidyard.operators.grouping import summarize_grouping_sets, collect_aggregates
from bidyard.operators.joins import Lookup, join_lookups
from bidyard.operators.sampling import SEED, TRAIN, with_split
from bidyard.plans.features import with_features
from bidyard.runtime import materialize

UNLABELLED = "unlabelled"

# The ridge penalty, in rows: an effect supported by about this many rows is shrunk by half.
_RIDGE_PENALTY = 3.0
# The prior weight, in rows, that shrinks a category's encoding toward the global mean.
_CATEGORY_PRIOR = 0.25
_AGE = clip(age_years(), "0", "40")


@dataclass(frozen=True)
class RegressionTask:
    """A positive ``target``, a filter for ``usable`` rows, and numeric (``numbers``) and categorical (``labels``) features."""

    target: str
    usable: str
    numbers: Mapping[str, str]
    labels: tuple[str, ...]


DAYS_TO_SALE = RegressionTask(
    target="greatest(days_on_market, 0) + 1D",
    usable=f"{IS_SOLD} AND days_on_market IS NOT NULL",
    numbers={
        "log_price_ratio": f"ln({clip('price_vs_cond_median', '0.2D', '5D')})",
        "log_views": "log1p(views)",
        "log_bids": "log1p(bids)",
        "log_inquiries": "log1p(inquiries)",
        "log_hours": "log1p(hours_used)",
        "age": _AGE,
        "condition": CONDITION_SCORE,
        "verified": "int(seller_verified)",
        "rating": "seller_avg_rating",
    },
    labels=("region", "seller_seller_type"),
)

SALE_PRICE = RegressionTask(
    target="final_price",
    usable=f"{IS_SOLD} AND final_price > 0",
    numbers={
        "age": _AGE,
        "age_squared": f"pow({_AGE}, 2)",
        "log_hours": "log1p(hours_used)",
        "condition": CONDITION_SCORE,
        "day": "unix_date(list_date)",
        "spring": "sin(2 * pi() * dayofyear(list_date) / 365)",
        "winter": "cos(2 * pi() * dayofyear(list_date) / 365)",
    },
    labels=("make", "condition", "region"),
)


def predict_days_to_sale(
    listings: DataFrame, sellers: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return each listing's ``split``, actual ``days_on_market`` and ``predicted_days``."""
    feature_names = [
        "price_vs_cond_median",
        "seller_verified",
        "seller_avg_rating",
        "seller_seller_type",
    ]
    predictions = _fit_predict(
        with_features(listings, feature_names, sellers),
        DAYS_TO_SALE,
        "days_on_market",
        seed,
    )
    return with_expressions(
        predictions, predicted_days="greatest(forecast - 1, 0D)"
    ).drop("forecast")


def recommend_prices(listings: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each listing's ``split``, actual ``final_price`` and ``recommended_price``. Asking prices are not used."""
    return _fit_predict(listings, SALE_PRICE, "final_price", seed).withColumnRenamed(
        "forecast", "recommended_price"
    )


def _fit_predict(
    listings: DataFrame, task: RegressionTask, actual_col: str, seed: int
) -> DataFrame:
    numeric_exprs = {
        f"_number_{name}": f"double({expr})" for name, expr in task.numbers.items()
    }
    input_cols = aliased_columns(
        **numeric_exprs, label=f"IF({task.usable}, ln({task.target}), NULL)"
    )
    input_df = materialize(
        listings.select("listing_id", "category", *task.labels, actual_col, *input_cols)
    )
    df, train_stats = _standardise(
        with_split(input_df, "IF(label IS NULL, NULL, 0)", seed), list(numeric_exprs)
    )

    df = _with_target_encoding(
        df, ["category"], f"label - {literal(train_stats['mean'])}", _CATEGORY_PRIOR
    )
    feature_cols = [*numeric_exprs, "_category_level"]
    # Encode the remaining categorical features on the residuals of a fit on category and the numeric features.
    df = _with_target_encoding(
        df,
        task.labels,
        f"label - {_fit_ridge(df, feature_cols, train_stats['size'])}",
        _RIDGE_PENALTY,
    )
    log_prediction_expr = _fit_ridge(
        df,
        [*feature_cols, *(f"_{name}_level" for name in task.labels)],
        train_stats["size"],
    )
    # Clip to the training target range so that outlier inputs cannot extrapolate beyond it.
    prediction_expr = f"exp(least(greatest({log_prediction_expr}, {literal(train_stats['low'])}), {literal(train_stats['high'])}))"
    return df.select(
        "listing_id",
        *aliased_columns(split=f"coalesce(split, '{UNLABELLED}')"),
        actual_col,
        *aliased_columns(forecast=prediction_expr),
    )


def _standardise(df: DataFrame, numeric_cols: list[str]) -> tuple[DataFrame, dict]:
    """Standardise and mean-impute ``numeric_cols`` using training statistics. Return the DataFrame and the statistics."""
    train_df = df.filter(f"split = '{TRAIN}'")
    moment_exprs = {
        name: f"array(avg({name}), stddev_pop({name}))" for name in numeric_cols
    }
    train_stats = collect_aggregates(
        train_df,
        size="count(*)",
        low="min(label)",
        high="max(label)",
        mean="avg(label)",
        **moment_exprs,
    )
    if not train_stats["size"]:
        raise ModelError("There are no sales to learn from.")

    def standardise_column(name: str) -> str:
        mean, stddev = (round(stat or 0.0, 6) for stat in train_stats[name])
        scale = stddev if 0 < stddev < math.inf else 1.0
        return f"coalesce({clip(f'(({name} - {literal(mean)}) / {literal(scale)})', '-6D', '6D')}, 0D)"

    return (
        with_expressions(
            df, **{name: standardise_column(name) for name in numeric_cols}
        ),
        train_stats,
    )


def _with_target_encoding(
    df: DataFrame,
    categorical_cols: Sequence[str],
    residual_expr: str,
    prior_weight: float,
) -> DataFrame:
    """Add a target encoding for each categorical column: the mean training residual per value, shrunk toward 0."""
    encoding_expr = (
        f"round(sum({residual_expr}) / (count(*) + {literal(prior_weight)}), 6)"
    )
    aggregations = {
        (name,): {f"_{name}_level": encoding_expr} for name in categorical_cols
    }
    encodings = summarize_grouping_sets(df.filter(f"split = '{TRAIN}'"), aggregations)
    joined_df = join_lookups(
        df,
        *(Lookup.store(encoding_df, keys) for keys, encoding_df in encodings.items()),
    )
    return joined_df.fillna(0.0, [f"_{name}_level" for name in categorical_cols])


def _fit_ridge(df: DataFrame, feature_cols: Sequence[str], train_size: int) -> str:
    """Fit a ridge regression on the training rows and return it as SQL, rounding off order-dependent float noise."""
    estimator = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY / train_size, standardization=False
    )
    model = estimator.fit(with_vector(df.filter(f"split = '{TRAIN}'"), feature_cols))
    return linear(
        feature_cols, model.coefficients.toArray().round(6), round(model.intercept, 6)
    )
