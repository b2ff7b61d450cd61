"""Deterministic sampling and dataset splits.

Every random value is a hash of the row ID, so results are independent of row order and partitioning,
and a task retried after executor loss selects the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bidyard.functions.formulas import with_expressions, literal, aliased_columns
from bidyard.operators.joins import join_lookups
from bidyard.operators.quantiles import Quantile, build_quantile_lookup

SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_UPPER_BOUND = 0.70
VALIDATION_UPPER_BOUND = 0.85


def uniform_random_expr(salt: str, seed: int = SEED, row_id: str = "listing_id") -> str:
    """Build a SQL expression for a uniform value in [0, 1) per row. Different salts give independent values."""
    return f"(shiftrightunsigned(xxhash64({literal(salt)}, {seed}, {row_id}), 11) / {literal(2.0**53)})"


def exact_sample(
    df: DataFrame, sample_size: int, seed: int = SEED, row_id: str = "listing_id"
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest random values, or all rows if there are fewer.

    The input is pre-filtered to slightly more than ``sample_size`` rows, so that the top-k merge does
    not grow with the number of tasks.
    """
    random_expr = uniform_random_expr("sample", seed, row_id)
    candidates_df = df.filter(
        f"{random_expr} < {literal(compute_sampling_fraction(sample_size, df.count()))}"
    )
    return candidates_df.orderBy(expr(random_expr), row_id).limit(sample_size)


def compute_sampling_fraction(sample_size: int, row_count: int) -> float:
    """Return a fraction that samples slightly more than ``sample_size`` rows. A shortfall is less likely than 1 in 10^20."""
    return (sample_size + 10 * math.sqrt(sample_size) + 100) / max(row_count, 1)


def with_split(
    df: DataFrame, stratify_by: str, seed: int = SEED, row_id: str = "listing_id"
) -> DataFrame:
    """Add ``split``: 70% train, 15% validation and 15% test within each stratum, accurate to one row.

    The thresholds are exact quantiles of the random values, so no stratum is sorted or shuffled. Rows
    where ``stratify_by`` is null get a null split.
    """
    randomized_df = with_expressions(
        df, _stratum=stratify_by, _draw=uniform_random_expr("split", seed, row_id)
    )
    thresholds = {
        "_train_end": Quantile("_draw", TRAIN_UPPER_BOUND),
        "_validation_end": Quantile("_draw", VALIDATION_UPPER_BOUND),
    }
    split_expr = (
        f"CASE WHEN _draw <= _train_end THEN '{TRAIN}' WHEN _draw <= _validation_end THEN '{VALIDATION}'"
        f" WHEN _draw > _validation_end THEN '{TEST}' END"
    )
    joined_df = join_lookups(
        randomized_df,
        build_quantile_lookup(randomized_df, ["_stratum"], thresholds),
        row_id=row_id,
    )
    return joined_df.select(*df.columns, *aliased_columns(split=split_expr))
