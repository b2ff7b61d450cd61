"""Helpers for building columns from Spark SQL expression strings.

An expression of any length is sent to the JVM in one call, which keeps wide plans fast to build.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, each aliased to its keyword."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def with_expressions(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def literal(value: Any) -> str:
    """Format a Python value as a SQL literal. Floats stay doubles rather than becoming decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime):
        return f"timestamp'{value.isoformat()}'"
    return str(value)


def map_values_expr(
    key_expr: str, mapping: Mapping[Any, Any], default: Any = None
) -> str:
    """Build a CASE expression that looks up ``key_expr`` in a small static mapping."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {key_expr} {branches} ELSE {literal(default)} END"


def right_closed_bins(
    value: str, lower_bound: float, bins: Sequence[tuple[float, Any]]
) -> str:
    """Bin ``value`` using (inclusive upper bound, label) pairs; out-of-range values become null."""
    branches = " ".join(
        f"WHEN {value} <= {literal(upper_bound)} THEN {literal(label)}"
        for upper_bound, label in bins
    )
    return f"CASE WHEN {value} <= {literal(lower_bound)} THEN NULL {branches} END"


def clip_upper(value: str, limit: str) -> str:
    """Cap ``value`` at ``limit``. Unlike ``least``, this preserves nulls."""
    return f"IF({value} > {limit}, {limit}, {value})"


def clip(value: str, low: str, high: str) -> str:
    """Clip ``value`` to the range from ``low`` to ``high``, preserving nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def round_half_up(value: str, digits: int) -> str:
    """Round half up in double arithmetic; Spark's ``round`` builds a decimal for every value."""
    scale = literal(10.0**digits)
    return f"(floor(({value}) * {scale} + 0.5D) / {scale})"


def position_of(value: str, candidates: Sequence[str]) -> str:
    """Return an expression for the zero-based index of the first candidate equal to ``value``."""
    branches = " ".join(
        f"WHEN {candidate} THEN {index}" for index, candidate in enumerate(candidates)
    )
    return f"CASE {value} {branches} END"


def linear(
    values: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> str:
    """Return an expression for the weighted sum of ``values`` plus ``intercept``."""
    terms = [
        f"{literal(float(weight))} * {value}"
        for value, weight in zip(values, weights, strict=True)
    ]
    return f"({' + '.join([literal(float(intercept)), *terms])})"


def squared_distance(values: Sequence[str], centre: Iterable[float]) -> str:
    """Return an expression for the squared Euclidean distance from ``values`` to ``centre``."""
    diffs = [
        f"({value} - {literal(float(coordinate))})"
        for value, coordinate in zip(values, centre, strict=True)
    ]
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs) or '0D'})"


def array_of(values: Iterable[Any]) -> str:
    """Format ``values`` as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def stable_mean(value: str) -> str:
    """Return a mean aggregate that is exact for constant columns, where a z-score would amplify rounding error."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"
