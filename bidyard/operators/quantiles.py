"""Exact per-group quantiles with a bounded number of values per task.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module
uses a histogram-based search instead, which takes two scans regardless of data size:

1. The first counts each group's values in narrow buckets (``_cell``). Counts combine map-side, and
   their running sums identify the buckets that contain the target ranks.
2. The second counts and ranks the distinct values in only those buckets. It skips any measure whose
   buckets each contain a single distinct value.

Each bucket has a count (``_size``), a minimum and maximum (``_low``, ``_high``), the rank of its first
value (``_start``) and the size of its group (``_total``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bidyard.functions.formulas import (
    array_of,
    with_expressions,
    literal,
    aliased_columns,
)
from bidyard.operators.joins import Lookup, join_lookups, total_bytes_expr
from bidyard.operators.ranking import running_sum, with_running_total
from bidyard.runtime import checkpoint_with_metrics, rows_per_task

# Buckets are 1.6% wide on a log scale. This needs no prior knowledge of the value range, and all doubles,
# whose logarithms lie between -745 and 710, fit into fewer than 190,000 buckets.
_BUCKET_EXPR = "int(signum(_value) * (least(ln(abs(_value)), 711) + 746) * 64)"
_HAS_MULTIPLE_VALUES = "_low < _high"


class Quantile(NamedTuple):
    """The ``fraction`` quantile of the SQL expression ``value``; defaults to the median."""

    value: str
    fraction: float = 0.5

    @property
    def position(self) -> str:
        """SQL expression for the quantile's zero-based position among ``_total`` sorted values."""
        return f"({literal(float(self.fraction))} * (_total - 1))"


def build_quantile_lookup(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> Lookup:
    """Checkpoint the result of ``compute_quantiles`` as a lookup that can be joined back to the input."""
    return Lookup.store(compute_quantiles(df, keys, quantiles), keys)


def collect_global_quantiles(
    df: DataFrame, quantiles: Mapping[str, Quantile], weight: str = "1"
) -> dict[str, float | None]:
    """Return the requested quantiles over all rows, with ``None`` for measures that have no values."""
    return (
        compute_quantiles(df, [], quantiles, weight).collect()[0].asDict()
        if quantiles
        else {}
    )


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    weight: str = "1",
) -> DataFrame:
    """Return one row per group, with a column for each requested quantile.

    Quantile q of n values lies at position q * (n - 1) and is interpolated linearly. Each row counts
    ``weight`` times. Null and NaN values are ignored, as are rows with a null key.
    ``df`` is scanned twice and must be deterministic.
    """
    measures = list(dict.fromkeys(quantile.value for quantile in quantiles.values()))
    buckets = _find_rank_buckets(
        _unpivot_measures(df, keys, measures, weight), keys, quantiles, len(measures)
    )
    ranked_df = with_expressions(
        buckets.lookup.table, _value="_low", _end="_start + _size"
    )
    if any(buckets.spans):
        unresolved_measures = [
            measure if span else "NULL"
            for measure, span in zip(measures, buckets.spans, strict=True)
        ]
        ranked_df = _rank(
            _filter_to_buckets(
                _unpivot_measures(df, keys, unresolved_measures, weight), buckets
            ),
            buckets,
        )
    quantile_exprs = {
        name: _interpolation_expr(quantile, measures.index(quantile.value))
        for name, quantile in quantiles.items()
    }
    return ranked_df.groupBy(*keys).agg(*aliased_columns(**quantile_exprs))


class _RankBuckets(NamedTuple):
    """The checkpointed buckets that contain a target rank.

    ``most_values`` and ``all_values`` are upper bounds on the distinct values per bucket and across all buckets.
    ``spans`` holds the range covered by each measure's buckets, or ``None`` if each has a single distinct value.
    """

    lookup: Lookup
    most_values: int
    all_values: int
    spans: Sequence[Sequence[float] | None]


def _unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], weight: str
) -> DataFrame:
    """Unpivot to one row per valid ``_value``, tagged with its ``_measure`` index, so that all measures share a scan."""
    unpivot_expr = f"posexplode(array({', '.join(f'double({measure})' for measure in measures)})) AS (_measure, _value)"
    is_valid = " AND ".join(
        [*(f"{name} IS NOT NULL" for name in [*keys, "_value"]), "NOT isnan(_value)"]
    )
    return with_expressions(
        df.selectExpr(*keys, f"bigint({weight}) AS _weight", unpivot_expr).filter(
            is_valid
        ),
        _cell=_BUCKET_EXPR,
    )


def _find_rank_buckets(
    values_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    measure_count: int,
) -> _RankBuckets:
    group_keys = [*keys, "_measure"]
    counts_df = values_df.groupBy(*group_keys, "_cell").agg(
        *aliased_columns(_size="sum(_weight)", _low="min(_value)", _high="max(_value)")
    )
    start_rank = running_sum("_size", group_keys, ["_cell"]) - col("_size")
    buckets_df = counts_df.withColumns(
        {
            "_start": start_rank,
            "_total": F.sum("_size").over(Window.partitionBy(*group_keys)),
        }
    )

    positions = dict.fromkeys(quantile.position for quantile in quantiles.values())
    contains_target_rank = " OR ".join(
        f"(ceil({position}) >= _start AND floor({position}) < _start + _size)"
        for position in positions
    )
    span_exprs = {
        f"span_{measure_index}": _span(measure_index)
        for measure_index in range(measure_count)
    }
    checkpointed_df, metrics = checkpoint_with_metrics(
        buckets_df.filter(contains_target_rank),
        size=total_bytes_expr(buckets_df),
        most_values=f"max(IF({_HAS_MULTIPLE_VALUES}, _size, 1))",
        all_values=f"sum(IF({_HAS_MULTIPLE_VALUES}, _size, 1))",
        **span_exprs,
    )
    lookup = Lookup(checkpointed_df, (*group_keys, "_cell"), metrics["size"])
    return _RankBuckets(
        lookup,
        metrics["most_values"] or 0,
        metrics["all_values"] or 0,
        [metrics[name] for name in span_exprs],
    )


def _span(measure_index: int) -> str:
    """Build an aggregate expression for the range of a measure's buckets; null if none has multiple distinct values."""
    low, high = (
        f"IF(_measure = {measure_index}, {bound}, NULL)" for bound in ("_low", "_high")
    )
    return f"IF(max(_measure = {measure_index} AND {_HAS_MULTIPLE_VALUES}), array(min({low}), max({high})), NULL)"


def _filter_to_buckets(values_df: DataFrame, buckets: _RankBuckets) -> DataFrame:
    """Return the weighted values that fall in ``buckets``, each joined with its bucket's columns."""
    lower_bounds, upper_bounds = (
        array_of(span and span[bound] for span in buckets.spans) for bound in (0, 1)
    )
    candidates_df = values_df.filter(
        f"_value >= {lower_bounds}[_measure] AND _value <= {upper_bounds}[_measure]"
    )
    # Salting cannot spread equal values across tasks, so pre-aggregate them before a shuffle join.
    join_input_df = (
        candidates_df
        if buckets.lookup.is_small
        else _sum_weights_by_value(candidates_df, buckets.lookup.keys)
    )
    matched_df = join_lookups(
        join_input_df, buckets.lookup, row_id="_value", keyed_like=candidates_df
    ).filter("_size IS NOT NULL")
    if all(buckets.spans):
        return matched_df
    resolved_df = buckets.lookup.table.filter(f"{lower_bounds}[_measure] IS NULL")
    return matched_df.unionByName(
        with_expressions(resolved_df, _value="_low", _weight="_size")
    )


def _rank(values_df: DataFrame, buckets: _RankBuckets) -> DataFrame:
    """Return each distinct ``_value`` in the buckets with its exclusive end rank, ``_end``."""
    bucket_keys = buckets.lookup.keys
    max_task_rows = rows_per_task(values_df.sparkSession)
    counts_df = _sum_weights_by_value(values_df, [*bucket_keys, "_start", "_total"])
    if buckets.most_values > max_task_rows:
        cumulative_df = with_running_total(
            counts_df, "_so_far", "_weight", ["_value"], bucket_keys
        )
    else:
        # If all buckets are known to fit in one task, coalescing avoids two shuffles.
        window_input_df = (
            counts_df.coalesce(1) if buckets.all_values <= max_task_rows else counts_df
        )
        cumulative_df = window_input_df.withColumn(
            "_so_far", running_sum("_weight", bucket_keys, ["_value"])
        )
    return with_expressions(cumulative_df, _end="_start + _so_far")


def _sum_weights_by_value(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values_df.groupBy(*keys, "_value").agg(
        *aliased_columns(_weight="sum(_weight)")
    )


def _interpolation_expr(quantile: Quantile, measure_index: int) -> str:
    """Build an aggregate expression that interpolates linearly between the two values around the quantile's position."""
    position = quantile.position
    lower = f"min(IF(_measure = {measure_index} AND _end > floor({position}), _value, NULL))"
    upper = (
        f"min(IF(_measure = {measure_index} AND _end > ceil({position}), _value, NULL))"
    )
    fraction = (
        f"min(IF(_measure = {measure_index}, {position} - floor({position}), NULL))"
    )
    return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
