"""Histograms, kernel density estimates and correlations, each aggregated map-side before any shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bidyard.functions.formulas import (
    clip_upper,
    clip,
    with_expressions,
    literal,
    aliased_columns,
)
from bidyard.operators.grouping import summarize, collect_aggregates
from bidyard.operators.joins import Lookup, join_lookups
from bidyard.operators.quantiles import Quantile, collect_global_quantiles
from bidyard.runtime import run_concurrently, create_local_dataframe

# Values are grouped into bins of 1/32 bandwidth, and the kernel is truncated at 8 bandwidths.
# Together these keep the error against the unbinned estimate within 0.02% of the peak density.
_BINS_PER_BANDWIDTH = 32
_KERNEL_RADIUS = 8

_PAIR_COLUMNS = ["variable_x", "variable_y"]


class HistogramSpec(NamedTuple):
    """``bins`` equal-width bins for the SQL expression ``value``, optionally capped first at its ``cap_at`` quantile."""

    value: str
    bins: int
    cap_at: float | None = None


class _BinSpec(NamedTuple):
    """Equal-width bins from ``low`` to ``high`` for the SQL expression ``value``; the last includes its upper edge."""

    value: str
    low: float
    high: float
    bins: int

    def edge(self, index: int) -> float:
        return self.low + index * (self.high - self.low) / self.bins

    def bin_number(self) -> str:
        index_expr = f"int(floor({self.bins} * ({self.value} - {literal(self.low)}) / {literal(self.high - self.low)}))"
        return clip_upper(index_expr, str(self.bins - 1))


def compute_histograms(
    df: DataFrame, specs: Mapping[str, HistogramSpec], count_col: str
) -> DataFrame:
    """Compute bin counts for several measures in one pass: one row per ``measure`` and ``bin``, including empty bins."""
    bin_specs = _compute_bin_specs(df, specs)
    edge_rows = [
        (name, i, bin_spec.edge(i), bin_spec.edge(i + 1))
        for name, bin_spec in bin_specs.items()
        for i in range(bin_spec.bins)
    ]
    edges_df = create_local_dataframe(
        df.sparkSession,
        edge_rows,
        "measure string, bin int, bin_start double, bin_end double",
    )
    if not bin_specs:
        return with_expressions(edges_df, **{count_col: "0L"})
    stack_args = ", ".join(
        f"{literal(name)}, {bin_spec.bin_number()}"
        for name, bin_spec in bin_specs.items()
    )
    counts_df = (
        df.selectExpr(f"stack({len(bin_specs)}, {stack_args}) AS (measure, bin)")
        .groupBy("measure", "bin")
        .count()
    )
    joined_df = edges_df.join(counts_df, ["measure", "bin"], "left")
    return joined_df.select(
        *edges_df.columns, *aliased_columns(**{count_col: "coalesce(count, 0)"})
    )


def _compute_bin_specs(
    df: DataFrame, specs: Mapping[str, HistogramSpec]
) -> dict[str, _BinSpec]:
    """Return the bin spec for each measure that has non-null values."""
    cap_quantiles = {
        name: Quantile(spec.value, spec.cap_at)
        for name, spec in specs.items()
        if spec.cap_at
    }
    bounds_exprs = {
        name: f"array(double(min({spec.value})), double(max({spec.value})))"
        for name, spec in specs.items()
    }
    caps, bounds = run_concurrently(
        df.sparkSession,
        lambda: collect_global_quantiles(df, cap_quantiles),
        lambda: collect_aggregates(df, **bounds_exprs),
    )
    bin_specs = {}
    for name, spec in specs.items():
        low, high = bounds[name]
        if low is not None:
            high = caps.get(name, high)
            margin = 0.5 if low == high else 0.0
            bin_specs[name] = _BinSpec(
                clip_upper(f"double({spec.value})", literal(high)),
                low - margin,
                high + margin,
                spec.bins,
            )
    return bin_specs


def estimate_kernel_density(
    df: DataFrame,
    group_col: str,
    value_expr: str,
    num_points: int,
    row_id: str = "listing_id",
) -> DataFrame:
    """Compute a Gaussian KDE of ``value_expr`` per group with Scott's bandwidth, at ``num_points`` evenly spaced points.

    The grid extends half the group's range beyond each end; constant groups are omitted.
    Values are grouped into narrow bins, and each bin contributes to nearby grid points, so the cost
    after the scan depends on the grid size rather than the row count.
    """
    values_df = df.select(
        row_id, group_col, *aliased_columns(_value=f"double({value_expr})")
    ).dropna()
    kde_params = values_df.groupBy(group_col).agg(
        *aliased_columns(
            _count="count(*)",
            _origin="min(_value) - (max(_value) - min(_value)) / 2",
            _step=f"2 * (max(_value) - min(_value)) / {num_points - 1}",
            _bandwidth="stddev_samp(_value) * pow(count(*), -0.2D)",
        )
    )
    kde_params = Lookup.store(kde_params.filter("_step > 0"), [group_col])
    param_cols = kde_params.table.columns

    binned_df = with_expressions(
        join_lookups(values_df, kde_params, row_id=row_id).filter("_step IS NOT NULL"),
        _slot=f"floor({_BINS_PER_BANDWIDTH} * (_value - _origin) / _bandwidth)",
    )
    bin_stats_df = binned_df.groupBy(*param_cols, "_slot").agg(
        *aliased_columns(_rows="count(*)", _offset="avg(_value - _origin)")
    )
    radius = f"{_KERNEL_RADIUS} * _bandwidth"
    first_point = f"greatest(int(floor((_offset - {radius}) / _step)), 0)"
    last_point = f"least(int(ceil((_offset + {radius}) / _step)), {num_points - 1})"
    nearby_points_df = with_expressions(
        bin_stats_df, point=f"explode(sequence({first_point}, {last_point}))"
    )
    contributions_df = nearby_points_df.select(
        *param_cols,
        "point",
        *aliased_columns(
            _mass="_rows * exp(-pow((point * _step - _offset) / _bandwidth, 2) / 2)"
        ),
    )
    full_grid_df = kde_params.table.select(
        *param_cols,
        *aliased_columns(point=f"explode(sequence(0, {num_points - 1}))", _mass="0D"),
    )
    sums_df = (
        contributions_df.unionByName(full_grid_df)
        .groupBy(*param_cols, "point")
        .agg(*aliased_columns(_mass="sum(_mass)"))
    )
    density_expr = f"_mass / (_count * _bandwidth * {literal(math.sqrt(2 * math.pi))})"
    return sums_df.select(
        group_col,
        "point",
        *aliased_columns(position="_origin + point * _step", density=density_expr),
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are non-null.

    The result is null if either column is constant, where Spark's ``corr`` would raise in ANSI mode.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    # Mean-centre the values to avoid losing precision in the sums of products.
    means = collect_aggregates(df, **{name: f"avg(double({name}))" for name in columns})
    centred_df = df.select(
        *aliased_columns(
            **{
                name: f"double({name}) - {literal(means[name] or 0.0)}"
                for name in columns
            }
        )
    )
    sums_df = summarize(
        _compute_pairwise_sums(centred_df, pairs),
        _PAIR_COLUMNS,
        **{name: f"sum({name})" for name in ("n", "xy", "x", "xx", "y", "yy")},
        varies="min(x_low) < max(x_high) AND min(y_low) < max(y_high)",
    )
    pearson_expr = (
        "try_divide(xy - x * y / n, sqrt(xx - x * x / n) * sqrt(yy - y * y / n))"
    )
    metric_cols = aliased_columns(
        pair_count="coalesce(n, 0)",
        correlation=f"IF(varies, {clip(pearson_expr, '-1D', '1D')}, NULL)",
    )
    pairs_df = create_local_dataframe(
        df.sparkSession, pairs, "variable_x string, variable_y string"
    )
    return pairs_df.join(sums_df, _PAIR_COLUMNS, "left").select(
        *_PAIR_COLUMNS, *metric_cols
    )


def _compute_pairwise_sums(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return partial sums for each column pair, with one row per null pattern in which both columns are non-null.

    Rows with the same null pattern contribute to the same pairs, so each column's sums are reused across its pairs.
    """

    def build_column_aggs(name: str, alias: str) -> str:
        moment_exprs = f"sum({name}) AS {alias}, sum({name} * {name}) AS {alias}{alias}"
        return (
            f"{moment_exprs}, min({name}) AS {alias}_low, max({name}) AS {alias}_high"
        )

    def build_pair_struct(x: str, y: str) -> str:
        name_fields = f"{literal(x)} AS variable_x, {literal(y)} AS variable_y"
        return f"struct({name_fields}, count(*) AS n, sum({x} * {y}) AS xy, {build_column_aggs(x, 'x')}, {build_column_aggs(y, 'y')})"

    null_bitmask = " + ".join(
        f"IF({name} IS NULL, {2**bit}, 0)" for bit, name in enumerate(df.columns)
    )
    pair_structs = f"array({', '.join(build_pair_struct(x, y) for x, y in pairs)})"
    pattern_sums_df = df.groupBy(expr(null_bitmask)).agg(
        *aliased_columns(sums=pair_structs)
    )
    return pattern_sums_df.selectExpr("inline(sums)").filter("xy IS NOT NULL")
