"""Reduce each group to one row. All of these use map-side partial aggregation, so a hot key costs one row per task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import grouping_id, xxhash64

from bidyard.functions.formulas import array_of, with_expressions, aliased_columns
from bidyard.operators.joins import Lookup
from bidyard.operators.quantiles import Quantile, compute_quantiles
from bidyard.operators.ranking import with_rank
from bidyard.runtime import checkpoint, run_concurrently

Keys = tuple[str, ...]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, **aggregates: str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key, plus any ``aggregates`` of its group."""
    return _select_row_per_key(rows, keys, "min_by", order_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, **aggregates: str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key, plus any ``aggregates`` of its group."""
    return _select_row_per_key(rows, keys, "max_by", order_by, aggregates)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order_by: str,
    aggregates: Mapping[str, str],
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    # Aggregating whole rows sorts by key. IDs share a common prefix, so a leading hash speeds up the sort.
    grouped = rows.groupBy(xxhash64(*keys), *keys)
    selected_df = grouped.agg(
        *aliased_columns(
            _row=f"{agg_func}(struct({value_columns}), {order_by})", **aggregates
        )
    )
    return selected_df.select(*keys, "_row.*", *aggregates)


def collect_aggregates(rows: DataFrame, /, **aggregates: str) -> dict[str, Any]:
    """Evaluate aggregates over all rows and return the single result row as a dict."""
    return (
        rows.agg(*aliased_columns(**aggregates)).collect()[0].asDict()
        if aggregates
        else {}
    )


def compute_group_modes(
    rows: DataFrame, keys: Sequence[str], column: str, name: str, weight: str = "1"
) -> Lookup:
    """Return the mode of ``column`` per group, weighted by ``weight``. Nulls are ignored; ties go to the smallest value."""
    valid_df = rows.filter(f"{column} IS NOT NULL AND {weight} > 0")
    counts_df = valid_df.groupBy(*keys, column).agg(
        *aliased_columns(_count=f"sum({weight})")
    )
    modes_df = counts_df.groupBy(*keys).agg(
        *aliased_columns(**{name: f"min_by({column}, struct(-_count, {column}))"})
    )
    return Lookup.store(modes_df, keys)


def dense_codes(rows: DataFrame, column: str, name: str) -> Lookup:
    """Label-encode the distinct non-null values of ``column`` from 0, in code point order."""
    ranked_df = with_rank(rows.select(column).dropna().distinct(), "_rank", [column])
    return Lookup.store(
        ranked_df.select(column, *aliased_columns(**{name: "int(_rank - 1)"})), [column]
    )


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **measures: str | Quantile
) -> DataFrame:
    """Aggregate like ``groupBy(keys).agg(...)``, where a measure may also be an exact ``Quantile``."""
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    aggregates = {
        name: measure for name, measure in measures.items() if name not in quantiles
    }
    if not aggregates:
        return compute_quantiles(rows, keys, quantiles)
    summary_df = rows.groupBy(*keys).agg(*aliased_columns(**aggregates))
    if quantiles:
        summary_df = summary_df.join(
            compute_quantiles(rows, keys, quantiles), list(keys), "left"
        )
    return summary_df.select(*keys, *measures)


def summarize_grouping_sets(
    rows: DataFrame, grouping_sets: Mapping[Keys, Mapping[str, str | Quantile]]
) -> dict[Keys, DataFrame]:
    """Return the ``summarize`` result for each grouping set, using one scan for all aggregates and two for all quantiles.

    A set without measures returns its distinct keys. If several sets have quantiles, their keys must be strings.
    """
    aggregates, quantiles = {}, {}
    for keys, measures in grouping_sets.items():
        if set_quantiles := {
            name: measure
            for name, measure in measures.items()
            if isinstance(measure, Quantile)
        }:
            quantiles[keys] = set_quantiles
        if len(set_quantiles) < len(measures) or not measures:
            aggregates[keys] = {
                name: measure
                for name, measure in measures.items()
                if name not in set_quantiles
            }
    aggregate_dfs, quantile_dfs = run_concurrently(
        rows.sparkSession,
        lambda: _aggregate_grouping_sets(rows, aggregates),
        lambda: _compute_grouping_set_quantiles(rows, quantiles),
    )
    joined_dfs = {
        keys: aggregate_dfs[keys].join(quantile_dfs[keys], list(keys), "left")
        for keys in aggregate_dfs.keys() & quantile_dfs.keys()
    }
    result_dfs = aggregate_dfs | quantile_dfs | joined_dfs
    return {
        keys: result_dfs[keys].select(*keys, *measures)
        for keys, measures in grouping_sets.items()
    }


def _aggregate_grouping_sets(
    rows: DataFrame, grouping_sets: Mapping[Keys, Mapping[str, str]]
) -> dict[Keys, DataFrame]:
    """Aggregate each grouping set. A measure name must map to the same expression in every set that uses it."""
    aggregates = aliased_columns(
        _rows="count(*)",
        **{
            name: expr
            for measures in grouping_sets.values()
            for name, expr in measures.items()
        },
    )
    if len(grouping_sets) < 2:
        return {keys: rows.groupBy(*keys).agg(*aggregates) for keys in grouping_sets}
    key_columns = list(dict.fromkeys(key for keys in grouping_sets for key in keys))
    aggregated_df = checkpoint(
        rows.groupingSets(list(grouping_sets), *key_columns).agg(
            grouping_id().alias("_set"), *aggregates
        )
    )

    def select_grouping_set(keys: Keys) -> DataFrame:
        grouping_id_bits = "".join(
            "0" if column in keys else "1" for column in key_columns
        )
        set_df = aggregated_df.filter(f"_set = {int(grouping_id_bits, 2)}")
        # Unlike a global aggregate, the empty grouping set returns no row for empty input.
        return set_df if keys or not set_df.isEmpty() else rows.agg(*aggregates)

    return {keys: select_grouping_set(keys) for keys in grouping_sets}


def _compute_grouping_set_quantiles(
    rows: DataFrame, grouping_sets: Mapping[Keys, Mapping[str, Quantile]]
) -> dict[Keys, DataFrame]:
    """Compute quantiles by replicating each row per grouping set and masking the keys and values that set does not use."""
    if len(grouping_sets) < 2:
        return {
            keys: compute_quantiles(rows, keys, quantiles)
            for keys, quantiles in grouping_sets.items()
        }

    def mask_unused(used_by_set: list[bool], value: str, placeholder: str) -> str:
        return (
            value
            if all(used_by_set)
            else f"IF({array_of(used_by_set)}[_set], {value}, {placeholder})"
        )

    quantiles = {
        name: quantile
        for set_quantiles in grouping_sets.values()
        for name, quantile in set_quantiles.items()
    }
    for name, (value, fraction) in quantiles.items():
        used_by_set = [
            any(quantile.value == value for quantile in set_quantiles.values())
            for set_quantiles in grouping_sets.values()
        ]
        quantiles[name] = Quantile(mask_unused(used_by_set, value, "NULL"), fraction)
    key_columns = dict.fromkeys(key for keys in grouping_sets for key in keys)
    masked_keys = {
        f"_key_{key}": mask_unused([key in keys for keys in grouping_sets], key, "''")
        for key in key_columns
    }
    exploded_df = with_expressions(
        with_expressions(rows, _set=f"explode({array_of(range(len(grouping_sets)))})"),
        **masked_keys,
    )
    quantiles_df = checkpoint(
        compute_quantiles(exploded_df, ["_set", *masked_keys], quantiles).toDF(
            "_set", *key_columns, *quantiles
        )
    )
    return {
        keys: quantiles_df.filter(f"_set = {set_index}")
        for set_index, keys in enumerate(grouping_sets)
    }
