"""Join lookup tables, using a broadcast join when their measured size is small and a salted join otherwise."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from bidyard.functions.formulas import with_expressions, aliased_columns
from bidyard.runtime import (
    broadcast_limit,
    checkpoint_with_metrics,
    shuffle_partitions,
    shuffle_split_count,
)

# Rows sampled per split for hot key detection, enough to estimate hot key sizes to within 10%.
_PROBES_PER_PIECE = 100
# Target size of each task's hash table when a lookup is too large to broadcast.
_BYTES_PER_SHARE = 16 * 2**20


@dataclass(frozen=True)
class Lookup:
    """A checkpointed table with one row (or a small fixed number of rows) per key, and its measured size."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def store(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Checkpoint ``df`` and measure its size in the same pass."""
        table, metrics = checkpoint_with_metrics(df, size=total_bytes_expr(df))
        return cls(table, tuple(keys), metrics["size"])

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= broadcast_limit(self.table.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if small, else a merge hint. Assumes the other side has no hot keys."""
        return broadcast(self.table) if self.is_small else self.table.hint("merge")


def total_bytes_expr(df: DataFrame) -> str:
    """Build an aggregate expression for the in-memory size of ``df``: 8 bytes per field, plus variable-length data."""
    size_exprs = [
        _cell_bytes_expr(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    return f"coalesce(sum({' + '.join(['8L', *size_exprs])}), 0)"


def _cell_bytes_expr(cell: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            size_expr = f"octet_length({cell})"
        case StructType():
            size_expr = " + ".join(
                [
                    "8L",
                    *(
                        _cell_bytes_expr(f"{cell}.`{field.name}`", field.dataType)
                        for field in kind
                    ),
                ]
            )
        case ArrayType():
            size_expr = f"aggregate({cell}, 16L, (held, entry) -> held + {_cell_bytes_expr('entry', kind.elementType)})"
        case MapType():
            keys_type = ArrayType(kind.keyType)
            values_type = ArrayType(kind.valueType)
            size_expr = f"{_cell_bytes_expr(f'map_keys({cell})', keys_type)} + {_cell_bytes_expr(f'map_values({cell})', values_type)}"
        case _:
            return "8L"
    return f"8L + coalesce({size_expr}, 0L)"


def join_lookups(
    rows: DataFrame,
    *lookups: Lookup,
    row_id: str = "listing_id",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join each lookup to ``rows``.

    Small lookups are broadcast to avoid shuffling ``rows``. Larger ones use a shuffle join in which
    hot keys are salted by ``row_id``. If ``rows`` is streaming or expensive to compute, pass a DataFrame
    with a similar key distribution as ``keyed_like`` to use for hot key detection.
    """
    joined_df = rows
    key_source_df = rows if keyed_like is None else keyed_like
    for lookup in lookups:
        if lookup.is_small:
            joined_df = joined_df.join(
                broadcast(lookup.table), list(lookup.keys), "left"
            )
        else:
            # Count keys on the unjoined input where possible, to avoid recomputing earlier joins.
            source_df = (
                key_source_df
                if set(lookup.keys) <= set(key_source_df.columns)
                else joined_df
            )
            joined_df = _salted_join(
                joined_df, lookup, _find_hot_keys(source_df, lookup.keys), row_id
            )
    return joined_df


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to skewed rows, without a hot key detection pass.

    Spark splits skewed partitions only if both sides are shuffled for the join, and an aggregate on the join
    keys would reuse its existing partitioning. The rebalance hint forces that shuffle.
    """
    return aggregated_df.hint("rebalance")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes of keys with more rows than fit in one split, and the number of salts each needs.

    Fewer than ``num_splits`` keys can each exceed ``1 / num_splits`` of the sample, so the result size is always
    bounded by the number of shuffle partitions. It affects only partitioning, never the join result.
    """
    num_splits = shuffle_split_count(rows.sparkSession)
    sample_df = rows.sample(
        min(1.0, _PROBES_PER_PIECE * num_splits / max(rows.count(), 1)), seed=0
    )
    counts_df = sample_df.groupBy(xxhash64(*keys).alias("_key_hash")).agg(
        *aliased_columns(size="count(*)")
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        counts_df, probes="coalesce(sum(size), 0)"
    )
    split_size = metrics["probes"] // num_splits + 1
    return checkpointed_df.filter(f"size > {split_size}").select(
        "_key_hash", *aliased_columns(_salts=f"ceil(size / {split_size})")
    )


def _salted_join(
    rows: DataFrame, lookup: Lookup, hot_keys: DataFrame, row_id: str
) -> DataFrame:
    """Left-join ``lookup``, salting hot keys with a hash of ``row_id`` so that task retries are deterministic."""

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", xxhash64(*lookup.keys))
        tagged_df = hashed_df.join(broadcast(hot_keys), "_key_hash", "left")
        return with_expressions(tagged_df, _salt=salt_expr).drop("_salts")

    left_df = with_salt(rows, f"pmod(xxhash64({row_id}), coalesce(_salts, 1L))")
    right_df = with_salt(
        lookup.table, "explode(sequence(0L, coalesce(_salts, 1L) - 1))"
    )
    # Put the hash first: IDs share a common prefix, which defeats Spark's fast sort prefix comparison.
    join_keys = ["_key_hash", "_salt", *lookup.keys]
    return _shuffle_join(left_df, right_df, join_keys, lookup.size_bytes).drop(
        "_key_hash", "_salt"
    )


def _shuffle_join(
    rows: DataFrame, table: DataFrame, keys: list[str], table_bytes: int
) -> DataFrame:
    """Use a shuffled hash join to avoid sorting ``rows``, with ``table`` partitioned to fit in task memory.

    Falls back to a sort-merge join if the broadcast limit is below the target partition size. Either hint stops
    Spark from broadcasting a table that was measured as large because it underestimates the size.
    """
    spark = rows.sparkSession
    if broadcast_limit(spark) < _BYTES_PER_SHARE:
        return rows.join(table.hint("merge"), keys, "left")
    # The hash table cannot spill, and only an explicit partition count stops Spark from coalescing partitions.
    num_partitions = max(
        math.ceil(table_bytes / _BYTES_PER_SHARE), shuffle_partitions(spark)
    )
    return rows.repartition(num_partitions, *keys).join(
        table.repartition(num_partitions, *keys).hint("shuffle_hash"), keys, "left"
    )
