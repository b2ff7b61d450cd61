"""Running totals and ranks within groups of any size.

An ordered window sorts each group in a single task. These operators use one directly only when the
row count is small. Larger tables are range-partitioned, and each partition is offset by the total of
the preceding partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, struct

from bidyard.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    rows_per_task,
    shuffle_split_count,
)


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_expr: str,
    order_by: Sequence[str | Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``value_expr`` within each group, including the current row.

    ``order_by`` must be unique within each group.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(df, rows="count(*)")
    num_tasks = math.ceil(metrics["rows"] / rows_per_task(df.sparkSession))
    if num_tasks > 1:
        return with_partitioned_running_total(
            checkpointed_df,
            output_col,
            value_expr,
            order_by,
            keys,
            min(4 * num_tasks, shuffle_split_count(df.sparkSession)),
        )
    return checkpointed_df.withColumn(
        output_col, running_sum(value_expr, keys, order_by)
    )


def with_partitioned_running_total(
    df: DataFrame,
    output_col: str,
    value_expr: str,
    order_by: Sequence[str | Column],
    keys: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Add a running total computed over ``num_partitions`` range partitions. ``df`` should be cheap to read twice."""
    repartitioned_df = df.repartitionByRange(num_partitions, *keys, *order_by)
    # Range boundaries come from sampling; checkpoint so that both downstream reads see the same ones.
    checkpointed_df = checkpoint(
        repartitioned_df.withColumn(
            "_piece", struct(*keys, spark_partition_id().alias("_slice"))
        )
    )
    return _accumulate_across_partitions(
        checkpointed_df, output_col, value_expr, order_by, keys
    ).select(*df.columns, output_col)


def with_rank(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the 1-based row number within each group."""
    return with_running_total(df, output_col, "1L", order_by, keys)


def running_sum(
    value_expr: str, keys: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Return the running sum as a plain window expression, for groups that are known to be small."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return expr(f"sum({value_expr})").over(window)


def _accumulate_across_partitions(
    partitioned_df: DataFrame,
    output_col: str,
    value_expr: str,
    order_by: Sequence[str | Column],
    keys: Sequence[str],
) -> DataFrame:
    """Offset the running sum of each ``_piece`` (one group's rows in one partition), combining only subtotals across partitions."""
    subtotals_df = partitioned_df.groupBy("_piece").agg(
        F.sum(expr(value_expr)).alias("_total")
    )
    cumulative_total = running_sum(
        "_total", [f"_piece.{key}" for key in keys], ["_piece._slice"]
    )
    offsets_df = subtotals_df.select(
        "_piece", (cumulative_total - col("_total")).alias("_offset")
    )
    local_running_sum = running_sum(value_expr, ["_piece"], order_by)
    return partitioned_df.join(offsets_df, "_piece").withColumn(
        output_col, col("_offset") + local_running_sum
    )
