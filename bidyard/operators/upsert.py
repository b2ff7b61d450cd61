"""Upsert changed rows into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bidyard.functions.formulas import with_expressions
from bidyard.operators.joins import Lookup
from bidyard.runtime import materialize


def upsert(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Merge ``changes_df`` into ``target_df`` on ``key``, replacing matched rows in full and inserting the rest.

    ``key`` must be unique on both sides. The ``change`` column marks each output row as
    'inserted', 'updated' or 'kept'. As long as the changed keys are small enough to broadcast, the
    target rows are not shuffled.
    """
    source_df = materialize(changes_df.select(*target_df.columns))
    source_keys_df = Lookup.store(source_df.select(key), [key]).for_join()
    unchanged_df = with_expressions(
        target_df.join(source_keys_df, key, "left_anti"), change="'kept'"
    )
    updated_keys_df = with_expressions(
        target_df.select(key).join(source_keys_df, key, "left_semi"), change="'updated'"
    )
    return unchanged_df.unionByName(
        with_expressions(
            source_df.join(updated_keys_df, key, "left"),
            change="coalesce(change, 'inserted')",
        )
    )
