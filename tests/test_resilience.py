"""Check that results are unaffected by the task failures and lost cache blocks that follow executor loss."""

import pytest
from bidyard.plans import pricing
from bidyard.runtime import checkpoint_with_metrics
from bidyard.sources.tables import publish_with_metrics, read_input
from tests.support import assert_matches_sql, fail_first_task_attempt


def cached_blocks(spark):
    return list(spark.sparkContext._jsc.getPersistentRDDs().values())


def with_cache_eviction(spark, func):
    """Wrap ``func`` to unpersist all cached RDDs before each call."""

    def wrapper(*args, **kwargs):
        for rdd in cached_blocks(spark):
            rdd.unpersist(True)
        return func(*args, **kwargs)

    return wrapper


def test_task_retry_does_not_duplicate_metrics_or_output(spark, tmp_path):
    df = fail_first_task_attempt(spark.range(0, 50000, 1, 2))
    checkpointed, checkpoint_metrics = checkpoint_with_metrics(df, rows="count(*)")
    published, publish_metrics = publish_with_metrics(
        df, str(tmp_path), rows="count(*)"
    )
    assert (
        checkpointed.count()
        == checkpoint_metrics["rows"]
        == published.count()
        == publish_metrics["rows"]
        == 50000
    )


def test_medians_salted_joins_and_ranks_are_correct_after_task_retries(
    spark, odd_dir, as_if_large
):
    listings = fail_first_task_attempt(read_input(spark, odd_dir, "listings"))
    assert_matches_sql(
        pricing.value_picks(pricing.with_price_labels(listings)), "value_picks", odd_dir
    )
