"""Tests for the physical plan properties that determine query scalability."""

import re
from types import SimpleNamespace

import pytest

from bidyard.operators.quantiles import Quantile, collect_global_quantiles
from bidyard.runtime import CHECKPOINT_DIR, ROWS_PER_TASK, materialize, get_shared_dir
from tests.support import QUERIES, get_physical_plan, rows_scanned


@pytest.mark.parametrize(
    "name",
    ["price_model_matrix", "segment_matrix", "impute_listing_gaps", "stratified_split"],
)
def test_feature_queries_do_not_shuffle_listings(spark, odd_dir, capsys, name):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir), capsys)
    assert not re.search(
        r"\) (Exchange|Window|Sort|\w*EvalPython|CartesianProduct|BroadcastNestedLoopJoin)\b",
        plan,
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [("price_model_matrix", 7), ("assign_saved_segments", 7), ("clean_listings", 10)],
)
def test_statistics_share_table_scans(spark, larger_dir, name, most):
    with rows_scanned(spark) as input_counts:
        QUERIES[name](spark, larger_dir).write.format("noop").mode("overwrite").save()
    assert 3 <= sum(count >= 10_000 for count in input_counts) <= most


def test_price_labels_prunes_unused_columns(spark, odd_dir, capsys):
    plan = get_physical_plan(QUERIES["price_labels"](spark, odd_dir), capsys)
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<listing_id:string,category:string,condition:string,asking_price:double>"
    ]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, odd_dir, capsys):
    assert "partial_min_by" in get_physical_plan(
        QUERIES["dedupe_listings"](spark, odd_dir), capsys
    )


def test_quantiles_scan_input_twice_even_with_dense_buckets(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    dense_df = (
        spark.range(5001).selectExpr("1e9 + id AS v").mapInArrow(count_rows, "v double")
    )
    spark.conf.set(ROWS_PER_TASK, "100")
    try:
        assert collect_global_quantiles(dense_df, {"median": Quantile("v")}) == {
            "median": 1e9 + 2500
        }
    finally:
        spark.conf.unset(ROWS_PER_TASK)
    assert rows_read.value == 2 * 5001


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_dir_defaults_to_warehouse_subdirectory(spark):
    conf = {"spark.sql.warehouse.dir": spark.conf.get("spark.sql.warehouse.dir")}
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    shared_dir = get_shared_dir(
        SimpleNamespace(
            sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
        )
    )
    assert checkpoint_dirs == [shared_dir] and shared_dir.startswith(
        f"{conf['spark.sql.warehouse.dir']}/scratch-"
    )
