"""Tests for published job outputs and job behaviour on missing inputs or interrupted runs."""

import logging
import re
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from bidyard import cli
from bidyard.functions.formulas import with_expressions
from bidyard.functions.listing import with_age
from bidyard.jobs import (
    intake,
    layout,
    merging,
)
from bidyard.operators import joins
from bidyard.plans.features import with_features
from bidyard.plans.feed import normalize_labels
from bidyard.runtime import create_local_dataframe
from bidyard.sources.schemas import LISTING_SCHEMA, to_ddl
from bidyard.sources.tables import publish, read_input, read_table
from tests import markets
from tests.support import (
    QUERIES,
    assert_matches_sql,
    assert_same_rows,
    to_pandas_by_listing,
)

REQUEST_SCHEMA = "request_id bigint, endpoint string, listing_id string"


@pytest.fixture
def sellers(spark, odd_dir):
    return read_input(spark, odd_dir, "sellers")


def snapshot_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def write_csv(path, columns, rows):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(
            [
                ",".join(columns),
                *(markets.format_csv_line(row, columns) for row in rows),
            ]
        ),
        "utf-8",
    )


def stop(*_):
    raise RuntimeError("stopped for the test")


def test_failed_write_keeps_previous_table_version(spark, tmp_path):
    path = str(tmp_path / "table")
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "IF(id = 7, raise_error('stopped'), id) AS id"
    )
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        publish(failing_df, path)
    assert read_table(spark, path).count() == 3
    publish(read_table(spark, path).where("id > 0"), path)
    assert read_table(spark, path).count() == 2


def test_rescoring_keeps_one_timestamped_prediction_per_listing(
    spark, odd_dir, tmp_path
):
    QUERIES["rule_based_price_scores"](spark, odd_dir, str(tmp_path))
    QUERIES["score_listings_saved_model"](spark, odd_dir, str(tmp_path))
    predictions = read_table(spark, f"{tmp_path}/{layout.PREDICTIONS}")
    assert predictions.select("predicted_at").distinct().count() == 1
    assert_matches_sql(
        predictions.drop("predicted_at"), "score_listings_saved_model", odd_dir
    )


@pytest.mark.parametrize(
    ("name", "quarantine"),
    [("upsert_listings", "feed"), ("upsert_seller_files", "seller_files")],
)
def test_upsert_is_idempotent_and_does_not_modify_inputs(
    spark, odd_dir, tmp_path, name, quarantine
):
    input_mtimes = snapshot_mtimes(odd_dir)
    first, second = (QUERIES[name](spark, odd_dir, str(tmp_path)) for _ in range(2))
    assert_same_rows(second.drop("change").toArrow(), first.drop("change").toArrow())
    assert (
        second.where("change = 'inserted'").isEmpty()
        and snapshot_mtimes(odd_dir) == input_mtimes
    )
    reasons = {
        row.reason
        for row in read_table(
            spark, f"{tmp_path}/{layout.QUARANTINE}/{quarantine}"
        ).collect()
    }
    assert "missing seller_id" in reasons and None not in reasons


def test_failed_merge_leaves_previous_table_intact(spark, odd_dir, tmp_path):
    feed = read_input(spark, odd_dir, "raw_listings")
    listings = read_input(spark, odd_dir, "listings")
    merging.merge_feed(feed, listings, str(tmp_path))
    failing_feed = with_expressions(
        feed, make="IF(line_no > 500, raise_error('stopped'), 'New')"
    )
    with pytest.raises(Exception, match="stopped"):
        merging.merge_feed(failing_feed, listings, str(tmp_path))
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/{layout.MERGED_LISTINGS}"),
        "upsert_listings",
        odd_dir,
    )


def test_upload_parses_records_and_quarantines_malformed_lines(spark, tmp_path):
    # Synthetic upload: the second record has an unclosed quote.
    records = [
        'L1,S1,Cranes,"Arvo, Inc",2010,Good,,900.5,North,2022-03-04,7.9,,,1,,',
        'L2,S1,"Cranes' + "," * 13,
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "monday.csv").write_text(
        "\r\n".join([",".join(LISTING_SCHEMA), *records, "", records[0]])
    )
    assert (
        cli.main(
            ["upload", "--files", str(tmp_path / "in"), "--out", str(tmp_path)], spark
        )
        == 0
    )
    parsed = (
        read_table(spark, f"{tmp_path}/{layout.UPLOADED_LISTINGS}")
        .orderBy("line_no")
        .collect()
    )
    assert [(row.line_no, row.make, row.views, row.bids) for row in parsed] == [
        (line_no, "Arvo, Inc", 7, 0) for line_no in (2, 5)
    ]
    (malformed,) = read_table(
        spark, f"{tmp_path}/{layout.QUARANTINE}/listing_files"
    ).collect()
    assert (malformed.file_name, malformed.line_in_file, malformed.line) == (
        "monday.csv",
        3,
        records[1] + "\r",
    )


def test_reupload_replaces_only_rows_from_same_file(spark, tmp_path):
    def upload(file_name, *ids):
        # Synthetic upload: the last line is malformed.
        lines = [
            *(f"{listing_id},S1,Cranes" + "," * 13 for listing_id in ids),
            "a remark",
        ]
        rows = [(line_no, file_name, line) for line_no, line in enumerate(lines)]
        ingested_df = merging.ingest_listing_files(
            create_local_dataframe(spark, rows, to_ddl(markets.UPLOAD_SCHEMA)),
            str(tmp_path),
        )
        return sorted(
            (row.file_name, row.listing_id or row.status)
            for row in ingested_df.collect()
        )

    upload("monday", "L1", "L2")
    upload("tuesday", "L3")
    expected = [
        ("monday", "L4"),
        ("monday", "malformed"),
        ("tuesday", "L3"),
        ("tuesday", "malformed"),
    ]
    assert upload("monday", "L4") == expected


def test_seller_shuffle_join_runs_once_and_only_for_new_listings(
    spark, odd_dir, sellers, monkeypatch
):
    listings = read_input(spark, odd_dir, "listings")
    feature_names = list(intake.MODEL_FEATURES)
    expected = to_pandas_by_listing(
        with_features(with_age(listings), feature_names, sellers)
    )[feature_names].astype(float)
    join_calls, salted_join = [], joins._salted_join
    monkeypatch.setattr(
        joins.Lookup, "is_small", property(lambda lookup: lookup.keys != ("seller_id",))
    )
    monkeypatch.setattr(
        joins,
        "_salted_join",
        lambda *args: join_calls.append(args) or salted_join(*args),
    )
    market = intake.MarketSnapshot.learn(listings, sellers)
    assert (
        market.fills == pytest.approx(expected.median().fillna(0).to_dict(), rel=1e-12)
        and not join_calls
    )
    actual = to_pandas_by_listing(market.describe(listings, sellers))
    seller_features = [
        "seller_listing_count",
        "seller_sold_rate",
        "seller_listing_velocity",
    ]
    assert (
        actual[seller_features].astype(float).equals(expected[seller_features])
        and len(join_calls) == 1
    )
