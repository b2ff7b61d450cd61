"""End-to-end CLI tests covering a full pipeline run and the commands that read its outputs."""

import json

import pytest

from bidyard import cli
from bidyard.jobs import exploration, layout
from bidyard.sources.tables import resolve_data_path, read_table
from bidyard.streaming.alerts import PriceAlerts
from tests.support import QUERIES, assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def out_dir(spark, sample_dir, tmp_path_factory):
    run_dir = str(tmp_path_factory.mktemp("run"))
    assert cli.main(["run", "--data", sample_dir, "--out", run_dir], spark) == 0
    return run_dir


@pytest.fixture
def printed(spark, out_dir, capsys):
    """Return a function that runs a CLI command against the completed run and parses its JSON output."""

    def run_command(*args):
        cli.main([*args, "--out", out_dir], spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_error_message_names_failed_stage(spark, odd_dir, tmp_path, capsys):
    assert (
        cli.main(
            ["run", "--data", odd_dir, "--out", str(tmp_path), "--stage", "features"],
            spark,
        )
        == 1
    )
    assert (
        "Stage 'features' failed: Cannot find the clean listings"
        in capsys.readouterr().err
    )


def test_reports_reflect_stored_listings_and_models(printed):
    records_loaded = printed("report", "health")[0]["records_loaded"]
    assert {
        printed("report", name)[0]["total_listings"]
        for name in ("segments", "marketplace")
    } == {records_loaded}
    assert [record["rank"] for record in printed("report", "features")] == list(
        range(1, 16)
    )
    assert [record["k"] for record in printed("report", "segment-counts")] == list(
        range(2, 9)
    )
    assert sum(record["is_best"] for record in printed("report", "models")) == 1
    assert len(printed("check")) == 7


def test_lookups_serve_rule_based_scores_until_model_is_promoted(
    spark, out_dir, printed
):
    prediction = read_table(spark, f"{out_dir}/{layout.MODEL_PREDICTIONS}").first()
    known, unknown = printed(
        "lookup", "price-score", prediction.listing_id, "no such listing"
    )
    assert (known["status"], unknown["status"]) == (200, 404) and known[
        "price_score"
    ] in (78.9, 10.5)
    assert printed("lookup", "segment", prediction.listing_id)[0][
        "segment_id"
    ] in range(5)
    printed("promote")
    (known,) = printed("lookup", "price-score", prediction.listing_id)
    assert known["prob_fair_priced"] == round(prediction.prob_fair_priced, 4)


@pytest.mark.parametrize(
    ("topic", "sections", "complete", "count"),
    [
        ("labels", exploration.LABEL_SECTIONS, "class_balance", "target_count"),
        ("segments", exploration.SEGMENT_SECTIONS, "segment_map", "listing_count"),
    ],
)
def test_chart_tables_cover_all_listings(
    spark, out_dir, topic, sections, complete, count
):
    assert cli.main(["explore", topic, "--out", out_dir], spark) == 0
    tables = {
        name: read_table(spark, f"{out_dir}/{layout.EXPLORATION}/{name}").toPandas()
        for name in sections
    }
    assert not any(table.empty for table in tables.values())
    assert (
        tables[complete][count].sum()
        == read_table(spark, f"{out_dir}/{layout.CLEAN_LISTINGS}").count()
    )


def test_csv_export_round_trips_through_duckdb(spark, out_dir):
    assert cli.main(["export", layout.CLEAN_LISTINGS, "--out", out_dir], spark) == 0
    df = read_table(spark, f"{out_dir}/{layout.CLEAN_LISTINGS}")
    export_dir = resolve_data_path(
        spark, f"{out_dir}/{layout.EXPORTS}/csv/{layout.CLEAN_LISTINGS}", "the export"
    )
    options = f"header = true, columns = {dict(df.dtypes)}, escape = '\"', allow_quoted_nulls = false"
    assert_same_rows(
        run_sql(f"FROM read_csv('{export_dir}/*.csv', {options})", out_dir),
        df.toArrow(),
    )


def test_stream_processes_backlog_and_rerun_is_idempotent(
    spark, odd_dir, tmp_path, capsys
):
    command = [
        "stream",
        "price_alerts",
        "--feed",
        f"{odd_dir}/raw_listings.parquet",
        "--out",
        str(tmp_path),
    ]
    assert cli.main(command, spark) == 1 and "--listings" in capsys.readouterr().err
    for _ in range(2):
        assert (
            cli.main([*command, "--listings", f"{odd_dir}/listings.parquet"], spark)
            == 0
        )
    listings = read_table(spark, f"{odd_dir}/listings.parquet")
    alerts = PriceAlerts(
        spark, f"{tmp_path}/{layout.STREAMS}/price_alerts", listings
    ).result()
    assert_matches_sql(alerts, "stream_price_alerts", odd_dir)


def test_query_can_be_listed_run_and_saved(spark, odd_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0 and len(capsys.readouterr().out.splitlines()) == len(
        QUERIES
    )
    assert (
        cli.main(
            ["query", "top_sellers", "--data", odd_dir, "--out", str(tmp_path)], spark
        )
        == 0
    )
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/{layout.QUERY_RESULTS}/top_sellers"),
        "top_sellers",
        odd_dir,
    )
