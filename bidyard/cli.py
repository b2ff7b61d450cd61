"""Listing analytics for a used-equipment marketplace."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bidyard.errors import BidyardError, MissingInputError
from bidyard.jobs import (
    cleaning,
    exploration,
    features,
    layout,
    merging,
    segmentation,
    training,
)
from bidyard.jobs.chain import STAGES, Chain
from bidyard.jobs.store import Store
from bidyard.ml.boosting import BoostingSettings
from bidyard.ml.training import MAX_FIT_ROWS
from bidyard.ml.tree_table import most_used_features, read_nodes
from bidyard.plans.requests import PRICE_SCORE_ENDPOINT, SEGMENT_ENDPOINT
from bidyard.queries import catalog
from bidyard.runtime import create_local_dataframe
from bidyard.session import build_session
from bidyard.sources.csv_files import read_lines
from bidyard.sources.tables import publish, publish_csv, publish_json, read_table
from bidyard.streaming.alerts import PriceAlerts
from bidyard.streaming.feed import FILES_PER_BATCH
from bidyard.streaming.ingest import ListingIngest
from bidyard.streaming.retraining import RetrainTriggers
from bidyard.streaming.seller_activity import SellerActivity
from bidyard.streaming.velocity import CategoryVelocity

# Maps each topic to (stage output reader, exploration function).
EXPLORATIONS = {
    "listings": (cleaning.read_clean_listings, exploration.explore_listings),
    "labels": (features.read_feature_table, exploration.explore_labels),
    "segments": (segmentation.read_segmented_listings, exploration.explore_segments),
}
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "segments": lambda spark, out_dir: Store.in_folder(
        spark, out_dir
    ).segment_summary(),
    "marketplace": lambda spark, out_dir: Store.in_folder(
        spark, out_dir
    ).marketplace_report(),
    "features": lambda spark, out_dir: most_used_features(
        read_nodes(spark, f"{out_dir}/{layout.PRICE_MODEL}")
    ),
    "models": training.read_metrics,
    "segment-counts": segmentation.read_trials,
}
EXPORTS = {"csv": publish_csv, "json": publish_json}
BASIC_STREAM_JOBS = {
    job.name: job for job in (ListingIngest, CategoryVelocity, SellerActivity)
}
BASELINE_STREAM_JOBS = {job.name: job for job in (PriceAlerts, RetrainTriggers)}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status: 1 if a job or validation rule fails."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in catalog().items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bidyard").setLevel(logging.INFO)
    try:
        return arguments.action(spark or build_session(), arguments) or 0
    except BidyardError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bidyard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and what each is for.")

    def add_command(
        name: str, action: Callable[..., int | None], out_required: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--out", required=out_required, help="folder of the jobs' outputs"
        )
        subparser.set_defaults(action=action)
        return subparser

    query = add_command("query", _run_query, out_required=False)
    query.add_argument("name", choices=catalog(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument("--show", type=int, default=20, help="how many rows to print")

    run = add_command("run", _run_pipeline)
    run.add_argument(
        "--data", required=True, help="folder with raw_listings and sellers"
    )
    run.add_argument("--format", choices=cleaning.FILE_FORMATS, default="parquet")
    run.add_argument(
        "--stage", choices=STAGES, help="run this stage alone, even if it has finished"
    )
    run.add_argument(
        "--max-rounds",
        type=int,
        default=BoostingSettings.max_rounds,
        help="most boosting rounds",
    )
    run.add_argument(
        "--max-fit-rows",
        type=int,
        default=MAX_FIT_ROWS,
        help="most rows that a classifier is fitted on",
    )

    add_command("check", _validate_features)
    add_command("promote", _promote_model)
    add_command("explore", _explore).add_argument("topic", choices=EXPLORATIONS)
    add_command("report", _report).add_argument("name", choices=("health", *REPORTS))

    lookup = add_command("lookup", _lookup)
    lookup.add_argument("endpoint", choices=(SEGMENT_ENDPOINT, PRICE_SCORE_ENDPOINT))
    lookup.add_argument("listing_ids", nargs="+")

    export = add_command("export", _export)
    export.add_argument(
        "table",
        help="path of the table within the output folder, such as listings_clean",
    )
    export.add_argument("--format", choices=EXPORTS, default="csv")

    upload = add_command("upload", _upload)
    upload.add_argument("--files", required=True, help="folder of CSV files")
    upload.add_argument(
        "--sellers",
        help="the seller table to merge the files into, if they hold sellers",
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=(*BASIC_STREAM_JOBS, *BASELINE_STREAM_JOBS))
    stream.add_argument(
        "--feed", required=True, help="folder in which the feed's Parquet files arrive"
    )
    stream.add_argument(
        "--listings", help="the stored listings, for the jobs that compare with them"
    )
    stream.add_argument(
        "--every", help="keep looking for new files this often, such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="0 takes all that wait at once",
    )
    return parser


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one query over a folder of tables."""
    query = catalog()[arguments.name]
    options = (
        {"out_dir": arguments.out}
        if "out_dir" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, arguments.data, **options)
    if arguments.out:
        result = publish(
            result, f"{arguments.out}/{layout.QUERY_RESULTS}/{arguments.name}"
        )
    result.show(arguments.show, truncate=40)


def _run_pipeline(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run all incomplete pipeline stages, or a single stage."""
    inputs = cleaning.RawInputs.in_folder(arguments.data, arguments.format)
    boosting_settings = BoostingSettings(max_rounds=arguments.max_rounds)
    pipeline = Chain(
        spark, inputs, arguments.out, boosting_settings, arguments.max_fit_rows
    )
    if arguments.stage:
        pipeline.run_stage(arguments.stage)
    else:
        pipeline.run()


def _validate_features(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Check the stored feature table against the output rules."""
    paths = (
        f"{arguments.out}/{name}"
        for name in (layout.FEATURE_TABLE, layout.FEATURE_DESCRIPTIONS)
    )
    results = features.validate(spark, *paths).collect()
    for result in results:
        print(json.dumps(result.asDict()))
    return 0 if all(result.passed for result in results) else 1


def _promote_model(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Serve the trained model's predictions in place of the rule-based ones."""
    Store.in_folder(spark, arguments.out).replace_predictions(
        training.read_predictions(spark, arguments.out)
    )


def _explore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the exploratory analysis tables for a completed stage."""
    read, explore = EXPLORATIONS[arguments.topic]
    for name in explore(read(spark, arguments.out), arguments.out):
        print(f"{layout.EXPLORATION}/{name}")


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print a report on the loaded store or on the models as JSON."""
    if arguments.name == "health":
        print(json.dumps(Store.in_folder(spark, arguments.out).health()))
    else:
        _print_json(REPORTS[arguments.name](spark, arguments.out))


def _lookup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the stored segments or price scores for the given listings."""
    store = Store.in_folder(spark, arguments.out)
    rows = [
        (index, arguments.endpoint, listing_id)
        for index, listing_id in enumerate(arguments.listing_ids, 1)
    ]
    requests = create_local_dataframe(
        spark, rows, "request_id bigint, endpoint string, listing_id string"
    )
    handler = (
        store.segments_for
        if arguments.endpoint == SEGMENT_ENDPOINT
        else store.price_scores_for
    )
    _print_json(handler(requests).orderBy("request_id"))


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export a published table as CSV or JSON, for tools that do not read Parquet."""
    table = read_table(
        spark, f"{arguments.out}/{arguments.table}", "the table to export"
    )
    EXPORTS[arguments.format](
        table, f"{arguments.out}/{layout.EXPORTS}/{arguments.format}/{arguments.table}"
    )


def _upload(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest a folder of listing or seller CSV files."""
    lines = read_lines(spark, arguments.files, "the uploaded files")
    if arguments.sellers:
        merging.merge_seller_files(
            lines,
            read_table(spark, arguments.sellers, "the seller table"),
            arguments.out,
        )
    else:
        merging.ingest_listing_files(lines, arguments.out)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job_dir = f"{arguments.out}/{layout.STREAMS}/{arguments.job}"
    if arguments.job in BASIC_STREAM_JOBS:
        job = BASIC_STREAM_JOBS[arguments.job](spark, job_dir)
    elif arguments.listings:
        job = BASELINE_STREAM_JOBS[arguments.job](
            spark, job_dir, read_table(spark, arguments.listings, "the listings")
        )
    else:
        raise MissingInputError(f"The {arguments.job} job needs --listings.")
    job.start(
        job.read(arguments.feed, arguments.files_per_batch), arguments.every
    ).awaitTermination()


def _print_json(df: DataFrame) -> None:
    options = "map('ignoreNullFields', 'false', 'timeZone', 'UTC')"
    for (json_line,) in df.selectExpr(
        f"to_json(struct(*), {options})"
    ).toLocalIterator():
        print(json_line)
