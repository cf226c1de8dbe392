"""Command-line interface: run ``python -m tallybridge COMMAND``, or the equivalent with ``spark-submit``.

Without ``--server``, commands that send requests do a dry run and store what they would have sent.
With a server they also fetch their lookup tables from it, unless ``--saved-lookups`` is set.
Secrets are read from environment variables to keep them out of the process list:
TALLYBRIDGE_AUTHORIZATION is sent as the Authorization header, TALLYBRIDGE_DATABASE_PASSWORD is used
with ``--database``, and TALLYBRIDGE_WEBHOOK is the URL to which ``publish`` posts its summary.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybridge.delivery import metadata_sync, text_messages
from tallybridge.delivery.dispatch import Courier
from tallybridge.delivery.fetching import Server
from tallybridge.delivery.lanes import Pace
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.delivery.senders import HttpSender
from tallybridge.delivery.uploads import run_month
from tallybridge.functions.periods import resolve_reporting_month, parse_month
from tallybridge.plans import (
    analytics,
    checks,
    estimates,
    extracts,
    lookups,
    metadata,
    publishing,
    upload_log,
    values,
)
from tallybridge.plans.streams import JOBS
from tallybridge.session import build_session
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.database import Database
from tallybridge.sources.exports import read_sheet
from tallybridge.sources.staging import Staging
from tallybridge.sources.table import Table
from tallybridge.streaming.landing import LandingZone

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(message)s")
    arguments.command(
        SparkSession.getActiveSession() or build_session(), arguments
    ).show(truncate=60)
    return 0


def _publish(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Extract, convert and upload one month."""
    webhook_url = os.environ.get("TALLYBRIDGE_WEBHOOK")
    notifier = (
        Courier(HttpSender(webhook_url, retries=0))
        if webhook_url and arguments.server
        else None
    )
    return run_month(
        _build_live_catalog(spark, arguments),
        _resolve_output_path(arguments),
        _build_dispatcher(arguments),
        arguments.month,
        notifier,
    )


def _resume(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Send the payloads that the server has not accepted."""
    return publishing.resume_delivery(
        spark,
        _build_live_catalog(spark, arguments),
        _resolve_output_path(arguments),
        _build_dispatcher(arguments),
    )


def _sync_metadata(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Create, patch and regroup the server's data elements to match the mapping sheet."""
    catalog = Catalog(spark, arguments.data)
    receipts_df = metadata_sync.sync(
        catalog,
        _resolve_output_path(arguments),
        _build_dispatcher(arguments),
        _build_server_client(spark, arguments),
    )
    return receipts_df.groupBy("phase", "http_status").count().orderBy("phase")


def _seed(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Seed a new server from the old server's exports."""
    items_df = metadata.seed_empty_server(
        spark,
        arguments.data,
        _resolve_output_path(arguments),
        _build_dispatcher(arguments),
    )
    return items_df.groupBy("wave", "kind").count().orderBy("wave", "kind")


def _send_sms(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Send text messages from a CSV file with phone and message columns."""
    messages_df = text_messages.read_messages(spark, arguments.data)
    receipt_log = ReceiptLog(
        spark, f"{_resolve_output_path(arguments)}/message_receipts"
    )
    outcomes_df = text_messages.send_messages(
        messages_df,
        arguments.country_code,
        _build_dispatcher(arguments, retries=0),
        receipt_log,
    )
    return outcomes_df.groupBy("outcome").count()


def _backfill(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Backfill data values and rejected records for the given months (default: all)."""
    return values.backfill_data_values(
        spark, _build_catalog(spark, arguments), arguments.months, arguments.output
    )


def _restate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Recompute one month in the stored copy of the server's values."""
    return values.restate_period(
        spark,
        _build_catalog(spark, arguments),
        resolve_reporting_month(arguments.month),
        arguments.output,
    )


def _remap(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Update the backfilled values to match an edited mapping sheet."""
    if arguments.earlier_sheet:
        previous_mapping = read_sheet(spark, arguments.earlier_sheet)
    else:
        previous_mapping = Staging(spark, f"{arguments.output}/staging").mapping(
            arguments.earlier_run
        )
    changes_df = values.apply_mapping_changes(
        spark, _build_catalog(spark, arguments), previous_mapping, arguments.output
    )
    return changes_df.groupBy("db_column", "change").count().orderBy("db_column")


def _convert_extracts(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Convert a folder of CSV files named VIEW-yyyy-MM-01.csv to data values, overwriting the affected months."""
    if arguments.view:
        converted_df = values.convert_archive(
            spark, arguments.data, arguments.folder, arguments.view, arguments.output
        )
    else:
        converted_df = values.convert_extract_folder(
            spark, arguments.data, arguments.folder, arguments.month, arguments.output
        )
    table = Table(spark, f"{arguments.output}/extracted_values", "period")
    table.replace(
        converted_df,
        [period for (period,) in converted_df.select("period").distinct().collect()],
    )
    return table.read()


def _follow(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run an incremental job on the files that have landed since its last run."""
    landing_zone = LandingZone(_build_live_catalog(spark, arguments), arguments.landing)
    run_job = JOBS[arguments.job].run
    if arguments.job == "publish":
        return run_job(
            landing_zone,
            f"{_resolve_output_path(arguments)}/{arguments.job}",
            _build_dispatcher(arguments),
            arguments.retract,
        )
    return run_job(landing_zone, f"{arguments.output}/{arguments.job}")


def _merge_wards(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Merge duplicate wards in copies of the server's values and org units."""
    merges_df = (
        spark.read.csv(arguments.reviewed, header=True, escape='"')
        if arguments.reviewed
        else None
    )
    return (
        values.merge_duplicate_wards(spark, arguments.data, merges_df, arguments.output)
        .groupBy("n_sources")
        .count()
    )


def _report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write a report to a new folder, as Parquet."""
    build_report = _get_report_builders()[arguments.name]
    options = (
        {"month": resolve_reporting_month(arguments.month)}
        if "month" in inspect.signature(build_report).parameters
        else {}
    )
    if arguments.month and not options:
        raise SystemExit(f"{arguments.name} is not a report on a single month")
    build_report(spark, _build_catalog(spark, arguments), **options).write.parquet(
        arguments.output
    )
    return spark.read.parquet(arguments.output)


def _get_report_builders() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public plan functions that require only a Spark session and the input folder, keyed by name."""
    return {
        name: func
        for module in (
            analytics,
            checks,
            estimates,
            extracts,
            lookups,
            metadata,
            publishing,
            upload_log,
            values,
        )
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and sum(
            param.default is param.empty
            for param in inspect.signature(func).parameters.values()
        )
        == 2
    }


def _build_catalog(spark: SparkSession, arguments: Arguments) -> Catalog:
    if not arguments.database:
        return Catalog(spark, arguments.data, definitions=arguments.definitions)
    password = os.environ.get("TALLYBRIDGE_DATABASE_PASSWORD")
    predicates_by_view = {view: predicates for view, *predicates in arguments.split}
    credentials = {"password": password} if password else {}
    partition_options = {
        "n_connections": arguments.connections,
        "split_columns": dict(arguments.split_by),
    }
    database = Database(
        spark,
        arguments.database,
        credentials,
        predicates_by_view,
        arguments.definitions,
        **partition_options,
    )
    return Catalog(spark, arguments.data, sources=[database])


def _build_live_catalog(spark: SparkSession, arguments: Arguments) -> Catalog:
    catalog = _build_catalog(spark, arguments)
    client = _build_server_client(spark, arguments)
    return client.with_lookups(catalog) if client else catalog


def _build_server_client(spark: SparkSession, arguments: Arguments) -> Server | None:
    return (
        Server(spark, _build_dispatcher(arguments))
        if arguments.server and not arguments.saved_lookups
        else None
    )


def _build_dispatcher(arguments: Arguments, retries: int = 2) -> Courier:
    if not arguments.server:
        return Courier(max_in_flight=arguments.in_flight)
    authorization = os.environ.get("TALLYBRIDGE_AUTHORIZATION")
    headers = {"Authorization": authorization} if authorization else {}
    throttle_policy = Pace(arguments.rate, patience=arguments.patience)
    return Courier(
        HttpSender(arguments.server, headers, retries=retries),
        arguments.in_flight,
        pace=throttle_policy,
    )


def _resolve_output_path(arguments: Arguments) -> str:
    """Return the output path. Dry runs use a subfolder so a real run does not treat their requests as delivered."""
    return arguments.output if arguments.server else f"{arguments.output}/rehearsal"


def _month(text: str) -> date:
    try:
        return parse_month(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallybridge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    delivery_options, lookup_options, source_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    delivery_options.add_argument(
        "--server", help="the server's URL; without it, nothing is sent"
    )
    delivery_options.add_argument(
        "--in-flight", type=int, default=16, help="how many requests to send at once"
    )
    delivery_options.add_argument(
        "--rate",
        type=float,
        default=Pace.requests_per_second,
        help="the most requests per second",
    )
    delivery_options.add_argument(
        "--patience",
        type=float,
        default=Pace.patience,
        help="how many seconds to sit out an outage",
    )
    lookup_options.add_argument(
        "--saved-lookups",
        action="store_true",
        help="use the exports in --data, and fetch nothing",
    )
    source_options.add_argument(
        "--database", help="a JDBC URL at which to look for views first"
    )
    source_options.add_argument(
        "--definitions", help="the folder of .sql files behind the sql_ views"
    )
    source_options.add_argument(
        "--connections",
        type=int,
        default=8,
        help="through how many to read a database view",
    )
    source_options.add_argument(
        "--split-by",
        action="append",
        nargs=2,
        default=[],
        metavar=("VIEW", "COLUMN"),
        help="divide a database view by ranges of this column, and not of the one that seems most suitable",
    )
    source_options.add_argument(
        "--split",
        action="append",
        nargs="+",
        default=[],
        metavar=("VIEW", "CONDITION"),
        help="read a database view through a connection per SQL condition, and one for the rows that meet none",
    )

    def add_command(
        name: str, command: Callable[..., DataFrame], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--data", required=True, help="where the input is")
        subparser.add_argument(
            "--output", required=True, help="the folder to keep results in"
        )
        return subparser

    month_kwargs = {"type": _month, "metavar": "yyyy-MM-01"}
    optional_month_kwargs = {
        "nargs": "?",
        "help": "by default, last month",
        **month_kwargs,
    }
    add_command(
        "publish", _publish, delivery_options, lookup_options, source_options
    ).add_argument("month", **optional_month_kwargs)
    add_command("resume", _resume, delivery_options, lookup_options, source_options)
    add_command("sync-metadata", _sync_metadata, delivery_options, lookup_options)
    add_command("seed", _seed, delivery_options)
    add_command("send-sms", _send_sms, delivery_options).add_argument(
        "--country-code", type=int, required=True
    )
    add_command("backfill", _backfill, source_options).add_argument(
        "--months", nargs="+", **month_kwargs
    )
    add_command("restate", _restate, source_options).add_argument(
        "month", **optional_month_kwargs
    )
    previous_mapping_group = add_command(
        "remap", _remap, source_options
    ).add_mutually_exclusive_group(required=True)
    previous_mapping_group.add_argument(
        "--earlier-sheet", help="a CSV export of the sheet before the edit"
    )
    previous_mapping_group.add_argument(
        "--earlier-run",
        help="a month that was published to --output before the edit",
        **month_kwargs,
    )
    convert_parser = add_command("convert-extracts", _convert_extracts)
    convert_parser.add_argument("folder")
    file_selection_group = convert_parser.add_mutually_exclusive_group()
    file_selection_group.add_argument(
        "--month", help="convert only the files of this month", **month_kwargs
    )
    file_selection_group.add_argument(
        "--view", help="take all files, whatever their names, for extracts of this view"
    )
    merge_parser = add_command("merge-wards", _merge_wards)
    merge_parser.add_argument(
        "--reviewed",
        help="a CSV file of org_unit and survivor; by default, all likely duplicates",
    )
    follow_parser = add_command(
        "follow", _follow, delivery_options, lookup_options, source_options
    )
    follow_parser.add_argument("job", choices=list(JOBS))
    follow_parser.add_argument(
        "--landing",
        required=True,
        help="the folder with a subfolder of Parquet files per table",
    )
    follow_parser.add_argument(
        "--retract",
        action="store_true",
        help="let publish delete the cells that have lost all values",
    )
    report_parser = add_command("report", _report, source_options)
    report_parser.add_argument(
        "name",
        choices=sorted(_get_report_builders()),
        metavar="NAME",
        help="%(choices)s",
    )
    report_parser.add_argument(
        "--month",
        help="for reports on one month; by default, last month",
        **month_kwargs,
    )
    return parser
