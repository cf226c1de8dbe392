"""Jobs that build and upload payloads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybridge.delivery import uploads
from tallybridge.delivery.dispatch import Courier
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.delivery.senders import ReplaySender
from tallybridge.functions.periods import format_period
from tallybridge.functions.replies import extract_response_status
from tallybridge.operators import cells, payloads
from tallybridge.operators.conversion import load_reports
from tallybridge.operators.mapping import resolve_mappings
from tallybridge.plans import resolve_month
from tallybridge.plans.checks import stale_server_values
from tallybridge.session import run_concurrently, create_scratch_dir
from tallybridge.sources import payload_archive
from tallybridge.sources.catalog import Catalog, Inputs
from tallybridge.sources.schemas import PAYLOAD
from tallybridge.sources.table import Table


def _build_dry_run_courier(tables: Catalog, month: date) -> Courier:
    receipts_df = tables["upload_receipts"]
    return Courier(
        ReplaySender(receipts_df.filter(receipts_df.period == format_period(month)))
    )


def publish_month(
    spark: SparkSession,
    data: Inputs,
    month: date | str | None = None,
    run_date: date | None = None,
    output: str | None = None,
    courier: Courier | None = None,
) -> DataFrame:
    """Extract, convert and upload a month (by default the one before the run date), and summarize the outcome."""
    month = resolve_month(month, output, courier, run_date=run_date)
    tables = Catalog.of(spark, data)
    output = output or create_scratch_dir(spark, "publish")
    return uploads.run_month(
        tables, output, courier or _build_dry_run_courier(tables, month), month
    )


def deliver_payloads(
    spark: SparkSession,
    data: Inputs,
    month: date | str | None = None,
    output: str | None = None,
    courier: Courier | None = None,
) -> DataFrame:
    """Upload a month's payloads, and return the stored outcome of each."""
    month = resolve_month(month, output, courier)
    tables = Catalog.of(spark, data)
    receipt_log = ReceiptLog(
        spark, f"{output or create_scratch_dir(spark, 'deliver')}/receipts"
    )
    receipts_df = uploads.upload(
        load_reports(tables, [month]),
        courier or _build_dry_run_courier(tables, month),
        receipt_log,
    )
    return receipts_df.select(
        *PAYLOAD,
        "path",
        "n_values",
        "http_status",
        extract_response_status("body").alias("status"),
    )


def resume_delivery(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    courier: Courier = Courier(),
) -> DataFrame:
    """Send and return the payloads, from any period, that were not accepted in earlier runs.

    Earlier runs include those in ``upload_receipts`` and those that used the same output directory.
    """
    tables = Catalog.of(spark, data)
    receipt_log = ReceiptLog(
        spark, f"{output or create_scratch_dir(spark, 'resume')}/receipts"
    )
    reports, _ = run_concurrently(
        spark,
        [
            lambda: load_reports(tables),
            lambda: receipt_log.adopt(tables["upload_receipts"]),
        ],
    )
    receipts_df = uploads.resume(reports, courier, receipt_log)
    return receipts_df.select(*PAYLOAD, "reason", "earlier_attempts", "n_values")


def build_payloads(
    spark: SparkSession, data: Inputs, by_period: bool = False
) -> DataFrame:
    """Build a JSON payload per dataset, org unit and period, optionally partitioned ``by_period`` for writing."""
    reports = load_reports(Catalog.of(spark, data), count_periods=by_period)
    return payloads.payloads(reports.by_period() if by_period else reports)


def assign_delivery_batches(
    spark: SparkSession, data: Inputs, batch_size: int = payloads.BATCH_SIZE
) -> DataFrame:
    """Assign each payload to an upload batch."""
    keys_df = payloads.get_payload_keys(load_reports(Catalog.of(spark, data)))
    return payloads.with_batch_numbers(keys_df, batch_size).select(
        "data_set", "period", "org_unit", "batch_no"
    )


def delta_payloads(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build payloads containing only the values that are missing or different on the server."""
    tables = Catalog.of(spark, data)
    return cells.delta_payloads(
        load_reports(tables),
        tables["server_values"],
        resolve_mappings(tables["element_map"]),
    )


def retraction_payloads(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build the requests that would delete server values missing from the source views. Nothing is sent."""
    tables = Catalog.of(spark, data)
    return payloads.build_retraction_requests(
        stale_server_values(spark, tables), resolve_mappings(tables["element_map"])
    )


def read_payload_archive(
    spark: SparkSession, data: Inputs, output: str | None = None
) -> DataFrame:
    """Archive all payloads as JSON Lines, and return the values read back from the files."""
    output = output or create_scratch_dir(spark, "payloads")
    payloads_df = build_payloads(spark, data, by_period=True)
    lines_df = payload_archive.archive_payloads(
        spark, payloads_df, f"{output}/payloads", rebalance=False
    )
    Table(spark, f"{output}/unreadable_payloads").replace(
        payload_archive.get_malformed_lines(lines_df)
    )
    return payload_archive.parse_archived_values(lines_df)
