"""Reporting plans built on the upload receipt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybridge.analytics.sketches import estimate_delivery_latency
from tallybridge.operators import receipts
from tallybridge.operators.conversion import load_reports
from tallybridge.sources.catalog import Catalog, Inputs


def parse_responses(spark: SparkSession, data: Inputs) -> DataFrame:
    """Parse the outcome and import counts from every server response, including malformed ones."""
    return receipts.parse_replies(Catalog.of(spark, data)["upload_receipts"])


def tally_upload_results(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count accepted and failed requests per period and dataset."""
    catalog = Catalog.of(spark, data)
    requests = receipts.outcomes(catalog["upload_receipts"]).select(
        "receipt_id", "data_set", "period", "ok"
    )
    return receipts.tally(requests.distinct(), catalog["element_map"])


def render_upload_summary(
    spark: SparkSession, data: Inputs, title: str = receipts.SUMMARY_TITLE
) -> DataFrame:
    """Render the chat message summarizing each month's uploads."""
    return receipts.build_summary_messages(tally_upload_results(spark, data), title)


def import_conflict_report(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count the server's import conflicts per dataset, period, element and error code."""
    return receipts.count_import_conflicts(Catalog.of(spark, data)["upload_receipts"])


def delivery_attempt_history(spark: SparkSession, data: Inputs) -> DataFrame:
    """Summarize each payload's attempts, failures, time to first success and current status."""
    return receipts.summarize_attempts(Catalog.of(spark, data)["upload_receipts"])


def outdated_payloads(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find accepted payloads since changed by late-arriving rows. Resuming a delivery does not resend them."""
    catalog = Catalog.of(spark, data)
    return receipts.find_outdated_payloads(
        load_reports(catalog), catalog["upload_receipts"]
    )


def approx_delivery_latency(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate typical and tail request latency per dataset and day, for tuning concurrency and timeouts."""
    return estimate_delivery_latency(Catalog.of(spark, data)["upload_receipts"])
