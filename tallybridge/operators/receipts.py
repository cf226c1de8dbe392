"""Derive outcomes, counts, summary messages and per-payload history from the upload log.

A receipt may be logged more than once. Responses are reduced to a few small columns before
deduplication, so their bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    format_string,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    try_variant_get,
    when,
)

from tallybridge.functions import documents, replies
from tallybridge.functions.periods import period_start_date, is_monthly, seconds_between
from tallybridge.functions.replies import (
    ACCEPTED_STATUS,
    IMPORT_COUNT_FIELDS,
    is_accepted,
)
from tallybridge.operators.mapping import with_dataset_names
from tallybridge.operators.reports import Reports
from tallybridge.operators.scaling import lookup_join
from tallybridge.session import checkpoint
from tallybridge.sources.schemas import PAYLOAD

# Chat message text: the title, and a template for a dataset's name with its success and error counts.
SUMMARY_TITLE = "Uploaded results"
_DATASET_SUMMARY_TEMPLATE = "\n%s\n\t•\tSuccess: %d\n\t•\tError: %d\n"


def outcomes(receipts: DataFrame) -> DataFrame:
    """Replace each receipt's response body with an ``ok`` flag."""
    return receipts.withColumn("ok", is_accepted("body")).drop("body")


def get_distinct_attempts(receipts: DataFrame) -> DataFrame:
    """Return one row per request, with its payload key, ``receipt_id``, ``sent_at`` and ``ok``."""
    return outcomes(receipts).select(*PAYLOAD, "receipt_id", "sent_at", "ok").distinct()


def attempt_sort_key() -> Column:
    """Return the sort key that orders a payload's upload attempts chronologically."""
    return struct("sent_at", "receipt_id")


def parse_replies(receipts: DataFrame) -> DataFrame:
    """Extract each receipt's status and import counts, where its response can be parsed."""
    is_standard = col("routine")
    counts = replies.extract_response_field(
        "body",
        "importCount",
        f"STRUCT<{': VARIANT, '.join(IMPORT_COUNT_FIELDS)}: VARIANT>",
    )
    parsed = (
        receipts.withColumn(
            "routine", replies.is_standard_success("body").eqNullSafe(True)
        )
        .withColumn("reply", when(~is_standard, replies.parse_response("body")))
        .withColumn("counts", when(col("reply").isNotNull(), counts))
    )

    def get_import_count(name: str) -> Column:
        fallback = documents.variant_to_long(col("counts")[name])
        return (
            when(is_standard, replies.extract_import_count("body", name))
            .otherwise(fallback)
            .alias(name)
        )

    status = when(is_standard, ACCEPTED_STATUS).otherwise(
        documents.as_string(col("reply.status"))
    )
    return parsed.select(
        "receipt_id",
        "http_status",
        (is_standard | col("reply").isNotNull()).alias("readable"),
        status.alias("status"),
        status.eqNullSafe(ACCEPTED_STATUS).alias("ok"),
        *map(get_import_count, IMPORT_COUNT_FIELDS),
    ).distinct()


def tally(requests: DataFrame, sheet: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count successful and failed requests per period and dataset, and add the dataset names."""
    counts = requests.groupBy("period", "data_set").agg(
        *extra_aggs, expr("count_if(ok) AS success"), expr("count_if(NOT ok) AS error")
    )
    return with_dataset_names(counts, sheet).select(
        "period", "data_set", "dataset_name", *counts.columns[2:]
    )


def summary_heading(period: Column, title: str = SUMMARY_TITLE) -> Column:
    """Build the summary heading, which is the entire message for a month without uploads."""
    return concat(
        lit(f"*{title} for `"), period_start_date(period).cast("string"), lit("`*\n\n")
    )


def build_summary_messages(
    upload_counts: DataFrame, title: str = SUMMARY_TITLE
) -> DataFrame:
    """Build a chat ``message`` for each monthly period, with one paragraph per dataset in ID order."""
    paragraph = format_string(
        _DATASET_SUMMARY_TEMPLATE, "dataset_name", "success", "error"
    )
    paragraphs = sort_array(collect_list(struct("data_set", paragraph.alias("text"))))[
        "text"
    ]
    message = concat(summary_heading(col("period"), title), array_join(paragraphs, ""))
    return (
        upload_counts.filter(is_monthly("period"))
        .groupBy("period")
        .agg(message.alias("message"))
    )


def count_import_conflicts(receipts: DataFrame) -> DataFrame:
    """Count the server's import conflicts per dataset, period, element and error code.

    Most responses contain no non-empty array and are filtered out before parsing.
    """
    conflict_array = when(
        documents.is_valid_json_object("body"),
        replies.extract_response_field("body", "conflicts", "ARRAY<VARIANT>"),
    )
    conflicts = (
        receipts.filter("contains(replace(body, '[]'), '[')")
        .select(
            "receipt_id",
            *PAYLOAD,
            posexplode(conflict_array).alias("position", "conflict"),
        )
        .filter(documents.is_object(col("conflict")))
        .withColumn("data_element", try_variant_get("conflict", "$.object", "string"))
        .withColumn("error_code", try_variant_get("conflict", "$.errorCode", "string"))
    )
    group_keys = ["data_set", "period", "data_element", "error_code"]
    per_request = conflicts.groupBy(*group_keys, "org_unit", "receipt_id").agg(
        count_distinct("position").alias("n")
    )
    return per_request.groupBy(group_keys).agg(
        F.sum("n").alias("n_conflicts"),
        count("*").alias("n_requests"),
        count_distinct("org_unit").alias("n_org_units"),
    )


def summarize_attempts(receipts: DataFrame) -> DataFrame:
    """Return one row per payload with its attempt and failure counts, first success and current status.

    The number of retries per payload is unbounded, so attempts are counted and never collected into an array.
    """
    attempts = checkpoint(get_distinct_attempts(receipts))
    summary = checkpoint(
        attempts.groupBy(PAYLOAD).agg(
            count("*").alias("n_attempts"),
            expr("count_if(NOT ok) AS n_failures"),
            F.min("sent_at").alias("first_sent_at"),
            F.min(when(col("ok"), attempt_sort_key())).alias("first_success"),
            max_by("ok", attempt_sort_key()).alias("delivered"),
        )
    )
    mixed_outcomes = summary.filter(
        "n_failures > 0 AND first_success IS NOT NULL"
    ).select(*PAYLOAD, "first_success")
    failures = lookup_join(attempts.filter("NOT ok"), mixed_outcomes, PAYLOAD)
    failures_before_success = (
        failures.filter(attempt_sort_key() < col("first_success"))
        .groupBy(PAYLOAD)
        .agg(count("*").alias("n_early"))
    )
    return summary.join(failures_before_success, PAYLOAD, "left").select(
        *PAYLOAD,
        "n_attempts",
        "n_failures",
        "first_sent_at",
        expr(
            "IF(first_success IS NULL, NULL, coalesce(n_early, 0) + 1) AS attempts_to_success"
        ),
        seconds_between(col("first_sent_at"), col("first_success.sent_at")).alias(
            "seconds_to_success"
        ),
        "delivered",
    )


def build_retry_queue(attempts: DataFrame) -> DataFrame:
    """Return payloads whose last attempt in :func:`get_distinct_attempts` failed, with their consecutive failures."""
    last_success = (
        attempts.filter("ok")
        .groupBy(PAYLOAD)
        .agg(F.max(attempt_sort_key()).alias("last_success"))
    )
    failures = lookup_join(attempts.filter("NOT ok"), last_success, PAYLOAD, "left")
    consecutive_failures = failures.filter(
        col("last_success").isNull() | (attempt_sort_key() > col("last_success"))
    )
    return consecutive_failures.groupBy(PAYLOAD).agg(
        count("*").alias("n_failures"),
        F.min("sent_at").alias("failing_since"),
        F.max(attempt_sort_key())["receipt_id"].alias("last_receipt_id"),
    )


def find_undelivered_payloads(payloads: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the payloads that were never sent or whose last attempt was not accepted.

    Adds ``reason``, ``earlier_attempts`` and ``last_sent_at``.
    """
    delivery_status = (
        get_distinct_attempts(receipts)
        .groupBy(PAYLOAD)
        .agg(
            count("*").alias("n_attempts"),
            F.max("sent_at").alias("last_sent_at"),
            max_by("ok", attempt_sort_key()).alias("delivered"),
        )
    )
    return (
        payloads.join(delivery_status, PAYLOAD, "left")
        .filter("delivered IS NOT TRUE")
        .withColumn("reason", expr("IF(n_attempts IS NULL, 'never_sent', 'failed')"))
        .withColumn("earlier_attempts", expr("coalesce(n_attempts, 0)"))
        .drop("n_attempts", "delivered")
    )


def find_outdated_payloads(reports: Reports, receipts: DataFrame) -> DataFrame:
    """Return the payloads that received new values after their last accepted upload and are stale on the server.

    Each value uses its earliest ``landed_at``, so re-ingesting the same value does not count as a change.
    """
    last_accepted = (
        receipts.filter(is_accepted("body"))
        .groupBy(PAYLOAD)
        .agg(F.max("sent_at").alias("accepted_at"))
    )
    ingestion_counts = (
        reports.deliverable()
        .distinct("landed_at")
        .figures()
        .groupBy(*PAYLOAD, "landed_at")
        .count()
    )
    return (
        lookup_join(checkpoint(ingestion_counts), last_accepted, PAYLOAD)
        .filter("landed_at > accepted_at")
        .groupBy(*PAYLOAD, "accepted_at")
        .agg(
            F.sum("count").alias("n_new_values"), F.max("landed_at").alias("changed_at")
        )
    )
