"""Synchronize the server's data elements and datasets with the mapping sheet."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    inline,
    left,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallybridge.delivery.dispatch import Courier
from tallybridge.delivery.fetching import Server
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.functions.documents import split_json_array
from tallybridge.operators import metadata
from tallybridge.operators.scaling import checkpoint_with_stats
from tallybridge.session import checkpoint, run_concurrently
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.table import Table

log = logging.getLogger(__name__)

METADATA_PATH = "/api/metadata"
MAX_BUNDLE_BYTES = 8_000_000
# The largest metadata request body that the server's gateway accepts.
MAX_BODY_BYTES = 128_000_000
IS_REJECTED = "http_status IS NULL OR http_status NOT IN (200, 204)"

_MAX_LOGGED_WARNINGS = 20
_ENVELOPE_BYTES = 32


def bundles(
    documents: DataFrame, member: Column | str, max_bytes: int = MAX_BUNDLE_BYTES
) -> DataFrame:
    """Batch documents (``target_id``, ``body``) into POST requests, as an array under the JSON key ``member``.

    Documents are hashed into buckets of roughly one request each, and each bucket is split
    wherever its cumulative size crosses a multiple of half of ``max_bytes``. A document larger
    than that half gets its own request, so a request exceeds the limit only if a single document
    does. Any additional columns act as grouping keys: a request never mixes their values.
    """
    half_limit = (max_bytes - _ENVELOPE_BYTES) // 2
    group_cols = documents.drop("target_id", "body").columns
    documents = checkpoint_with_stats(documents)
    bucket = pmod(
        xxhash64("target_id", "body", spark_partition_id()),
        lit(documents.n_bytes // half_limit + 1),
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "pile")
        .orderBy("target_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucketed = documents.rows.withColumns(
        {"pile": bucket, "size": octet_length("body") + 1}
    )
    with_offsets = bucketed.withColumn("end", F.sum("size").over(cumulative_window))
    batched = with_offsets.groupBy(
        *group_cols,
        "pile",
        expr(f"IF(size > {half_limit}, -end, (end - size) DIV {half_limit})"),
    ).agg(sort_array(collect_list(struct("target_id", "body"))).alias("documents"))
    return batched.select(
        *group_cols,
        lit("POST").alias("method"),
        lit(METADATA_PATH).alias("path"),
        col("documents.target_id").alias("target_ids"),
        format_string(
            '{"%s":[%s]}', lit(member), array_join("documents.body", ",")
        ).alias("body"),
    )


def sync(
    catalog: Catalog, output: str, courier: Courier, server: Server | None = None
) -> DataFrame:
    """Create new data elements, patch all data elements, then replace the datasets' members.

    Phases run sequentially because each references objects created by the previous one.
    An element's patches are sent in sheet order, so its last row takes precedence. If ``server`` is
    given, category combos are fetched from it, as is each dataset just before it is rewritten, which
    preserves edits made since the export. Returns the receipts; datasets that could not be
    rewritten are written to ``unusable_datasets``.
    """
    spark, element_map, courier = (
        catalog.spark,
        catalog["element_map"],
        replace(courier, max_body_bytes=MAX_BODY_BYTES),
    )

    def build_create_requests() -> DataFrame:
        new_elements = metadata.build_new_elements(
            element_map, catalog["element_template"]
        )
        return bundles(
            new_elements.selectExpr("element_id AS target_id", "body"), "dataElements"
        )

    def build_patch_requests() -> DataFrame:
        combos = server.category_combos() if server else catalog["category_combos"]
        requests = metadata.patches(element_map, combos).selectExpr(
            "'PATCH' AS method",
            "path",
            "array(element_id) AS target_ids",
            "sheet_row",
            "category_combo",
            "body",
        )
        return checkpoint(requests)

    def build_dataset_requests() -> DataFrame:
        if server:
            documents = (
                server.datasets(element_map)
                .filter("outcome != 'missing'")
                .withColumn("kind", lit("dataSet"))
            )
        else:
            documents = catalog["metadata_docs"]
        rewritten = metadata.rewrite_datasets(element_map, documents).selectExpr(
            "data_set AS target_id", "body"
        )
        unusable = metadata.find_unusable_datasets(element_map, documents)
        log_skipped = partial(
            _log_skipped_datasets, unusable, f"{output}/unusable_datasets"
        )
        return run_concurrently(
            spark, [partial(bundles, rewritten, "dataSets"), log_skipped]
        )[0]

    receipt_log = ReceiptLog(spark, f"{output}/metadata_receipts")

    def send_phase(phase: int, requests: DataFrame, *order_cols: str) -> DataFrame:
        return courier.deliver(
            requests.withColumn("phase", lit(phase)),
            receipt_log,
            ["target_ids"],
            order_cols,
        )

    create_requests, patch_requests, dataset_requests = run_concurrently(
        spark,
        [
            build_create_requests,
            build_patch_requests,
            lambda: None if server else build_dataset_requests(),
        ],
    )
    phase_receipts = [
        send_phase(1, create_requests),
        send_phase(2, patch_requests, "sheet_row", "category_combo"),
    ]
    phase_receipts.append(
        send_phase(3, build_dataset_requests() if server else dataset_requests)
    )
    receipts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), phase_receipts
    )
    _log_rejected_requests(receipts)
    return receipts


def _log_skipped_datasets(datasets: DataFrame, path: str) -> None:
    table = Table(datasets.sparkSession, path)
    table.replace(datasets)
    sample_rows = table.read().take(_MAX_LOGGED_WARNINGS)
    for row in sample_rows:
        log.warning(
            "Dataset %s keeps its members: its document is %s",
            row.data_set,
            row.problem,
        )
    if len(sample_rows) == _MAX_LOGGED_WARNINGS:
        log.warning(
            "In all, %d datasets keep their members; see %s", table.read().count(), path
        )


def _log_rejected_requests(receipts: DataFrame) -> None:
    """Log one warning per phase and HTTP status other than 200 and 204. Full details are in the receipts."""
    rejected = receipts.filter(IS_REJECTED)
    example = F.min(concat_ws(": ", "path", left(coalesce("error", "body"), lit(200))))
    for phase, status, count, text in (
        rejected.groupBy("phase", "http_status").agg(F.count("*"), example).collect()
    ):
        log.warning(
            "Phase %d: %d requests ended with HTTP status %s, such as %s",
            phase,
            count,
            status,
            text,
        )


def get_sent_documents(receipts: DataFrame) -> DataFrame:
    """Return one row per sent document or patch, with its ``body`` if the sender recorded it."""
    if "request_body" not in receipts.columns:
        receipts = receipts.withColumn("request_body", lit(None).cast("string"))
    bundled = split_json_array(
        regexp_extract("request_body", r'(?s)^\{"\w+":(.*)\}\z', 1)
    )
    bodies = when(col("method") == "POST", coalesce(bundled, array())).otherwise(
        array("request_body")
    )
    exploded = inline(arrays_zip("target_ids", bodies)).alias("target_id", "body")
    return receipts.select("phase", "method", "path", exploded)
