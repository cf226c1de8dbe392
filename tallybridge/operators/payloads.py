"""Build upload payloads: one JSON document of values per dataset, org unit and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, concat, expr, lit, sort_array

from tallybridge.operators.reports import REPORT_KEY, Reports
from tallybridge.operators.scaling import (
    SkewedKeys,
    Checkpointed,
    lookup_join,
    with_distributed_rank,
    get_partition_id_columns,
)
from tallybridge.sources.schemas import PAYLOAD

BATCH_SIZE = 10
UPLOAD_PATH = "/api/dataValueSets?dataSet="

_DELETE_STRATEGY_PARAM = "&importStrategy=DELETE"
_HEADER_COLUMNS = ("org_unit AS orgUnit", "period", "data_set AS dataSet")
_UPLOAD_FLAGS = ("true AS completeData", "true AS overwrite")
_DATA_VALUES_EXPR = "arrays_zip(entries.dataElement, entries.categoryOptionCombo, entries.value) AS dataValues"


def payload_entry(*extra_dedup_keys: str) -> Column:
    """Build a payload entry struct. Its field order determines the sort order of entries in a payload."""
    fields = [
        "data_element AS dataElement",
        "category_option_combo AS categoryOptionCombo",
        "value",
    ]
    return expr(f"struct({', '.join([*fields, *extra_dedup_keys])})")


def serialize_payloads(
    grouped: DataFrame, flags: Sequence[str] = _UPLOAD_FLAGS
) -> DataFrame:
    """Serialize each payload's ``entries`` into a JSON ``body`` and count them in ``n_values``."""
    sorted_df = grouped.withColumn("entries", sort_array("entries"))
    body_expr = (
        f"to_json(struct({', '.join([*_HEADER_COLUMNS, *flags, _DATA_VALUES_EXPR])}))"
    )
    return sorted_df.selectExpr(
        *PAYLOAD, "bigint(size(entries)) AS n_values", f"{body_expr} AS body"
    )


def group_into_payloads(values: DataFrame, *extra_dedup_keys: str) -> DataFrame:
    """Group values into one payload per dataset, org unit and period.

    Duplicates are removed before any shuffle, so a task never buffers more entries for a payload than
    the final payload has. Identical entries are kept separate only if they differ in ``extra_dedup_keys``.
    """
    by_payload = values.groupBy(
        *REPORT_KEY, "data_set", *get_partition_id_columns(values)
    )
    return serialize_payloads(
        by_payload.agg(collect_set(payload_entry(*extra_dedup_keys)).alias("entries"))
    )


def payloads(reports: Reports) -> DataFrame:
    """Build payloads for all deliverable values, with one entry per data value."""
    return reports.deliverable().reduce(
        lambda values: group_into_payloads(values, "slot")
    )


def get_payload_keys(reports: Reports) -> DataFrame:
    """Return the dataset, org unit and period of each payload without building its body."""
    return reports.deliverable().figures().select(PAYLOAD).distinct()


def build_payloads_for_keys(reports: Reports, payload_keys: Checkpointed) -> DataFrame:
    """Build payloads for the given keys only. Other reports are filtered out before unpivoting or grouping."""
    datasets_by_report = payload_keys.bounding(
        payload_keys.rows.groupBy(REPORT_KEY).agg(
            collect_set("data_set").alias("wanted")
        )
    )
    matched = reports.with_rows(
        lookup_join(reports.deliverable().rows, datasets_by_report, REPORT_KEY)
    )
    return matched.reduce(
        lambda values: group_into_payloads(
            values.filter("array_contains(wanted, data_set)"), "slot"
        )
    )


def with_bodies(payload_keys: Checkpointed, bodies: DataFrame) -> DataFrame:
    """Add ``n_values`` and ``body`` to rows identifying a subset of the payloads, without shuffling the bodies.

    The bodies are already partitioned by report, so the join uses only the report key. The dataset is
    matched with ``array_contains`` so that Spark does not turn it into an additional shuffle key.
    """
    requested = payload_keys.bounding(
        payload_keys.rows.withColumnRenamed("data_set", "wanted")
    )
    joined = lookup_join(bodies, requested, REPORT_KEY, crowd=SkewedKeys())
    return joined.filter("array_contains(array(wanted), data_set)").drop("wanted")


def build_retraction_requests(stale_cells: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build requests that delete the given cells from every dataset their elements are mapped to."""
    return build_delete_requests(
        lookup_join(
            stale_cells,
            mapping.select("data_element", "data_set").distinct(),
            ["data_element"],
        )
    )


def build_delete_requests(cells: DataFrame) -> DataFrame:
    """Build requests that delete cells from their ``data_set``, one per dataset, org unit and period."""
    bodies = serialize_payloads(
        cells.groupBy(PAYLOAD).agg(collect_set(payload_entry()).alias("entries")),
        flags=(),
    )
    path = concat(lit(UPLOAD_PATH), "data_set", lit(_DELETE_STRATEGY_PARAM))
    return bodies.select(*PAYLOAD, path.alias("path"), "n_values", "body")


def with_batch_numbers(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add a zero-based ``batch_no`` that batches the org units of each dataset and period in ID order."""
    if batch_size < 1:
        raise ValueError("A batch holds at least one org unit")
    ranked = with_distributed_rank(df, ["data_set", "period"], ["org_unit"], "batch_no")
    return ranked.withColumn("batch_no", expr(f"(batch_no - 1) DIV {batch_size}"))


def build_upload_requests(df: DataFrame) -> DataFrame:
    """Add the HTTP ``method`` and ``path`` used to upload each payload."""
    return df.withColumns(
        {"method": lit("POST"), "path": concat(lit(UPLOAD_PATH), "data_set")}
    )
