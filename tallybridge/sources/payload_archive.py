"""Archive payloads as gzipped JSON Lines, partitioned by period, for audit or replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, forall, inline_outer, when

from tallybridge.functions.documents import parse_json_fields
from tallybridge.functions.expressions import bind_once
from tallybridge.sources.table import Table

_PAYLOAD_FIELDS = (
    "orgUnit: STRING",
    "period: STRING",
    "dataSet: STRING",
    "dataValues: ARRAY<STRUCT<dataElement: STRING, categoryOptionCombo: STRING, value: BIGINT>>",
)


def archive_payloads(
    spark: SparkSession, payloads_df: DataFrame, path: str, rebalance: bool = True
) -> DataFrame:
    """Write one payload per line, and return the stored lines in the column ``value``.

    ``rebalance`` is unnecessary if the payloads are already clustered by period.
    """
    table = Table(
        spark,
        path,
        "period",
        "text",
        write_options={"compression": "gzip"},
        rebalance=rebalance,
    )
    table.replace(payloads_df.select(col("body").alias("value"), "period"))
    return table.read()


def parse_archived_values(lines_df: DataFrame) -> DataFrame:
    """Parse archived lines into one row per data value, skipping malformed payloads."""
    entries_df = lines_df.select(_parse_payload("value").alias("payload")).select(
        col("payload.dataSet").alias("data_set"),
        col("payload.orgUnit").alias("org_unit"),
        col("payload.period").alias("period"),
        inline_outer("payload.dataValues").alias(
            "data_element", "category_option_combo", "value"
        ),
    )
    # With a plain inline, Spark would parse each line two more times just to filter out empty arrays early.
    return entries_df.filter("value IS NOT NULL")


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines that :func:`parse_archived_values` skips."""
    return lines_df.filter(_parse_payload("value").isNull())


def _parse_payload(column: str) -> Column:
    """Parse a JSON payload, returning null if it is malformed or it or any of its entries lacks a required field."""

    def null_if_incomplete(payload: Column) -> Column:
        has_header = concat(
            payload["orgUnit"], payload["period"], payload["dataSet"]
        ).isNotNull()
        entries_complete = forall(
            payload["dataValues"],
            lambda entry: entry["dataElement"].isNotNull()
            & entry["categoryOptionCombo"].isNotNull()
            & entry["value"].isNotNull(),
        )
        return when(has_header & entries_complete, payload)

    return bind_once(parse_json_fields(column, *_PAYLOAD_FIELDS), null_if_incomplete)
