"""Readers for exported inputs: the mapping sheet as CSV and the server's responses as JSON.

A JSON path may be a single response or a directory of pages. Even a single large file is read in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    rtrim,
)
from pyspark.sql.types import StructType

from tallybridge.functions import documents
from tallybridge.sources import schemas
from tallybridge.sources.json_lists import read_items

_FIRST_DATA_ROW = 2


def enforce_sheet_schema(sheet_df: DataFrame) -> DataFrame:
    """Select the mapping sheet's columns by name and cast them to their declared types."""
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS["element_map"])
    missing = [name for name in schema.names if name not in sheet_df.columns]
    if missing:
        raise ValueError(f"The mapping sheet lacks these columns: {', '.join(missing)}")
    return sheet_df.selectExpr(
        *(
            f"CAST({column.name} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in schema
        )
    )


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the mapping sheet from a CSV export. If ``sheet_row`` is missing, use the spreadsheet's row numbers."""
    sheet_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    if "sheet_row" not in sheet_df.columns:
        if len(sheet_df.inputFiles()) > 1:
            raise ValueError(
                "A sheet exported as several files needs a sheet_row column"
            )
        sheet_df = sheet_df.withColumn(
            "sheet_row", monotonically_increasing_id() + _FIRST_DATA_ROW
        )
    return enforce_sheet_schema(sheet_df)


class ListEndpoint(NamedTuple):
    """A list endpoint: its JSON array ``member``, the ``fields`` to request, and the item schema and output columns."""

    member: str
    fields: str
    item_type: str
    columns: tuple[str, ...]

    @property
    def declaration(self) -> str:
        return f"{self.member}: ARRAY<STRUCT<{self.item_type}>>"

    def entries(self, responses_df: DataFrame) -> DataFrame:
        return responses_df.select(explode(self.member).alias("item")).selectExpr(
            *self.columns
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the items from saved responses, whether paginated or not."""
        return read_items(spark, path, [self.member], self.item_type).selectExpr(
            *self.columns
        )


# In a saved response, ids and names may appear under the aliases specified in the request.
ORG_UNITS = ListEndpoint(
    "organisationUnits",
    "id,name,level,parent[id],ancestors[name]",
    """orgUnit: STRING, id: STRING, lookup: STRING, name: STRING, level: INT, parent: STRUCT<id: STRING>,
    ancestors: ARRAY<STRUCT<name: STRING>>""",
    (
        "coalesce(item.orgUnit, item.id) AS org_unit",
        "coalesce(item.lookup, item.name) AS lookup",
        "item.level",
        "item.parent.id AS parent_id",
        "item.ancestors",
    ),
)
OPTION_COMBOS = ListEndpoint(
    "categoryOptionCombos",
    "id,displayName,categoryCombo[id]",
    "categoryOptionCombo: STRING, id: STRING, combo: STRING, displayName: STRING, categoryCombo: STRUCT<id: STRING>",
    (
        "coalesce(item.categoryOptionCombo, item.id) AS category_option_combo",
        "coalesce(item.combo, item.displayName) AS combo",
        "item.categoryCombo.id AS category_combo",
    ),
)
CATEGORY_COMBOS = ListEndpoint(
    "categoryCombos",
    "id,name",
    "categoryCombo: STRING, id: STRING, comboName: STRING, name: STRING",
    (
        "coalesce(item.categoryCombo, item.id) AS category_combo",
        "coalesce(item.comboName, item.name) AS combo_name",
    ),
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``dataSets`` and ``dataElements`` of a metadata export, preserving each one's raw JSON."""
    items_df = read_items(
        spark, path, ["dataSets", "dataElements"], "id: STRING"
    ).filter("item.id IS NOT NULL")
    return items_df.select(
        col("item.id").alias("doc_id"), rtrim("member", lit("s")).alias("kind"), "body"
    )


def read_template(spark: SparkSession, path: str) -> DataFrame:
    """Read the defaults for new elements from a file containing one JSON record or an array of records."""
    records = coalesce(documents.split_json_array(col("json")), array("json"))
    exploded_df = _read_json_files(spark, path).select(posexplode(records))
    return exploded_df.selectExpr("bigint(pos + 1) AS record_no", "col AS body")


def _read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's text into a ``json`` column, failing on invalid JSON."""
    wrapped = concat(lit('{"json":'), ltrim("value", lit("\ufeff")), lit("}"))
    json = coalesce(
        documents.json_object_to_map(wrapped)["json"],
        raise_error(f"{path} is not valid JSON"),
    )
    return spark.read.text(path, wholetext=True).select(json.alias("json"))
