"""Build the server's data element and dataset documents from the mapping sheet.

Unlike the conversion, this uses the whole sheet, including rows with no matching view column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    get_json_object,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from tallybridge.functions import documents
from tallybridge.functions.expressions import prevent_inlining
from tallybridge.operators.dimensions import with_category_combos
from tallybridge.operators.scaling import cross_join_paged

ELEMENT_PATH = "/api/dataElements/"

# Sheet columns that the server does not recognize; template fields with these names are dropped.
_SHEET_ONLY_COLUMNS = (
    "db_view",
    "db_column",
    "dataset_id",
    "dataset_name",
    "is_new",
    "disaggregation",
)


def _serialize_document(column_name: str) -> list[Column]:
    return [
        documents.member_names(column_name).alias("member_names"),
        documents.map_to_json_object(column_name).alias("body"),
    ]


def parse_documents(
    metadata_docs: DataFrame, kind: str, id_column: str, *extra_columns: str
) -> DataFrame:
    """Parse the documents of the given kind into maps; ``document`` is null if the body is not a JSON object."""
    filtered = metadata_docs.filter(col("kind") == kind)
    return filtered.select(
        col("doc_id").alias(id_column),
        prevent_inlining(documents.json_object_to_map("body")).alias("document"),
        *extra_columns,
    )


def category_combo_id() -> Column:
    """Extract the category combo ID from an element's ``document``."""
    return get_json_object(col("document")["categoryCombo"], "$.id")


def member_ids() -> Column:
    """Extract the element ID from each entry of a dataset's ``document``, or null if the entry has none."""
    entries = documents.split_json_array(col("document")["dataSetElements"])
    return transform(entries, lambda entry: get_json_object(entry, "$.dataElement.id"))


def build_new_elements(sheet: DataFrame, template: DataFrame) -> DataFrame:
    """Build a creation document for each row marked ``new`` and each template record, which supplies the defaults."""
    new_rows = sheet.filter("is_new = 'new' AND element_id IS NOT NULL").selectExpr(
        "sheet_row",
        "element_id",
        "coalesce(name, '') AS name",
        "coalesce(short_name, '') AS short_name",
    )
    defaults = transform_values(
        map_filter(
            documents.json_object_to_map("body"),
            lambda key, _: ~key.isin(*_SHEET_ONLY_COLUMNS),
        ),
        lambda _, value: when(value == "null", '""').otherwise(value),
    )
    records = template.select(
        "record_no", prevent_inlining(map_entries(defaults)).alias("defaults")
    ).dropna(subset="defaults")
    joined = cross_join_paged(new_rows, records, "records").selectExpr(
        *new_rows.columns, "inline(records)"
    )
    overrides = {
        "name": col("name"),
        "shortName": col("short_name"),
        "description": lit(""),
        "id": col("element_id"),
    }
    elements = joined.withColumn(
        "document", documents.with_json_fields(map_from_entries("defaults"), overrides)
    )
    return elements.select(
        "sheet_row",
        "record_no",
        "element_id",
        "name",
        "short_name",
        *_serialize_document("document"),
    )


def patches(sheet: DataFrame, category_combos: DataFrame) -> DataFrame:
    """Build a patch request for each sheet row's element. Fields that are blank in the sheet are omitted."""
    body_expr = """struct(
        element_id AS id, name, short_name AS shortName, dataset_id AS dataSet, category_combo AS categoryCombo
    )"""
    return with_category_combos(
        sheet.filter("element_id IS NOT NULL"), category_combos
    ).selectExpr(
        "sheet_row",
        "category_combo",
        "element_id",
        "name",
        "short_name",
        "dataset_id AS data_set",
        f"'{ELEMENT_PATH}' || element_id AS path",
        f"to_json({body_expr}, map('ignoreNullFields', 'true')) AS body",
    )


def _select_memberships(sheet: DataFrame) -> DataFrame:
    return sheet.selectExpr(
        "dataset_id AS data_set", "element_id AS data_element"
    ).filter("data_set IS NOT NULL")


def rewrite_datasets(sheet: DataFrame, metadata_docs: DataFrame) -> DataFrame:
    """Replace the members of each dataset document with the sheet's elements, preserving all other fields."""
    members = (
        _select_memberships(sheet)
        .groupBy("data_set")
        .agg(sort_array(collect_set("data_element")).alias("member_ids"))
    )
    dataset_elements = expr(
        "transform(member_ids, it -> struct(struct(it AS id) AS dataElement, struct(data_set AS id) AS dataSet))"
    )
    return (
        members.join(parse_documents(metadata_docs, "dataSet", "data_set"), "data_set")
        .filter("document IS NOT NULL")
        .withColumn(
            "document",
            documents.with_json_fields(
                col("document"), {"dataSetElements": dataset_elements}
            ),
        )
        .select("data_set", "member_ids", *_serialize_document("document"))
    )


def find_unusable_datasets(sheet: DataFrame, metadata_docs: DataFrame) -> DataFrame:
    """Return the sheet's datasets that cannot be rewritten, with ``problem`` set to ``missing`` or ``unreadable``."""
    server_datasets = metadata_docs.filter("kind = 'dataSet'").select(
        col("doc_id").alias("data_set"),
        documents.is_valid_json_object("body").alias("readable"),
    )
    return (
        _select_memberships(sheet)
        .select("data_set")
        .distinct()
        .join(server_datasets, "data_set", "left")
        .filter("readable IS NOT TRUE")
        .selectExpr(
            "data_set", "IF(readable IS NULL, 'missing', 'unreadable') AS problem"
        )
    )


def detect_element_drift(
    sheet: DataFrame, category_combos: DataFrame, metadata_docs: DataFrame
) -> DataFrame:
    """Return the fields in which each server element differs from its last patch in the sheet."""
    last_patch = F.max(
        struct("sheet_row", "category_combo", "name", "short_name")
    ).alias("patch")
    expected = patches(sheet, category_combos).groupBy("element_id").agg(last_patch)

    def build_diff(field: str, sheet_value: Column, server_value: Column) -> Column:
        values = sheet_value.alias("sheet_value"), server_value.alias("server_value")
        return struct(lit(field).alias("field"), *values)

    document = col("document")
    patch = col("patch")
    null_string = lit(None).cast("string")
    fields = array(
        build_diff("name", patch["name"], documents.unquote_json(document["name"])),
        build_diff(
            "shortName", patch.short_name, documents.unquote_json(document["shortName"])
        ),
        build_diff("categoryCombo", patch.category_combo, category_combo_id()),
    )
    mismatches = F.filter(
        fields,
        lambda diff: diff.sheet_value.isNotNull()
        & ~diff.sheet_value.eqNullSafe(diff.server_value),
    )
    diffs = when(
        document.isNull(), array(build_diff("document", null_string, null_string))
    ).otherwise(mismatches)
    server_elements = parse_documents(metadata_docs, "dataElement", "element_id")
    return expected.join(server_elements, "element_id", "left").select(
        "element_id", inline(diffs)
    )


def diff_memberships(sheet: DataFrame, metadata_docs: DataFrame) -> DataFrame:
    """Classify each dataset and element pair as added, removed or kept by the dataset rewrite."""
    valid_datasets = parse_documents(metadata_docs, "dataSet", "data_set").filter(
        "document IS NOT NULL"
    )
    old_members = valid_datasets.join(
        _select_memberships(sheet), "data_set", "left_semi"
    )
    old_members = old_members.select("data_set", explode(member_ids()), lit("removed"))
    new_members = (
        _select_memberships(sheet)
        .join(valid_datasets, "data_set", "left_semi")
        .withColumn("change", lit("added"))
    )
    return (
        new_members.union(old_members)
        .filter("data_element IS NOT NULL")
        .groupBy("data_set", "data_element")
        .agg(expr("IF(min(change) = max(change), min(change), 'kept') AS change"))
    )
