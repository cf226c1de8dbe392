"""Seed a new server from an existing server's exports, in dependency order."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    expr,
    lit,
    map_contains_key,
    struct,
    to_json,
    when,
)

from tallybridge.delivery.dispatch import Courier
from tallybridge.delivery.metadata_sync import IS_REJECTED, bundles
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.functions.documents import map_to_json_object, with_json_fields
from tallybridge.operators import hierarchy, metadata
from tallybridge.operators.cells import deduplicate_server_cells
from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats
from tallybridge.session import checkpoint, run_concurrently, create_scratch_dir
from tallybridge.sources.catalog import Catalog

log = logging.getLogger(__name__)

VALUES_PATH = "/api/dataValueSets"

# The JSON key under which a request lists each kind of item.
_COLLECTION_BY_KIND = {
    "categoryCombo": "categoryCombos",
    "optionCombo": "categoryOptionCombos",
    "orgUnit": "organisationUnits",
    "dataElement": "dataElements",
    "dataSet": "dataSets",
    "value": "dataValues",
}
_DATA_VALUE_JSON_EXPR = """to_json(struct(
    data_element AS dataElement, period, item_id AS orgUnit, category_option_combo AS categoryOptionCombo, value
))"""


def seed_server(
    catalog: Catalog, dispatcher: Courier, receipt_log: ReceiptLog
) -> DataFrame:
    """Send all loadable items in dependency order, and return every item with its ``wave``.

    An item's wave is one more than the highest wave among its dependencies. The wave is null, and the
    item is skipped, if its document is malformed or a dependency is missing, skipped or circular.
    The run aborts if any request in a wave is rejected. Seeding is idempotent, so it is safe to rerun.
    """
    items = checkpoint_with_stats(
        _build_seed_items(catalog),
        n_held_back=expr("count_if(wave IS NULL)"),
        waves=collect_set("wave"),
    )
    if n_skipped := items.totals["n_held_back"]:
        log.warning(
            "%d of %d items cannot be loaded and are held back", n_skipped, items.n_rows
        )
    documents = items.rows.filter("wave IS NOT NULL").selectExpr(
        "string(wave) AS wave",
        "kind AS member",
        "item_id AS target_id",
        f"coalesce(body, {_DATA_VALUE_JSON_EXPR}) AS body",
    )
    requests = bundles(
        documents.replace(_COLLECTION_BY_KIND, subset="member"), col("member")
    ).drop("target_ids")
    requests = requests.withColumn(
        "path", expr(f"IF(member = 'dataValues', '{VALUES_PATH}', path)")
    )
    staging_path = f"{create_scratch_dir(catalog.spark, 'outbox')}/waves"
    requests.write.parquet(staging_path, partitionBy="wave")
    requests = catalog.spark.read.schema(requests.schema).parquet(staging_path)
    for wave in sorted(items.totals["waves"]):
        if (
            rejected := dispatcher.deliver(
                requests.filter(f"wave = '{wave}'"), receipt_log, ["body"]
            )
            .filter(IS_REJECTED)
            .first()
        ):
            raise RuntimeError(
                f"Wave {wave} was not accepted; see receipt {rejected.receipt_id} in {receipt_log.path}"
            )
    return items.rows.select(
        "kind",
        "item_id",
        "period",
        "data_element",
        "category_option_combo",
        "value",
        "wave",
    )


def _build_seed_items(catalog: Catalog) -> DataFrame:
    """Return each item's ``kind``, ``item_id`` and ``wave``, plus its ``body`` or, for a data value, its cell columns."""
    category_combos = catalog["category_combos"].selectExpr(
        "category_combo AS item_id",
        "1 AS wave",
        "to_json(struct(category_combo AS id, combo_name AS name)) AS body",
    )

    def build_option_combos() -> DataFrame:
        combos = catalog["option_combos"].selectExpr(
            "category_option_combo AS item_id", "combo", "category_combo"
        )
        body = _build_json_document(
            col("combo").alias("name"),
            _build_id_reference("category_combo").alias("categoryCombo"),
        )
        combos = _schedule_after_dependency(
            combos.withColumns({"wave": lit(1), "body": body}),
            "category_combo",
            category_combos,
        )
        return checkpoint(combos.select(category_combos.columns))

    def build_org_units() -> DataFrame:
        units = catalog["org_units"]
        depths = hierarchy.traverse_ancestors(units, "level").selectExpr(
            "org_unit", "IF(ending = 'root', size(ids), NULL) AS wave"
        )
        body = _build_json_document(
            col("lookup").alias("name"),
            col("level"),
            _build_id_reference("parent_id").alias("parent"),
        )
        units = units.join(depths, "org_unit").withColumnRenamed("org_unit", "item_id")
        return checkpoint(units.select("item_id", "wave", body.alias("body")))

    def load_documents(kind: str) -> DataFrame:
        """Load exported documents unchanged, except that a missing ``id`` is filled from ``item_id``."""
        document = col("document")
        body_with_id = map_to_json_object(
            with_json_fields(document, {"id": col("item_id")})
        )
        body = when(map_contains_key(document, "id"), col("body")).otherwise(
            body_with_id
        )
        parsed = metadata.parse_documents(
            catalog["metadata_docs"], kind, "item_id", "body"
        )
        return parsed.withColumns({"wave": when(document.isNotNull(), 1), "body": body})

    def build_data_elements() -> DataFrame:
        elements = load_documents("dataElement").withColumn(
            "category_combo", metadata.category_combo_id()
        )
        return checkpoint(
            _schedule_after_dependency(
                elements, "category_combo", category_combos
            ).select(category_combos.columns)
        )

    combos, units, data_elements = run_concurrently(
        catalog.spark, [build_option_combos, build_org_units, build_data_elements]
    )
    data_sets = checkpoint(load_documents("dataSet"))
    members = data_sets.select(
        "item_id", "wave", explode_outer(metadata.member_ids()).alias("data_element")
    )
    data_set_waves = _schedule_after_dependency(
        members, "data_element", data_elements
    ).groupBy("item_id")
    data_set_waves = data_set_waves.agg(
        expr("IF(count(wave) = count(*), max(wave), NULL) AS wave")
    )
    values = deduplicate_server_cells(
        catalog["server_values"].filter("value IS NOT NULL")
    ).withColumn("wave", lit(1))
    for foreign_key, dependencies in {
        "org_unit": units,
        "data_element": data_elements,
        "category_option_combo": combos,
    }.items():
        values = _schedule_after_dependency(values, foreign_key, dependencies)
    items_by_kind = {
        "categoryCombo": category_combos,
        "optionCombo": combos,
        "orgUnit": units,
        "dataElement": data_elements,
        "dataSet": data_sets.select("item_id", "body").join(data_set_waves, "item_id"),
        "value": values.withColumnRenamed("org_unit", "item_id"),
    }
    dfs = (df.withColumn("kind", lit(kind)) for kind, df in items_by_kind.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _schedule_after_dependency(
    items: DataFrame, foreign_key: str, dependencies: DataFrame
) -> DataFrame:
    """Move each item's ``wave`` after that of the dependency referenced by ``foreign_key``, if any."""
    joined = lookup_join(
        items,
        dependencies.selectExpr(f"item_id AS {foreign_key}", "wave AS needed_wave"),
        [foreign_key],
        "left",
    )
    wave_expr = "IF(wave + needed_wave IS NULL, NULL, greatest(wave, needed_wave + 1))"
    return joined.withColumn(
        "wave", expr(f"IF({foreign_key} IS NULL, wave, {wave_expr})")
    ).drop("needed_wave")


def _build_json_document(*fields: Column) -> Column:
    return to_json(
        struct(col("item_id").alias("id"), *fields), {"ignoreNullFields": "true"}
    )


def _build_id_reference(column: str) -> Column:
    return expr(f"IF({column} IS NULL, NULL, struct({column} AS id))")
