"""Jobs that build, preview and upload element and dataset documents from the mapping sheet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybridge.delivery import metadata_sync, seeding
from tallybridge.delivery.dispatch import Courier
from tallybridge.delivery.fetching import Server
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.functions.labels import category_combo_key, option_combo_key
from tallybridge.operators import metadata
from tallybridge.operators.dimensions import build_org_keys
from tallybridge.quality.audits import with_stored_counts
from tallybridge.session import run_concurrently, create_scratch_dir
from tallybridge.sources import exports
from tallybridge.sources.catalog import Catalog, Inputs


def sync_metadata(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    courier: Courier = Courier(),
    server: Server | None = None,
) -> DataFrame:
    """Create and patch the server's elements, update dataset membership, and return each document or patch sent."""
    output = output or create_scratch_dir(spark, "metadata")
    return metadata_sync.get_sent_documents(
        metadata_sync.sync(Catalog.of(spark, data), output, courier, server)
    )


def fetch_server_metadata(
    spark: SparkSession, data: Inputs, server: Server
) -> DataFrame:
    """Fetch the server metadata that runs need: each lookup entry with its join key, and the mapped datasets."""
    element_map_df = Catalog.of(spark, data)["element_map"]
    org_units_df, option_combos_df, category_combos_df, datasets_df = run_concurrently(
        spark,
        [
            server.org_units,
            server.option_combos,
            server.category_combos,
            lambda: server.datasets(element_map_df),
        ],
    )
    keys_by_resource = {
        exports.ORG_UNITS: build_org_keys(org_units_df).select(
            "org_unit", "lookup_key"
        ),
        exports.OPTION_COMBOS: option_combos_df.select(
            "category_option_combo", option_combo_key("combo")
        ),
        exports.CATEGORY_COMBOS: category_combos_df.select(
            "category_combo", category_combo_key("combo_name")
        ),
    }
    resource_dfs = (
        df.select(lit(resource.member), "*", lit("fetched"), lit(None))
        for resource, df in keys_by_resource.items()
    )
    datasets_df = datasets_df.selectExpr(
        "'dataSets' AS resource",
        "doc_id AS item_id",
        "NULL AS match_key",
        "outcome",
        "body",
    )
    return reduce(DataFrame.union, resource_dfs, datasets_df)


def seed_empty_server(
    spark: SparkSession,
    data: Inputs,
    output: str | None = None,
    courier: Courier = Courier(),
) -> DataFrame:
    """Seed a new server from the exports in waves, and return each item with its wave (null if it was not sent)."""
    receipt_log = ReceiptLog(
        spark, f"{output or create_scratch_dir(spark, 'seed')}/seed_receipts"
    )
    return seeding.seed_server(Catalog.of(spark, data), courier, receipt_log)


def new_element_documents(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build the document that creates each new element."""
    tables = Catalog.of(spark, data)
    return metadata.build_new_elements(
        tables["element_map"], tables["element_template"]
    )


def element_patches(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build the patch that updates each element's names, dataset and category combo."""
    tables = Catalog.of(spark, data)
    return metadata.patches(tables["element_map"], tables["category_combos"])


def replace_dataset_members(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each dataset document with its members replaced by the elements in the mapping sheet."""
    tables = Catalog.of(spark, data)
    return metadata.rewrite_datasets(tables["element_map"], tables["metadata_docs"])


def metadata_drift(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find differences between the server's elements and the mapping sheet."""
    tables = Catalog.of(spark, data)
    return metadata.detect_element_drift(
        tables["element_map"], tables["category_combos"], tables["metadata_docs"]
    )


def dataset_membership_changes(spark: SparkSession, data: Inputs) -> DataFrame:
    """List the elements that a sync would add to or remove from each dataset, with their stored value counts."""
    tables = Catalog.of(spark, data)
    changes_df = metadata.diff_memberships(
        tables["element_map"], tables["metadata_docs"]
    )
    return with_stored_counts(changes_df, tables["server_values"])
