"""Fetch lookup tables and documents from the server, so that a run never uses a stale export."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, inline, lit, when

from tallybridge.delivery.dispatch import Courier
from tallybridge.delivery.receipt_log import ReceiptLog
from tallybridge.functions.documents import parse_json_fields, is_valid_json_object
from tallybridge.operators.dimensions import OrgLevels
from tallybridge.operators.scaling import checkpoint_with_stats
from tallybridge.session import run_concurrently, create_scratch_dir
from tallybridge.sources import exports
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.exports import ListEndpoint

log = logging.getLogger(__name__)

DATASET_PATH = "/api/dataSets/"

_IS_HTTP_SUCCESS = "http_status BETWEEN 200 AND 299"


class IncompleteFetchError(RuntimeError):
    """The server returned an incomplete list. Continuing would silently drop data for the missing entries."""


@dataclass(frozen=True)
class Server:
    """Fetches server resources through a request dispatcher. Executors fetch list pages in parallel."""

    spark: SparkSession
    courier: Courier
    page_size: int = 5_000

    def org_units(self, levels: OrgLevels = OrgLevels()) -> DataFrame:
        """Fetch the org units at the reporting levels."""
        return self._list(
            exports.ORG_UNITS, f"&filter=level:in:[{','.join(map(str, levels))}]"
        )

    def option_combos(self) -> DataFrame:
        return self._list(exports.OPTION_COMBOS)

    def category_combos(self) -> DataFrame:
        return self._list(exports.CATEGORY_COMBOS)

    def with_lookups(self, catalog: Catalog) -> Catalog:
        """Return the catalog with the server's current org units and option combos."""
        org_units, option_combos = run_concurrently(
            self.spark, [self.org_units, self.option_combos]
        )
        return catalog.with_tables(org_units=org_units, option_combos=option_combos)

    def datasets(self, sheet_df: DataFrame) -> DataFrame:
        """Fetch each dataset in the mapping sheet, returning its ``doc_id``, ``outcome`` and ``body``.

        The outcome is ``fetched``, ``missing`` (HTTP 404) or ``unreadable`` (invalid body or any other failure).
        Only fetched datasets have a body.
        """
        dataset_ids_df = sheet_df.selectExpr("dataset_id AS doc_id").dropna().distinct()
        responses_df = self._get(
            dataset_ids_df.withColumn("path", concat(lit(DATASET_PATH), "doc_id"))
        )
        valid_body = when(
            expr(_IS_HTTP_SUCCESS) & is_valid_json_object("body"), col("body")
        )
        outcome_expr = "CASE WHEN http_status = 404 THEN 'missing' WHEN body IS NULL THEN 'unreadable' ELSE 'fetched' END"
        fetched = checkpoint_with_stats(
            responses_df.withColumn("body", valid_body).selectExpr(
                "doc_id", f"{outcome_expr} AS outcome", "body"
            ),
            n_unusable=expr("count_if(body IS NULL)"),
        )
        if n_unusable := fetched.totals["n_unusable"]:
            log.warning(
                "%d of %d datasets are missing or unreadable on the server",
                n_unusable,
                fetched.n_rows,
            )
        return fetched.rows

    def _list(self, endpoint: ListEndpoint, query_filter: str = "") -> DataFrame:
        """Fetch all entries from a list endpoint. Every page must report the same total as the first.

        A server without pagination omits the pager and returns the full list in a single response.
        """
        path = f"/api/{endpoint.member}?fields={endpoint.fields}{query_filter}&order=id:asc&pageSize={self.page_size}&page="

        def fetch_pages(first_page: int, last_page: int) -> DataFrame:
            responses_df = self._get(
                self.spark.range(first_page, last_page + 1).select(
                    concat(lit(path), "id").alias("path")
                )
            )
            parsed_page = parse_json_fields(
                "body",
                "pager: STRUCT<total: BIGINT, pageCount: BIGINT>",
                endpoint.declaration,
            )
            return responses_df.select(
                inline(array(when(expr(_IS_HTTP_SUCCESS), parsed_page)))
            )

        pages_df = fetch_pages(1, 1)
        pager, has_list = pages_df.select(
            "pager", col(endpoint.member).isNotNull()
        ).first()
        is_readable = None not in pager if pager else has_list
        if not is_readable:
            raise IncompleteFetchError(
                f"The server gave no readable first page of {endpoint.member}"
            )
        if pager and pager.pageCount > 1:
            pages_df = pages_df.union(
                fetch_pages(2, pager.pageCount).filter(
                    col("pager.total") == pager.total
                )
            )
        entries = endpoint.entries(pages_df)
        entries = checkpoint_with_stats(
            entries.dropna(subset=entries.columns[0]).dropDuplicates(
                entries.columns[:1]
            )
        )
        if pager and entries.n_rows != pager.total:
            raise IncompleteFetchError(
                f"{entries.n_rows} of the server's {pager.total} {endpoint.member} could be fetched"
            )
        return entries.rows

    def _get(self, paths_df: DataFrame) -> DataFrame:
        requests_df = paths_df.selectExpr(
            "*", "'GET' AS method", "string(NULL) AS body"
        )
        return self.courier.deliver(
            requests_df,
            ReceiptLog(self.spark, create_scratch_dir(self.spark, "replies")),
            ["path"],
        )
