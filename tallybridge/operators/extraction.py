"""Extract one month of data to staging so that downstream steps never re-query the source."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallybridge.functions.periods import parse_month
from tallybridge.operators.mapping import get_mapped_view_names
from tallybridge.session import run_concurrently, empty_dataframe
from tallybridge.sources.staging import Staging
from tallybridge.sources.views import View, ViewSource

log = logging.getLogger(__name__)


def extract_month(
    source: ViewSource, mapping: DataFrame, month: date | str, staging: Staging
) -> dict[str, View | None]:
    """Stage one month of every mapped view, along with a snapshot of the mapping.

    Returns each view as read back from its staged files, or None if it is missing from the source.
    """
    month = parse_month(month)

    def extract_view(name: str) -> View | None:
        view = source.view(name)
        if view is None:
            log.warning(
                "The mapping names the view %r, which the source does not have", name
            )
            return None
        staging.stage(view.extract(month), [month])
        return staging.view(name, [month])

    view_names = get_mapped_view_names(mapping)
    snapshot_mapping = partial(staging.snapshot_mapping, mapping, month)
    _, *staged_views = run_concurrently(
        staging.spark,
        [snapshot_mapping, *(partial(extract_view, name) for name in view_names)],
    )
    return dict(zip(view_names, staged_views))


def describe_extracts(
    spark: SparkSession, extracts: dict[str, View | None]
) -> DataFrame:
    """Return one row per view with whether it was found, its row count and its column names."""

    def describe_view(name: str, view: View | None) -> DataFrame:
        if view is None:
            return spark.range(1, numPartitions=1).select(
                lit(name), lit(False), lit(None), lit(None)
            )
        return view.rows.select(
            lit(name), lit(True), count("*"), lit(view.rows.columns)
        )

    empty_df = empty_dataframe(
        spark,
        "db_view STRING, found BOOLEAN, n_rows BIGINT, column_names ARRAY<STRING>",
    )
    return reduce(
        DataFrame.union,
        (describe_view(name, view) for name, view in extracts.items()),
        empty_df,
    )
