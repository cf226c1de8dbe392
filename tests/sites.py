"""Helpers for testing an incremental job that reads from a landing directory."""

import pyarrow.parquet as pq
from tallybridge.sources import schemas
from tests import tables

STREAMED_TABLES = [*schemas.VIEW_SCHEMAS, "upload_receipts"]


def stop(*_, **__):
    raise InterruptedError


def make_late_visit(**overrides):
    (march_visit,) = [
        row
        for row in tables.make_worked_example()["ward_visits"]
        if row["reported_month"] == tables.MARCH
    ]
    return {
        "ward_visits": [
            march_visit | {"landed_at": tables.LANDED_AT.replace(year=2024)} | overrides
        ]
    }


def make_mapping_sheet(*rows, without=()):
    """Return the example mappings minus the columns in `without`, appending (view, column, element, dataset) rows."""
    base_rows = [
        row
        for row in tables.make_worked_example()["element_map"]
        if row["db_column"] not in without
    ]
    numbered_rows = ((sheet_row, *row) for sheet_row, row in enumerate(rows, 100))
    return base_rows + tables.make_rows(
        "sheet_row db_view db_column element_id dataset_id", *numbered_rows
    )
