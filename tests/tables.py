"""Small input tables for tests. All data is synthetic, including the malformed text."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallybridge.sources import schemas

MARCH, APRIL = date(2023, 3, 1), date(2023, 4, 1)
LANDED_AT = datetime(2023, 5, 2)
OK = '{"status":"OK"}'

Tables = dict[str, list[dict]]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema, filling missing fields with null."""
    columns = (schemas.VIEW_SCHEMAS | schemas.TABLE_SCHEMAS)[name]
    columns = columns.replace(
        "ARRAY<STRUCT<name: STRING>>", "STRUCT(name STRING)[]"
    ).replace("_NTZ", "")
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE declared ({columns})")
    return pa.Table.from_pylist(rows, pa.table(connection.sql("FROM declared")).schema)


def write(data_dir: Path, tables: Tables) -> str:
    """Write every input table as two Parquet files. Tables not provided are written empty."""
    for name in schemas.VIEW_SCHEMAS | schemas.TABLE_SCHEMAS:
        table = to_arrow_table(name, tables.get(name, []))
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        pq.write_table(table[: len(table) // 2], path / "first.parquet")
        pq.write_table(table[len(table) // 2 :], path / "second.parquet")
    return str(data_dir)


def make_rows(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row)) | constants for row in rows]


def make_ancestors(district: str | None) -> list[dict]:
    return [
        {"name": name} for name in ("Land", "Province", "Region", "County", district)
    ]


def make_worked_example() -> Tables:
    """Build a month of input data small enough to verify by hand."""
    return {
        "element_map": make_rows(
            "sheet_row db_view db_column element_id dataset_id dataset_name name short_name is_new disaggregation",
            (
                2,
                "ward_visits",
                "kits_issued",
                "el1",
                "ds1",
                "Community",
                "Kits",
                "Kit",
                None,
                "Sex and Age Group",
            ),
            (
                3,
                "ward_visits",
                "avg_minutes",
                "el2",
                "ds1",
                "Community",
                "Minutes",
                "Min",
                "new",
                "Age Group, Sex",
            ),
            (
                4,
                "district_referrals",
                "n_issued",
                "el3",
                "ds2",
                "Referrals",
                "Referred",
                None,
                "new",
                None,
            ),
            (
                5,
                "area_supervision",
                "n_workers",
                "el4",
                "ds2",
                "Referrals",
                "Workers",
                "Wor",
                None,
                "Cadre",
            ),
            (
                6,
                "ward_visits",
                None,
                "el5",
                "ds1",
                "Community",
                "Manual",
                "Man",
                None,
                None,
            ),
        ),
        "org_units": make_rows(
            "org_unit lookup level ancestors",
            ("dist1", "North", 5, []),
            ("area1", "area-01", 7, make_ancestors("North")),
            ("ward1", "Mji", 8, make_ancestors("North")),
            ("ward2", "Mji", 8, make_ancestors("South")),
            ("zone1", "East", 6, make_ancestors("North")),
        ),
        "option_combos": make_rows(
            "category_option_combo combo category_combo",
            ("oc0", "default", "cc0"),
            ("oc1", "Female, 15-19 years", "cc1"),
            ("oc2", "1st Trimester", "cc2"),
        ),
        "category_combos": make_rows(
            "category_combo combo_name",
            ("cc0", "default"),
            ("cc1", "Age Group and Sex"),
        ),
        "element_template": [
            {"record_no": 1, "body": '{"name":"placeholder","valueType":"INTEGER"}'}
        ],
        "metadata_docs": [
            {
                "doc_id": "ds1",
                "kind": "dataSet",
                "body": '{"id":"ds1","periodType":"Monthly"}',
            }
        ],
        "ward_visits": make_rows(
            "district shehia reported_month disaggregation_value kits_issued avg_minutes",
            ("North", "Mji", APRIL, "15 to 19 Years, Female", "4", 3.7),
            ("North", "Mji", APRIL, "Female, 15-19 years", "4", 3.2),
            ("South", "Mji", APRIL, None, "0", -2.9),
            ("South", "Mji", APRIL, "1 trimester", "abc", None),
            ("West", "Mji", APRIL, None, "7", 1.0),
            ("North", None, APRIL, None, "8", 1.0),
            ("North", "Mji", MARCH, None, "9", 1.0),
            landed_at=LANDED_AT,
        ),
        "district_referrals": make_rows(
            "district issued_month n_issued",
            ("North", APRIL, 5),
            ("East", APRIL, 6),
            landed_at=LANDED_AT,
        ),
        "area_supervision": make_rows(
            "supervisory_area_uuid district reported_month n_workers",
            ("area-01", "North", APRIL, 2),
            landed_at=LANDED_AT,
        ),
        "upload_receipts": make_rows(
            "receipt_id data_set org_unit http_status body",
            (1, "ds1", "ward1", 200, OK),
            (2, "ds1", "ward2", 200, '{"status":"WARNING"}'),
            (3, "ds2", "area1", 500, OK),
            period="202304",
            sent_at=datetime(2023, 5, 4, 8, 30),
        ),
    }


_DISTRICTS = ["North", "North", "North", "South", "NA", "A.B", "A", "north ", "", None]
_WARDS = ["Mji", "Mji", "Mji", "Mjí", "Mjii", "B.C", "C", " mji", "", None]
_MONTHS = [
    date(2022, 11, 1),
    date(2023, 1, 1),
    MARCH,
    APRIL,
    APRIL,
    APRIL,
    date(2023, 8, 1),
    date(2023, 4, 15),
    None,
]
_MONTH_TEXTS = [
    "2023-04-01",
    "2023-04-01T00:00:00+03:00",
    "2023-03-01 23:00",
    "2023-13-01",
    " 2023-04-01",
    "",
    None,
]
_CATEGORY_COMBOS = [
    "default",
    "Female, 15-19 years",
    "15 to 19 Years, FEMALE",
    "1st Trimester",
    "Male",
    "Male, Male",
    " ,x",
]
_LABELS = [
    *_CATEGORY_COMBOS,
    "Default",
    "Male, default",
    "1 trimester, Male",
    "Œdème ",
    ",",
    "",
    None,
    None,
    None,
    None,
]
_NUMERIC_TEXTS = [
    "4",
    "4.9",
    " -7 ",
    "+.5",
    "1e3",
    "1e19",
    "9007199254740993",
    "-9223372036854775808",
    "1d",
    "٣",
    "NA",
]
_NUMERIC_TEXTS += ["null", "", " ", 'a,"b"\r\n\\', "\t1", "12\n", None, None]
_DOUBLES = [
    0.0,
    3.7,
    -2.9,
    2.0**63,
    -(2.0**63),
    1.2345678901234568e18,
    float("nan"),
    float("inf"),
    None,
]
_COUNTS = [0, 1, 2, 2, 3, 5, 40, -1, None]
_ORG_UNITS = ["w1", "w1", "w1", "w2", "w3", "d1", "a1", "loop1", "stray", "gone"]
_PERIODS = [
    "202204",
    "202212",
    "202301",
    "202302",
    "202303",
    "202304",
    "202304",
    "2023Q1",
    "202313",
    "a/b=%",
    "",
]
_RESPONSE_BODIES = [
    OK,
    OK,
    OK,
    OK,
    ' { "status" : "O\\u004b" } ',
    OK + "x",
    OK + OK,
    OK[:-1],
    "{'status':'OK'}",
    f"[{OK}]",
]
_RESPONSE_BODIES += [
    '{"status":"ok"}',
    '{"Status":"OK"}',
    '{"status":1}',
    '{"status":["OK"]}',
    "null",
    "",
    "<html>",
    None,
]
_RESPONSE_BODIES += [
    '{"status":"OK","response":{"importCount":{"imported":9007199254740993,"updated":"2","ignored":1.5}}}',
    '{"response":{"status":"OK","importCount":3,"conflicts":{"object":"e1"}}}',
    '{"status":"WARNING","response":{"conflicts":[{"object":"e1","errorCode":"V1"},{"object":"e1","errorCode":"V1"}]}}',
    '{"status":null,"response":{"conflicts":[ {}, null, 3, "x", {"object":null,"errorCode":"V1"}]}}',
]


def make_edge_case_tables(seed: int) -> Tables:
    """Generate tables with many nulls, duplicates, ties, key collisions, cycles and extreme values."""
    rng = random.Random(seed)
    # These timestamps straddle a DST transition, the start of a weekly run and the end of a 14-day waiting period.
    base_times = [
        datetime(2023, 3, 12, 2),
        datetime(2023, 5, 4, 8, 28),
        datetime(2023, 5, 18, 8, 28),
        datetime(2023, 10, 5),
    ]
    offsets = [
        timedelta(seconds=seconds)
        for seconds in (0, 0.000001, 120, 1800, 3600.000001, 5400, 86400)
    ]
    timestamps = [base_time + offset for base_time in base_times for offset in offsets]

    def generate_rows(
        n_rows: int, key: tuple[str, ...] = (), **choices: list
    ) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(n_rows)
        ]
        if key:
            rows = list(
                {tuple(row[name] for name in key): row for row in rows}.values()
            )
        rows += rng.choices(rows, k=n_rows // 5)
        return rng.sample(rows, len(rows))

    def make_count_choices(*names: str) -> dict[str, list]:
        return dict.fromkeys(names, _COUNTS)

    common_choices = {
        "district": _DISTRICTS,
        "disaggregation_value": _LABELS,
        "landed_at": timestamps,
    }
    return _make_edge_case_metadata() | {
        "ward_visits": generate_rows(
            700,
            **common_choices,
            **make_count_choices("n_screened", "n_positive", "n_treated", "n_dropouts"),
            shehia=_WARDS,
            reported_month=_MONTHS,
            n_visits=[*_COUNTS, 2**63 - 1],
            avg_minutes=_DOUBLES,
            kits_issued=_NUMERIC_TEXTS,
            stocked_out=[True, False, None],
            remark=_NUMERIC_TEXTS,
        ),
        "ward_antenatal": generate_rows(
            400,
            **common_choices,
            **make_count_choices(
                "n_pregnancies", "n_visits", "n_birth_plans", "drop_rank"
            ),
            shehia=_WARDS,
            reported_month=_MONTH_TEXTS,
            iron_packs=[Decimal("-0.50"), Decimal("2.99"), None],
        ),
        "area_supervision": generate_rows(
            60,
            **make_count_choices("n_workers", "n_supervised"),
            supervisory_area_uuid=["area-01", "North", "North.Mji", "lost", None],
            district=_DISTRICTS,
            reported_month=_MONTHS,
            meeting_held=[True, None],
            quality_score=_DOUBLES,
            landed_at=timestamps,
        ),
        "district_referrals": generate_rows(
            150,
            **common_choices,
            **make_count_choices("n_issued", "n_completed"),
            issued_month=_MONTHS,
            median_days=_DOUBLES,
        ),
        "upload_receipts": generate_rows(
            500,
            key=("receipt_id",),
            receipt_id=list(range(-50, 5000)),
            data_set=["s1", "s1", "s1", "s2", "é"],
            org_unit=_ORG_UNITS,
            period=["202304"] * 9 + _PERIODS,
            sent_at=timestamps,
            elapsed_ms=_COUNTS,
            http_status=[200, 500, None],
            body=_RESPONSE_BODIES,
        ),
        "server_values": generate_rows(
            1200,
            key=tuple(schemas.CELL_KEY_COLUMNS),
            org_unit=_ORG_UNITS,
            period=_PERIODS,
            data_element=["e1", "e2", "e3", "e6", "hand", "gone"],
            category_option_combo=["c0", "c1", "c5", "c6", "gone"],
            value=[*_COUNTS, *_COUNTS, 2**63 - 1, -(2**53) - 1],
            last_updated=timestamps,
        ),
    }


def _make_edge_case_metadata() -> Tables:
    dataset_elements = [
        {"dataElement": {"id": element_id}} for element_id in ("e1", "e1", "old", None)
    ]
    passthrough_fields = {
        "version": 2**70,
        "code": None,
        "days": 7.5,
        "deep": [1, None, {"dataSetElements": "é\n"}],
    }
    return {
        "org_units": make_rows(
            "org_unit lookup level parent_id ancestors",
            ("root", "Land", 1, None, []),
            ("p1", "Province", 2, "root", [{"name": "Land"}]),
            ("p2", "Province", 2, "root", [{"name": None}]),
            ("d1", "North", 5, "p1", []),
            ("d2", "NA", 5, "p1", make_ancestors("X")),
            ("a1", "area-01", 7, "d1", make_ancestors("North")),
            ("a2", "North", 7, "d1", make_ancestors("North")),
            ("w1", "Mji", 8, "a1", make_ancestors("North")),
            ("W1", "Mji", 8, "a1", make_ancestors("North")),
            ("w2", "Mji", 8, "a2", make_ancestors("South")),
            ("w3", "Mjí", 8, "a1", make_ancestors("North")),
            ("w4", "C", 8, "a1", make_ancestors("A.B")),
            ("w5", "B.C", 8, "a1", make_ancestors("A")),
            ("w6", "Mji", 8, "a1", make_ancestors(None)),
            ("w7", "Mji", 8, "loop1", [None]),
            ("w8", "", 8, "stray", make_ancestors("")),
            ("loop1", "Loop", 9, "loop2", make_ancestors("South")),
            ("loop2", "Loop", 9, "loop1", []),
            ("self", "Self", 1, "self", []),
            ("stray", "Stray", 6, "gone", make_ancestors("North")),
        ),
        "option_combos": [
            {
                "category_option_combo": f"c{i}",
                "combo": combo,
                "category_combo": f"k{i % 3}",
            }
            for i, combo in enumerate(_CATEGORY_COMBOS)
        ],
        "category_combos": make_rows(
            "category_combo combo_name",
            ("k0", "default"),
            ("k1", "Age and Sex"),
            ("k2", "Sex , Age"),
            ("k3", "Island"),
        ),
        "element_map": make_rows(
            "sheet_row db_view db_column element_id dataset_id dataset_name name short_name is_new disaggregation",
            (
                1,
                "ward_visits",
                "n_visits",
                "e0",
                "s2",
                "Early",
                "Old",
                None,
                None,
                None,
            ),
            (
                2,
                "ward_visits",
                "n_visits",
                "e1",
                "s1",
                "First",
                'Say "hi"',
                "Hi",
                "new",
                "Sex and Age",
            ),
            (
                3,
                "ward_visits",
                "n_visits",
                "e1",
                "s1",
                "100% second",
                "Again",
                None,
                "new",
                None,
            ),
            (
                4,
                "ward_visits",
                "n_screened",
                "e2",
                "s1",
                None,
                None,
                None,
                "New",
                "Island",
            ),
            (
                5,
                "ward_visits",
                "n_positive",
                "e3",
                "s1",
                None,
                "Positive",
                "Pos",
                None,
                "",
            ),
            (
                6,
                "ward_visits",
                "n_treated",
                "e3",
                "s1",
                None,
                "Positive",
                "Pos",
                None,
                "Sex,Age",
            ),
            (7, "ward_visits", "avg_minutes", "e4", "s2", None, None, None, None, None),
            (
                8,
                "ward_visits",
                "kits_issued",
                "e'5\\\"",
                "é",
                None,
                None,
                None,
                None,
                None,
            ),
            (9, "ward_visits", "remark", "", "", "", "", "", "new", None),
            (10, "ward_visits", "n_dropouts", "e6", "s1", None, None, None, None, None),
            (
                11,
                "ward_visits",
                "stocked_out",
                "e7",
                "s2",
                None,
                None,
                None,
                None,
                None,
            ),
            (
                12,
                "ward_visits",
                "stocked_out",
                None,
                "s2",
                "Unused",
                None,
                None,
                "new",
                None,
            ),
            (13, "ward_visits", "N_Visits", "e8", "s1", None, None, None, None, None),
            (14, "ward_visits", "district", "e9", "s1", None, None, None, None, None),
            (
                15,
                "ward_antenatal",
                "n_visits",
                "e1",
                "s2",
                None,
                "Shared",
                None,
                None,
                None,
            ),
            (
                16,
                "ward_antenatal",
                "iron_packs",
                "e10",
                "s2",
                None,
                None,
                None,
                None,
                None,
            ),
            (
                17,
                "area_supervision",
                "n_workers",
                "e1",
                "s1",
                None,
                "Shared",
                "Sh",
                None,
                "Age,Sex",
            ),
            (
                18,
                "district_referrals",
                "median_days",
                "e11",
                "s3",
                None,
                None,
                None,
                None,
                None,
            ),
            (19, "org_units", "level", "e12", "s3", None, None, None, None, None),
            (20, None, "dropped", "e13", None, None, None, None, None, None),
            (21, None, None, "hand", "s1", "By hand", None, None, None, None),
            (22, None, None, None, "bare", None, None, None, None, None),
            (23,),
        ),
        "element_template": make_rows(
            "record_no body",
            (
                1,
                json.dumps(
                    {
                        "id": None,
                        "name": 1,
                        "is_new": "x",
                        "short_name": "stays",
                        "formName": None,
                    }
                    | passthrough_fields
                ),
            ),
            (2, "{}"),
            (3, "[]"),
            (4, '{"name":'),
        ),
        "metadata_docs": make_rows(
            "doc_id kind body",
            (
                "s1",
                "dataSet",
                json.dumps(
                    {"id": "s1", "dataSetElements": [*dataset_elements, {}, None, 3]}
                    | passthrough_fields
                ),
            ),
            ("s2", "dataSet", "{}"),
            ("s3", "dataSet", '{"id":"s3"} and more'),
            ("bare", "dataSet", json.dumps({"dataSetElements": dataset_elements})),
            ("é", "dataElement", "{}"),
            (
                "e1",
                "dataElement",
                '{"name":"Shared","shortName":"sh","categoryCombo":{"id":"k1"}}',
            ),
            ("e2", "dataElement", '{"name":"Anything","categoryCombo":"k3"}'),
            ("e3", "dataElement", '{"name":null,"categoryCombo":{"id":"k2"}}'),
            ("e4", "dataElement", "[]"),
        ),
    }
