"""Tests for scalar expressions on hand-picked and generated inputs. The malformed strings are synthetic."""

import math
from datetime import date, datetime, time
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallybridge.functions import documents, periods
from tallybridge.functions.expressions import string_array_literal
from tallybridge.functions.labels import category_combo_key, option_combo_key
from tallybridge.functions.numbers import truncate_to_long
from tallybridge.functions.replies import is_accepted, extract_response_status


def evaluate(spark, inputs, expression, data_type=StringType()):
    df = spark.createDataFrame(
        [(value,) for value in inputs], StructType().add("x", data_type)
    )
    return [value for (value,) in df.select(expression).collect()]


def assert_evaluates_to(spark, expression, expected, data_type=StringType()):
    assert (
        dict(zip(expected, evaluate(spark, expected, expression, data_type)))
        == expected
    )


def test_option_combo_keys(spark):
    expected = {
        "Default": "default",
        "default, Male": "male",
        "Male,default": "male",
        "Male, default": ",male",
        "Treatment defaulter, Male": "male,treatment er",
        "Female, 15-19 years": "15-19year,female",
        "15 to 19 Years, Female": "15-19year,female",
        "0-5 months": "0-5mon",
        "0 - 7 days": "0-7day",
        "2-6 weeks": "2-6week",
        "50+ years": "50-year",
        "<5 years": "<5-year",
        "1-4 year": "1-4 year",
        "١-٤ yearé": "١-٤year",
        "1st Trimester": "1_trimester",
        "15-19 years, 2nd trimester": "15-19year,2_trimester",
        "2nd trimester, 15-19 years": "2_trimester",
        "2nd trimester\r x\n, a": "2_trimester,a",
        "b,\ta ,b": "a,b,b",
        "ŒDÈME, 📱, ａ": "œdème,ａ,📱",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, option_combo_key("x"), expected)


def test_category_combo_keys(spark):
    expected = {
        "Sex and Age Group": "age_group,sex",
        "Age Group ,\tSex": "age_group,sex",
        "age group, Sex": "sex,age_group",
        "Sex AND Age": "sex_and_age",
        "Island": ",isl",
        " Sex ": "_sex_",
        "": "",
    }
    assert_evaluates_to(spark, category_combo_key("x"), expected)


def test_strings_truncate_exactly_or_return_null(spark):
    expected = {
        "3.7": 3,
        "-2.9": -2,
        "1e3": 1000,
        ".5": 0,
        "5.": 5,
        " +4 ": 4,
        "0": 0,
        "9007199254740993": 2**53 + 1,
    }
    expected |= {
        "0." + "9" * 60: 0,
        "9" * 18 + "." + "9" * 30: 10**18 - 1,
        "9" * 40 + "e-38": 99,
        "0" * 60 + "7": 7,
    }
    expected |= {
        "0e999999999999": 0,
        "1e-999999999999": 0,
        f"{2**63 - 1}.9": 2**63 - 1,
        f"-{2**63}.9": -(2**63),
    }
    expected |= dict.fromkeys(
        [
            "abc",
            "NaN",
            "inf",
            "1d",
            "1,200",
            "1e19",
            f"{2**63}",
            "٣",
            "",
            ".",
            "-",
            "1\n",
            "\t1",
        ]
    )
    expected |= dict.fromkeys(["1e999999999999", "9" * 19, "e3", "1e", "0x10", None])
    assert_evaluates_to(spark, truncate_to_long("x", StringType()), expected)


def int64_or_none(number):
    return number if -(2**63) <= number < 2**63 else None


@settings(max_examples=8, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_string_truncation_matches_decimal_arithmetic(spark, rng):
    def generate_digits(min_length):
        return "".join(
            rng.choices(
                rng.choice(["9", "09", "0123456789"]), k=rng.randint(min_length, 25)
            )
        )

    inputs = [
        f"{rng.choice('+-')}{generate_digits(1)}.{generate_digits(0)}e{rng.randint(-25, 20)}"
        for _ in range(500)
    ]
    assert evaluate(spark, inputs, truncate_to_long("x", StringType())) == [
        int64_or_none(int(Decimal(text))) for text in inputs
    ]


def test_non_string_types_are_truncated(spark):
    doubles = [
        3.7,
        -2.9,
        2.0**63,
        -(2.0**63),
        1.2345678901234568e18,
        math.nan,
        math.inf,
    ]
    expected = [
        int64_or_none(int(value)) if math.isfinite(value) else None for value in doubles
    ]
    assert (
        evaluate(spark, doubles, truncate_to_long("x", DoubleType()), DoubleType())
        == expected
    )
    for data_type, cases in [
        (BooleanType(), {True: 1, False: 0, None: None}),
        (DecimalType(38, 2), {Decimal("-2.99"): -2, Decimal(2**63): None}),
        (DateType(), {date(2023, 4, 1): None}),
    ]:
        assert_evaluates_to(spark, truncate_to_long("x", data_type), cases, data_type)


@pytest.mark.parametrize(
    "data_type, april, others",
    [
        (DateType(), [date(2023, 4, 1)], [date(2023, 4, 2), None]),
        (
            StringType(),
            ["2023-04-01", "2023-04-01 00:00:00+03:00"],
            ["2023-04", "2023-13-01", " 2023-04-01", ""],
        ),
        (
            TimestampNTZType(),
            [datetime(2023, 4, 1), datetime(2023, 4, 1, 23, 59)],
            [datetime(2023, 4, 2)],
        ),
    ],
)
def test_only_month_start_dates_map_to_periods(strained, data_type, april, others):
    assert_evaluates_to(
        strained,
        periods.month_start_to_period("x", data_type),
        dict.fromkeys(april, "202304") | dict.fromkeys(others),
        data_type,
    )
    matches = evaluate(
        strained,
        april + others,
        periods.in_months("x", data_type, [date(2023, 4, 1)]),
        data_type,
    )
    assert list(map(bool, matches)) == [True] * len(april) + [False] * len(others)


@pytest.mark.parametrize(
    "month",
    ["2023-04-02", "2023-04", "2023-04-01' OR 1=1", "20230401", date(2023, 4, 2), ""],
)
def test_reporting_month_must_be_a_month_start_date(month):
    with pytest.raises(ValueError, match="first day"):
        periods.resolve_reporting_month(month)


def test_reporting_month_defaults_to_previous_month(spark):
    expected = {
        date(2024, 3, 31): date(2024, 2, 1),
        date(2024, 1, 15): date(2023, 12, 1),
    }
    assert {
        day: periods.resolve_reporting_month(run_date=day) for day in expected
    } == expected
    assert_evaluates_to(
        spark, periods.offset_month_start("x", -1), expected, DateType()
    )


def test_runs_are_scheduled_in_month_after_period(strained):
    schedule = periods.WeeklySchedule()
    first_runs = {
        "202305": datetime(2023, 6, 1, 8, 28),
        "202312": datetime(2024, 1, 4, 8, 28),
    }
    last_runs = {
        "202307": datetime(2023, 8, 31, 8, 28),
        "202304": datetime(2023, 5, 25, 8, 28),
    }
    assert_evaluates_to(strained, schedule.first_run("x"), first_runs)
    assert_evaluates_to(strained, schedule.last_run("x"), last_runs)
    assert_evaluates_to(
        strained,
        periods.WeeklySchedule("Monday", time(23, 5)).first_run("x"),
        {"202304": datetime(2023, 5, 1, 23, 5)},
    )


def test_status_is_extracted_only_from_valid_json_objects(spark):
    expected = {
        '{"status":"OK"}': "OK",
        ' {"status" : "ok"}\n': "ok",
        '{"status":"NO","status":"OK"}': "OK",
    }
    expected |= dict.fromkeys(
        [
            '{"status":"OK"} x',
            '{"status":"OK"},{}',
            '{"status":"OK"}]',
            '{"status":"OK","a":[1',
        ]
    )
    expected |= dict.fromkeys(['{"status":"OK"},{"_end":1}] junk'])
    expected |= dict.fromkeys(
        [
            "{'status':'OK'}",
            '{"status":"OK","a":NaN}',
            '[{"status":"OK"}]',
            '{"status":1}',
        ]
    )
    expected |= dict.fromkeys(
        ['{"response":{"status":"OK"}}', '{"STATUS":"OK"}', '"OK"', "null", "", None]
    )
    assert_evaluates_to(spark, extract_response_status("x"), expected)
    assert_evaluates_to(
        spark,
        is_accepted("x"),
        {body: status == "OK" for body, status in expected.items()},
    )


def test_json_update_keeps_last_value_for_duplicate_keys(spark):
    updated_json = documents.map_to_json_object(
        documents.with_json_fields(documents.json_object_to_map("x"), {"b": lit(["é"])})
    )
    assert_evaluates_to(
        spark,
        updated_json,
        {
            '{"a":1,"b":2,"a":null}': '{"b":["é"],"a":null}',
            "[]": None,
            " { } ": '{"b":["é"]}',
        },
    )


def test_unmodified_json_values_are_preserved_verbatim(spark):
    values = [
        "1" * 43,
        "1e400",
        "-0.10",
        '{"k":1, "k":[ {},"]"]}',
        r'"a,\"}\\"',
        '"' + "\\n," * 50_000 + '"',
        "[]",
    ]
    expected = {
        f'{{ "\\u0061:" :\n{value} ,"":{value}}}': f'{{"a:":{value},"":{value}}}'
        for value in values
    }
    assert_evaluates_to(
        spark, documents.map_to_json_object(documents.json_object_to_map("x")), expected
    )


def test_string_array_literal_preserves_arbitrary_strings(spark):
    strings = ["it's", 'a "b" \\', "", "📱\n"]
    assert tuple(
        spark.range(1)
        .select(string_array_literal(strings), string_array_literal([]))
        .first()
    ) == (strings, [])
