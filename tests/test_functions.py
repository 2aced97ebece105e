"""Tests for column expressions on hand-picked values. The malformed strings are synthetic test data."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, parse_utc
from tillwatch.functions import numbers, signals, text, times
from tillwatch.operators.events import decode_raw, decode_scored
from tillwatch.session import changed_settings
from tillwatch.sources.literals import create_literal_df


def evaluate_expression(
    spark, expression: Callable[..., Column], types: list[str], inputs
) -> dict:
    """Map each input to the expression's result. Inputs are tuples when multiple types are given."""
    inputs = list(inputs)
    column_names = [f"argument{position}" for position in range(len(types))]
    schema = ", ".join(
        ["case_no int", *map(" ".join, zip(column_names, types, strict=True))]
    )
    rows = [
        (case_no, *(case if len(types) > 1 else [case]))
        for case_no, case in enumerate(inputs)
    ]
    results = collect_sorted_rows(
        create_literal_df(spark, rows, schema).select(
            "case_no", expression(*map(F.col, column_names))
        )
    )
    return {inputs[case_no]: value for case_no, value in results}


def test_parses_money(spark):
    valid = {
        "$1,234.50": "1234.5",
        "$-77.00": "-77",
        "-$77": "-77",
        " $8.5 ": "8.5",
        "9" * 12: "9" * 12,
    }
    invalid = [
        "USD 12.50",
        "1.234",
        "5.",
        ".5",
        "+5",
        "1e3",
        "5\n",
        "9" * 13,
        "$",
        "",
        None,
    ]
    expected = {
        value: Decimal(amount) for value, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert evaluate_expression(spark, text.read_money, ["string"], expected) == expected


def test_parses_numeric_codes(spark):
    expected = {"731": 731, "00731": 731, "731.0": 731, "0": 0} | dict.fromkeys(
        ["731.5", " 731", "-1", "1" * 10, None]
    )
    assert evaluate_expression(spark, text.read_code, ["string"], expected) == expected


def test_only_spaces_count_as_blank(spark):
    expected = {
        None: "Unknown",
        "": "Unknown",
        "  ": "Unknown",
        "\t": "\t",
        " a ": " a ",
    }
    assert evaluate_expression(spark, text.or_default, ["string"], expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    parsed = {
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        "2020-02-29 23:59:59.999": datetime(2020, 2, 29, 23, 59, 59, 999_000),
    } | dict.fromkeys(
        [
            "2019-02-29 10:00:00",
            "2019-01-01 24:00:00",
            "2019-01-01",
            "2019-01-01 10:00:00.5",
            None,
        ]
    )
    # The first Seoul local time falls in a daylight saving gap in Los Angeles.
    seoul_times = {
        parse_utc("2020-03-07 17:30:00.120999"): "2020-03-08 02:30:00.120",
        parse_utc("1969-12-31 23:59:59.9999"): "1970-01-01 08:59:59.999",
    }
    dates = {
        parse_utc("2020-02-20 14:59:59.999"): date(2020, 2, 20),
        parse_utc("2020-02-20 15:00:00"): date(2020, 2, 21),
    }
    with changed_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(spark, times.read_time, ["string"], parsed) == parsed
        assert (
            evaluate_expression(
                spark,
                lambda ts: times.format_timestamp(ts, "Asia/Seoul"),
                ["timestamp"],
                seoul_times,
            )
            == seoul_times
        )
        assert (
            evaluate_expression(
                spark,
                lambda ts: times.to_local_date(ts, "Asia/Seoul"),
                ["timestamp"],
                dates,
            )
            == dates
        )


def test_null_and_non_finite_numbers_become_zero(spark):
    expected = {math.inf: 0, -math.inf: 0, math.nan: 0, None: 0, -1e308: -1e308}
    assert (
        evaluate_expression(spark, numbers.finite_or_zero, ["double"], expected)
        == expected
    )


def test_ratios_with_zero_divisors(spark):
    money_types = [text.MONEY] * 2
    utilization_cases = {
        (50, 0): 50,
        (50, None): 50,
        (50, 200): 0.25,
        (None, 200): None,
    }
    income_cases = {(50, 0): 50, (50, -1): None, (50, None): None}
    assert (
        evaluate_expression(
            spark, signals.utilization_ratio, money_types, utilization_cases
        )
        == utilization_cases
    )
    assert (
        evaluate_expression(
            spark, signals.amount_income_ratio, money_types, income_cases
        )
        == income_cases
    )


def test_debt_ratios_use_different_rounding_modes(spark):
    money_types = [text.MONEY] * 2
    half_up_cases = {
        (1, 200_000): Decimal("0.00001"),
        (-1, 200_000): Decimal("-0.00001"),
        (1, 0): None,
    }
    half_even_cases = {
        (1, 800): Decimal("0.12"),
        (3, 800): Decimal("0.38"),
        (10**12 - 1, Decimal("0.01")): 10**16 - 10**4,
    }
    debt_to_income = F.expr(signals.debt_to_income("argument0", "argument1"))
    assert (
        evaluate_expression(
            spark, lambda *_: debt_to_income, money_types, half_up_cases
        )
        == half_up_cases
    )
    assert (
        evaluate_expression(spark, signals.debt_percent, money_types, half_even_cases)
        == half_even_cases
    )


def test_age_group_and_night_flag_boundaries(spark):
    age_groups = {19: "<20", 20: "20s", 59: "50s", 60: "60+", None: "60+"}
    assert (
        evaluate_expression(
            spark, lambda _: F.expr(signals.age_group("argument0")), ["int"], age_groups
        )
        == age_groups
    )
    assert evaluate_expression(spark, signals.is_night, ["int"], [0, 5, 6, 23]) == {
        0: 1,
        5: 1,
        6: 0,
        23: 0,
    }


def create_payloads_df(spark, payloads):
    return create_literal_df(spark, enumerate(payloads), "seq bigint, payload string")


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (
            "id",
            {
                "7": 7,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "7.0": None,
                '"7"': None,
                '{"id": 7}': None,
            },
        ),
        (
            "amount",
            {
                "5": 5,
                "1.005": Decimal("1.01"),
                "-1.25e-1": Decimal("-0.13"),
                '"5"': None,
                "1e12": None,
            },
        ),
        ("amount", {"NaN": None, "true": None, "null": None, "[5]": None}),
        (
            "error",
            {
                '"-"': "-",
                '"NaN"': "NaN",
                r'"\" NaN é"': '" NaN é',
                "NaN": None,
                "5": None,
                "{}": None,
            },
        ),
        (
            "is_fraud",
            {
                "1": True,
                "true": True,
                "0": False,
                "false": False,
                "2": None,
                '"1"': None,
                '"true"': None,
            },
        ),
    ],
)
def test_json_type_mismatch_nulls_only_the_affected_field(spark, field, expected):
    decoded_df = decode_scored(
        create_payloads_df(
            spark, [f'{{"{field}": {value}, "card_id": 3}}' for value in expected]
        )
    )
    assert collect_sorted_rows(decoded_df, "seq", field, "card_id") == [
        (seq, value, 3) for seq, value in enumerate(expected.values())
    ]


def test_rejects_payloads_that_are_not_a_single_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "5",
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}]',
        "{},{}",
        "{'id': 1}",
    ]
    malformed.append('{"id": 1},{"end_of_payload":1}] junk')
    assert collect_sorted_rows(
        decode_raw(create_payloads_df(spark, malformed)), "reason", "id"
    ) == [("not_an_object", None)] * len(malformed)


def test_rejection_reason_is_first_invalid_field(spark):
    decoded_df = decode_raw(
        create_payloads_df(
            spark,
            ["{}", '{"amount": "x", "id": 1, "order_time": "2020-01-01 00:00:00"}'],
        )
    )
    assert collect_sorted_rows(decoded_df, "seq", "reason") == [
        (0, "id"),
        (1, "client_id"),
    ]


def test_inverted_validity(spark):
    decoded_df = decode_scored(
        create_payloads_df(spark, ['{"is_valid": 0}', '{"is_valid": 1}', "{}"]),
        inverted_validity=True,
    )
    assert collect_sorted_rows(decoded_df, "seq", "is_valid") == [
        (0, True),
        (1, False),
        (2, None),
    ]
