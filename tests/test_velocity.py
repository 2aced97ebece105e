"""Tests for batch velocity features against a brute-force reference, with and without hot keys split across tasks."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from tests.support import large_data_conf, collect_sorted_rows, parse_utc
from tillwatch.functions.times import DAY, HOUR
from tillwatch.operators.skew import MAX_LISTED_KEYS, transform_by_key_size
from tillwatch.operators.velocity import (
    VELOCITY_COLUMNS,
    with_card_velocity,
    with_client_velocity,
)
from tillwatch.session import changed_settings
from tillwatch.sources.literals import create_literal_df

START = parse_utc("2019-01-01 00:00:00")

with_and_without_hot_keys = pytest.mark.parametrize(
    "hot_key_rows", [10_000, 50, 0], ids=["none", "some", "all"]
)


class Payment(NamedTuple):
    id: int
    client_id: int
    card_id: int
    txn_time: object
    amount: Decimal | None


def create_payments_df(spark, payments):
    schema = "id bigint, client_id bigint, card_id bigint, txn_time timestamp, amount decimal(18,2)"
    return create_literal_df(spark, payments, schema)


@pytest.fixture(scope="module")
def payments() -> list[Payment]:
    """Skewed payments: one client has half the rows. Coarse timestamps give many ties and exact hour and day gaps."""
    rng = random.Random(7)
    ids = rng.sample(range(-300, 300), 400)
    return [
        Payment(
            row_id,
            client_id=rng.choice([0, rng.randrange(12)]),
            card_id=rng.choice([5, rng.randrange(20)]),
            txn_time=START
            + HOUR * rng.randrange(200) / 2
            + timedelta(milliseconds=rng.choice([0, 0, 0, 1, -1])),
            amount=None if rng.random() < 0.2 else Decimal(rng.randrange(10_000)) / 100,
        )
        for row_id in ids
    ]


def get_gap_and_history(
    payment: Payment, payments: list[Payment], key: str
) -> tuple[float, list[Payment]]:
    """Return seconds since the key's previous payment, and the key's payments up to and including this one."""
    key_payments = [
        other for other in payments if getattr(other, key) == getattr(payment, key)
    ]
    key_payments.sort(key=lambda other: (other.txn_time, other.id))
    history = key_payments[: key_payments.index(payment) + 1]
    return (
        (payment.txn_time - history[-2].txn_time).total_seconds()
        if len(history) > 1
        else 999_999
    ), history


def test_window_frames_exclude_lower_bound_and_end_at_current_row(spark):
    payments = [
        Payment(1, 1, 1, START, Decimal(10)),
        Payment(2, 1, 1, START + HOUR, Decimal(20)),
        Payment(3, 1, 1, START + HOUR, Decimal(30)),
        Payment(4, 1, 1, START + HOUR + DAY, Decimal(40)),
        Payment(5, 1, 1, START + 30 * DAY, None),
    ]
    assert collect_sorted_rows(
        with_client_velocity(create_payments_df(spark, payments)),
        "id",
        *VELOCITY_COLUMNS,
    ) == [
        (1, 999_999, 1, 10),
        (2, 3600, 2, 20),
        (3, 0, 3, 50),
        (4, 86_400, 1, 40),
        (5, 29 * 86_400 - 3600, 0, None),
    ]


@pytest.mark.parametrize("hot_keys", [0, MAX_LISTED_KEYS, 3 * MAX_LISTED_KEYS])
def test_handles_any_number_of_hot_keys(spark, hot_keys):
    input_df = spark.range(1000).union(spark.range(hot_keys))
    with changed_settings(spark, large_data_conf(hot_key_rows=1)):
        flagged_df = transform_by_key_size(
            input_df,
            "id",
            ordinary=lambda df: df.withColumn("is_hot", F.lit(False)),
            hot=lambda df: df.withColumn("is_hot", F.lit(True)),
        )
    assert collect_sorted_rows(flagged_df) == [
        (key, key < hot_keys) for (key,) in collect_sorted_rows(input_df)
    ]


@with_and_without_hot_keys
def test_client_velocity_matches_brute_force(spark, payments, hot_key_rows):
    def compute_expected_row(payment: Payment) -> tuple:
        gap_seconds, history = get_gap_and_history(payment, payments, "client_id")
        amounts_24h, amounts_1h = (
            [
                other.amount
                for other in history
                if other.amount is not None
                and payment.txn_time - other.txn_time < lookback
            ]
            for lookback in (DAY, HOUR)
        )
        return (
            payment.id,
            gap_seconds,
            len(amounts_24h),
            sum(amounts_1h) if amounts_1h else None,
        )

    with changed_settings(spark, large_data_conf(hot_key_rows)):
        actual = collect_sorted_rows(
            with_client_velocity(create_payments_df(spark, payments)),
            "id",
            *VELOCITY_COLUMNS,
        )
    assert actual == sorted(map(compute_expected_row, payments))


@with_and_without_hot_keys
def test_card_velocity_matches_brute_force(spark, payments, hot_key_rows):
    def compute_expected_row(payment: Payment) -> tuple:
        gap_seconds, history = get_gap_and_history(payment, payments, "card_id")
        window_payments = [
            other
            for other in history
            if timedelta(0) < payment.txn_time - other.txn_time < DAY
        ]
        window_payments.append(
            next(other for other in history if other.txn_time == payment.txn_time)
        )
        return (
            payment.id,
            gap_seconds,
            sum(other.amount is not None for other in window_payments),
        )

    with changed_settings(spark, large_data_conf(hot_key_rows)):
        actual = collect_sorted_rows(
            with_card_velocity(create_payments_df(spark, payments)),
            "id",
            "time_diff_seconds",
            "count_24h",
        )
    assert actual == sorted(map(compute_expected_row, payments))
