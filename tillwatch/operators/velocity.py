"""Transaction velocity features per client or card, computed over the stored history.

Rows are ordered by ``txn_time`` and then ``id``. Each feature uses only the current and preceding rows:

* ``time_diff_seconds``: the time since the previous row, or ``NO_PREVIOUS_PAYMENT``.
* ``count_24h``: the number of rows with a non-null ``amount`` that are less than 24 hours old.
* ``sum_amt_1h``: the sum of the amounts that are less than an hour old; null if there are none.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import from_cents, to_cents
from tillwatch.functions.times import DAY, HOUR, to_micros
from tillwatch.operators.running import (
    with_running_aggregates,
    preceding_max,
    running_max,
    running_sum,
)
from tillwatch.operators.skew import transform_by_key_size

NO_PREVIOUS_PAYMENT = 999_999.0
VELOCITY_COLUMNS = ("time_diff_seconds", "count_24h", "sum_amt_1h")


def with_client_velocity(transactions_df: DataFrame) -> DataFrame:
    """Add the three velocity columns per client, across all of the client's cards."""
    key = "client_id"
    return transform_by_key_size(
        transactions_df,
        key,
        partial(_compute_velocity_by_window, key=key),
        partial(_compute_velocity_by_expiry, key=key),
    )


def with_card_velocity(transactions_df: DataFrame) -> DataFrame:
    """Add ``time_diff_seconds`` and ``count_24h`` per card. Rows with the same timestamp share the first row's count."""
    key = "card_id"

    def transform_ordinary_keys(rows: DataFrame) -> DataFrame:
        return _compute_velocity_by_window(rows, key).withColumn(
            "count_24h", F.min("count_24h").over(Window.partitionBy(key, "txn_time"))
        )

    def transform_hot_keys(rows: DataFrame) -> DataFrame:
        min_count_at_latest_time = running_max(
            F.struct("txn_time", (-F.col("count_24h")).alias("negated"))
        )
        counts_df = with_running_aggregates(
            _compute_velocity_by_expiry(rows, key),
            [key],
            ["txn_time", "id"],
            {"first": min_count_at_latest_time},
        )
        return counts_df.withColumn("count_24h", -F.col("first.negated")).drop("first")

    return transform_by_key_size(
        transactions_df, key, transform_ordinary_keys, transform_hot_keys
    ).drop("sum_amt_1h")


def _velocity_columns(
    previous_at: Column, day_count: Column, hour_count: Column, hour_cents: Column
) -> list[Column]:
    return [
        F.coalesce((F.col("at") - previous_at) / 1e6, F.lit(NO_PREVIOUS_PAYMENT)).alias(
            "time_diff_seconds"
        ),
        day_count.alias("count_24h"),
        F.when(hour_count > 0, from_cents(hour_cents)).alias("sum_amt_1h"),
    ]


def _compute_velocity_by_window(rows: DataFrame, key: str) -> DataFrame:
    """Compute velocity with window functions, using one shuffle and one sort. Each key runs in a single task.

    A rolling total is the cumulative total minus the total of the expired rows. Both frames are
    expanding, so the cost is linear, whereas a sliding frame would be re-aggregated for every row.
    """
    ordered_window = Window.partitionBy(key).orderBy("at", "id")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_1h_window, expired_24h_window = (
        Window.partitionBy(key)
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -to_micros(duration))
        for duration in (HOUR, DAY)
    )
    count, total = F.count("cents"), F.sum("cents")
    return rows.withColumns(
        {"at": F.unix_micros("txn_time"), "cents": to_cents(F.col("amount"))}
    ).select(
        *rows.columns,
        *_velocity_columns(
            previous_at=F.lag("at").over(ordered_window),
            day_count=count.over(cumulative_window) - count.over(expired_24h_window),
            hour_count=count.over(cumulative_window) - count.over(expired_1h_window),
            hour_cents=total.over(cumulative_window)
            - F.coalesce(total.over(expired_1h_window), F.lit(0)),
        ),
    )


def _compute_velocity_by_expiry(rows: DataFrame, key: str) -> DataFrame:
    """Compute the same result as ``_compute_velocity_by_window``, distributing each key across tasks.

    Each payment emits an entry event at its timestamp and expiry events an hour and a day later.
    Rolling totals are then running sums over those events, which can be partitioned at any point.
    """
    cents = to_cents(F.col("amount"))
    count_increment = F.col("amount").isNotNull().cast("int")

    def build_event(delay: timedelta, day_sign: int, hour_sign: int) -> Column:
        is_entry = F.lit(not delay)
        return F.struct(
            (F.unix_micros("txn_time") + to_micros(delay)).alias("at"),
            is_entry.alias("enters"),
            (count_increment * day_sign).alias("day_step"),
            (count_increment * hour_sign).alias("hour_step"),
            (cents * hour_sign).alias("cents_step"),
            F.when(is_entry, F.struct(*rows.columns)).alias("payment"),
        )

    events = F.array(
        build_event(timedelta(0), 1, 1),
        build_event(HOUR, 0, -1),
        build_event(DAY, -1, 0),
    )
    aggregates = {
        "previous_at": preceding_max(F.when(F.col("enters"), F.col("at"))),
        "day_count": running_sum(F.col("day_step")),
        "hour_count": running_sum(F.col("hour_step")),
        "hour_cents": running_sum(F.col("cents_step")),
    }
    running_df = with_running_aggregates(
        rows.select(key, "id", F.inline(events)),
        [key],
        ["at", "enters", "id"],
        aggregates,
    )
    return running_df.filter("enters").select(
        "payment.*", *_velocity_columns(**{name: F.col(name) for name in aggregates})
    )
