"""Aggregate scored payments per merchant at minute, hour and day grain."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import money_sum
from tillwatch.functions.times import DAY, HOUR, MINUTE, add_duration, window_start
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.schemas import AMOUNT, BIGINT, TIME, build_schema

GRAINS = {"1m": MINUTE, "1h": HOUR, "1d": DAY}
NO_MERCHANT = 0

ROLLUP_FIELDS = ("order_time", "merchant_id", "amount", "is_valid", "is_fraud")
ROLLUP_KEYS = ("window_start", "window_end", "merchant_id")
TOTAL_COLUMNS = ("txn_cnt", "amount_sum", "fraud_cnt", "valid_cnt")
ROLLUP_SCHEMA = build_schema(
    window_start=TIME,
    window_end=TIME,
    merchant_id=BIGINT,
    txn_cnt=BIGINT,
    amount_sum=AMOUNT,
    fraud_cnt=BIGINT,
    valid_cnt=BIGINT,
    first_arrival=TIME,
    last_arrival=TIME,
    updated_at=TIME,
)


def get_rollup_tables(spark: SparkSession, location: str) -> dict[str, KeyedTable]:
    """Return the warehouse's table for each grain, partitioned by ``window_day``. Upserts overwrite earlier totals."""
    table_args = ROLLUP_SCHEMA, ROLLUP_KEYS, "window_start", "window_day"
    return {
        grain: KeyedTable(spark, f"{location}/rollup_{grain}", *table_args)
        for grain in GRAINS
    }


def read_all_grains(tables: dict[str, KeyedTable]) -> DataFrame:
    """Union the stored rollups of all grains into one DataFrame."""
    return reduce(
        DataFrame.union,
        [
            table.read().select(
                F.lit(grain).alias("grain"), *ROLLUP_KEYS, *TOTAL_COLUMNS
            )
            for grain, table in tables.items()
        ],
    )


def merchant_key() -> Column:
    """Return the merchant grouping key. Null merchant ids are grouped under ``NO_MERCHANT``."""
    return F.coalesce("merchant_id", F.lit(NO_MERCHANT)).alias("merchant_id")


def payment_aggregates() -> list[Column]:
    """Return aggregates for the payment count, signed amount sum, fraud count and valid count."""
    return [
        F.count("*").alias("txn_cnt"),
        money_sum(F.col("amount")).alias("amount_sum"),
        F.count_if("is_fraud").alias("fraud_cnt"),
        F.count_if("is_valid").alias("valid_cnt"),
    ]


def arrival_time_aggregates() -> list[Column]:
    """Return aggregates for the earliest and latest message arrival times."""
    return [
        F.min("appended_at").alias("first_arrival"),
        F.max("appended_at").alias("last_arrival"),
    ]


def group_by_window_and_merchant(
    df: DataFrame, time_col: str, duration: timedelta
) -> GroupedData:
    """Group rows by ``window_start``, ``window_end`` and ``merchant_id``, in UTC-aligned tumbling windows."""
    start = window_start(F.col(time_col), duration)
    return df.groupBy(
        start.alias("window_start"),
        add_duration(start, duration).alias("window_end"),
        merchant_key(),
    )


def rebuild_rollups(events: DataFrame, tables: dict[str, KeyedTable]) -> None:
    """Overwrite the rollups. Only the minute grain reads the events; each coarser grain aggregates the previous one."""
    finer_rollup = None
    for grain, duration in GRAINS.items():
        if finer_rollup is None:
            totals = group_by_window_and_merchant(events, "order_time", duration).agg(
                *payment_aggregates(), *arrival_time_aggregates()
            )
        else:
            totals = group_by_window_and_merchant(
                finer_rollup, "window_start", duration
            ).agg(
                *[
                    F.sum(name).cast(ROLLUP_SCHEMA[name].dataType).alias(name)
                    for name in TOTAL_COLUMNS
                ],
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("last_arrival"),
            )
        tables[grain].replace(totals.withColumn("updated_at", F.current_timestamp()))
        finer_rollup = tables[grain].read()
