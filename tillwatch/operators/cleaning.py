"""Parse the raw payment history into typed transactions, deduplicated by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.text import (
    blank_to_null,
    normalise_category_code,
    first_matching_reason,
    or_default,
    read_code,
    read_money,
)
from tillwatch.functions.times import read_time

ONLINE = "Online"


def _quarantine_reason() -> Column:
    return first_matching_reason(
        {
            "unreadable_time": read_time(F.col("txn_date")).isNull(),
            "missing_client": F.col("client_id").isNull(),
            "missing_card": F.col("card_id").isNull(),
        }
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per id, assuming rows that share an id are exact duplicates.

    Spark also applies the row number filter before the shuffle, so a heavily duplicated id shuffles
    only one row per task. Unlike ``distinct``, this leaves the rows partitioned and sorted by id,
    which the label join reuses. ``dropDuplicates`` is much slower on string columns.
    """
    row_num = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return (
        df.withColumn("copy_no", row_num).filter(F.col("copy_no") == 1).drop("copy_no")
    )


def parse_transactions(raw_df: DataFrame) -> DataFrame:
    """Parse timestamps and amounts, normalise categorical columns and deduplicate by id.

    ``amount`` is absolute, so that a refund counts by its magnitude; ``signed_amount`` keeps the sign.
    """
    signed_amount = read_money(F.col("amount"))
    typed_df = raw_df.select(
        "id",
        read_time(F.col("txn_date")).alias("txn_time"),
        "client_id",
        "card_id",
        "merchant_id",
        signed_amount.alias("signed_amount"),
        F.abs(signed_amount).alias("amount"),
        or_default(F.col("use_chip")).alias("use_chip"),
        or_default(F.col("merchant_state"), ONLINE).alias("merchant_state"),
        normalise_category_code(read_code(F.col("zip"))).alias("zip"),
        normalise_category_code(F.col("mcc")).alias("mcc"),
        blank_to_null(F.col("errors")).alias("errors"),
    )
    return deduplicate_by_id(typed_df)


def get_valid_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the parsed transactions that have a timestamp, client id and card id, which every feature requires."""
    return parse_transactions(raw_df.filter(_quarantine_reason().isNull()))


def get_invalid_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows rejected by ``get_valid_transactions``, with an added ``reason`` column."""
    return raw_df.withColumn("reason", _quarantine_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_error_free_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the parsed transactions with no payment error, whether or not they pass validation."""
    return parse_transactions(raw_df.filter(blank_to_null(F.col("errors")).isNull()))


def get_first_per_key(
    df: DataFrame, keys: list[str], order_col: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key; ``aggregates`` add or replace columns.

    ``order_col`` must be unique within a key. Unlike a window, an aggregation lets Spark partially
    aggregate skewed keys before the shuffle.
    """
    first_values = {
        name: F.min_by(name, order_col) for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in (first_values | aggregates).items()]
    )
