"""Enrich payments with labels and master data.

These joins have no broadcast hints because every table involved grows. Spark broadcasts a side
that it measures to be small, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import first_matching_reason, or_default
from tillwatch.operators.skew import KeyValues, collect_key_values, filter_by_key_values
from tillwatch.sources.master import CLIENT_MONEY_COLUMNS, MasterData

LABEL = "is_fraud"
FRAUD_LABEL_VALUE = "Yes"
NON_FRAUD_LABEL_VALUE = "No"
PARTY_KEYS = ("client_id", "card_id", "merchant_id")


def with_labels(
    transactions: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``is_fraud``: 1 if the label is ``Yes``, else 0. With a left join, unlabelled rows get null."""
    is_fraud = F.col("fraud_target").eqNullSafe(FRAUD_LABEL_VALUE).cast("int")
    return transactions.join(labels.select("id", is_fraud.alias(LABEL)), "id", how)


def split_invalid_labels(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split labels into valid (exactly ``Yes`` or ``No``) and invalid rows."""
    is_valid = F.coalesce(
        F.col("fraud_target").isin(FRAUD_LABEL_VALUE, NON_FRAUD_LABEL_VALUE),
        F.lit(False),
    )
    return labels.filter(is_valid), labels.filter(~is_valid)


def _look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    attributes: Sequence[str],
    found_col: str,
) -> DataFrame:
    flagged_df = lookup_df.select(*join_keys, *attributes, F.lit(True).alias(found_col))
    return df.join(flagged_df, join_keys, "left").withColumn(
        found_col, F.col(found_col).isNotNull()
    )


def with_client_and_own_card(transactions: DataFrame, master: MasterData) -> DataFrame:
    """Add client attributes, and card attributes if the card belongs to that client.

    ``client_found`` and ``card_found`` distinguish a failed lookup from a master row with null values.
    """
    client_cols = [
        "current_age",
        "credit_score",
        "num_credit_cards",
        *CLIENT_MONEY_COLUMNS,
    ]
    card_cols = ["credit_limit", "has_chip", "card_brand", "year_pin_last_changed"]
    cards_df = master.cards.withColumnRenamed("owner_id", "client_id")
    enriched_df = _look_up(
        transactions, master.clients, ["client_id"], client_cols, "client_found"
    )
    enriched_df = _look_up(
        enriched_df, cards_df, ["card_id", "client_id"], card_cols, "card_found"
    )
    return enriched_df.withColumns(
        {
            "has_chip": or_default(F.col("has_chip"), "NO"),
            "card_brand": or_default(F.col("card_brand")),
        }
    )


def with_parties(
    payments: DataFrame, master: MasterData, attributes: Sequence[str] = ()
) -> DataFrame:
    """Look up the client, card and merchant by their ids, regardless of card ownership.

    Adds ``client_found``, ``card_found``, ``merchant_found`` and the master columns in ``attributes``.
    """
    for party, table in (
        ("client", master.clients),
        ("card", master.cards),
        ("merchant", master.merchants),
    ):
        party_attributes = [name for name in attributes if name in table.columns]
        payments = _look_up(
            payments, table, [f"{party}_id"], party_attributes, f"{party}_found"
        )
    return payments


def prune_master_data(
    payments: DataFrame, master: MasterData, key_values: KeyValues | None = None
) -> MasterData:
    """Filter master data to the rows referenced by ``payments``, for a batch far smaller than the tables.

    The batch's ids filter each scan through an IN list or a broadcast, whereas a direct lookup would
    shuffle the whole table. Pass ``key_values`` to reuse the batch's ``collect_key_values`` result.
    """
    key_values, tables = key_values or collect_key_values(payments, *PARTY_KEYS), (
        master.clients,
        master.cards,
        master.merchants,
    )
    return MasterData(
        *[
            filter_by_key_values(table, payments, key, key_values)
            for table, key in zip(tables, PARTY_KEYS)
        ]
    )


def unknown_party_conditions() -> dict[str, Column]:
    """Return a condition for each failed ``with_parties`` lookup, keyed by reason, in reporting order."""
    return {
        f"unknown_{party}": ~F.col(f"{party}_found")
        for party in ("client", "card", "merchant")
    }


def validate_payments(
    payments: DataFrame,
    master: MasterData,
    has_error: Column,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_valid`` and ``reject_reason``. A valid payment has a known client, card and merchant, and no error."""
    reason = first_matching_reason({**unknown_party_conditions(), "error": has_error})
    return with_parties(payments, master, attributes).withColumns(
        {"is_valid": reason.isNull(), "reject_reason": reason}
    )


def audit_parties(transactions: DataFrame, master: MasterData) -> DataFrame:
    """Add a flag for each unknown party, and ``foreign_card`` for a card that belongs to another client."""
    owner_mismatch = F.coalesce(F.col("owner_id") != F.col("client_id"), F.lit(False))
    flags = {**unknown_party_conditions(), "foreign_card": owner_mismatch}
    return with_parties(transactions, master, ["owner_id"]).select(
        *transactions.columns, *[flag.alias(name) for name, flag in flags.items()]
    )
