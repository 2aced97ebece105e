"""Client, card and merchant master data, prepared for joining to payments."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import read_code, read_money

CLIENT_MONEY_COLUMNS = ("per_capita_income", "yearly_income", "total_debt")


@dataclass(frozen=True)
class MasterData:
    """The master tables with typed amounts, keyed by ``client_id``, ``card_id`` and ``merchant_id``."""

    clients: DataFrame
    cards: DataFrame
    merchants: DataFrame

    @classmethod
    def from_tables(
        cls, cardholders: DataFrame, cards: DataFrame, merchants: DataFrame
    ) -> MasterData:
        """Build master data from either raw exports with string amounts or warehouse tables."""

        def parse_money(column_name: str) -> Column:
            return read_money(F.col(column_name).cast("string"))

        cardholders = cardholders.withColumns(
            {name: parse_money(name) for name in CLIENT_MONEY_COLUMNS}
        )
        cards = cards.withColumn("credit_limit", parse_money("credit_limit"))
        merchants = merchants.withColumn("zip", read_code(F.col("zip").cast("string")))
        return cls(
            clients=cardholders.withColumnRenamed("id", "client_id"),
            cards=cards.withColumnsRenamed({"id": "card_id", "client_id": "owner_id"}),
            merchants=merchants.withColumnRenamed("id", "merchant_id"),
        )


class MasterSource(Protocol):
    """A source of master tables, such as a data folder or a warehouse."""

    def master_data(self) -> MasterData:
        """Return the current master data. Streaming jobs call this for every micro-batch to pick up new rows."""
