"""Readers for the raw input tables in a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources import schemas, storage
from tillwatch.sources.files import read_csv
from tillwatch.sources.master import MasterData
from tillwatch.sources.message_log import FolderLog


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet``, falling back to ``<folder>/<table>.csv``.

    Each path may be a file or a folder of files. Only the tables that a job reads need to exist. CSV files for
    the ``multiline`` tables may have line breaks inside values, so each file is read by a single task.
    """

    spark: SparkSession
    folder: str
    multiline: tuple[str, ...] = ("cardholders", "state_boundaries")

    def location(self, table: str) -> str:
        """Return the table's path, preferring Parquet over CSV."""
        parquet = f"{self.folder}/{table}.parquet"
        csv = f"{self.folder}/{table}.csv"
        return (
            csv
            if not storage.exists(self.spark, parquet)
            and storage.exists(self.spark, csv)
            else parquet
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        location = self.location(table)
        if location.endswith(".csv"):
            return read_csv(
                self.spark, location, schema, multiline=table in self.multiline
            )
        return self.spark.read.schema(schema).parquet(location)

    def transactions(self) -> DataFrame:
        """Read the payment history. Rows with the same id are exact duplicates."""
        return self._read("card_transactions", schemas.TRANSACTIONS)

    def labels(self) -> DataFrame:
        """Read the fraud labels, at most one per transaction."""
        return self._read("fraud_labels", schemas.LABELS)

    def cardholders(self) -> DataFrame:
        """Read the cardholders (clients), one row per id."""
        return self._read("cardholders", schemas.CARDHOLDERS)

    def cards(self) -> DataFrame:
        """Read the cards, one row per id."""
        return self._read("payment_cards", schemas.CARDS)

    def merchants(self) -> DataFrame:
        """Read the merchants, one row per id."""
        return self._read("merchants", schemas.MERCHANTS)

    def master_data(self) -> MasterData:
        """Return clients, cards and merchants, prepared for joins."""
        return MasterData.from_tables(
            self.cardholders(), self.cards(), self.merchants()
        )

    def boundary_features(self) -> DataFrame:
        """Read the state boundaries, one GeoJSON feature per row."""
        return self._read("state_boundaries", schemas.BOUNDARY_FEATURES)

    def export_lines(self) -> DataFrame:
        """Read the raw, unparsed lines of the transaction CSV exports."""
        return self._read("export_lines", schemas.EXPORT_LINES)

    def holdout_scores(self) -> DataFrame:
        """Read both tiers' predicted probabilities and the true labels for holdout transactions."""
        return self._read("holdout_scores", schemas.HOLDOUT_SCORES)

    def trial_scores(self) -> DataFrame:
        """Read each tuning trial's predicted probabilities for holdout transactions."""
        return self._read("trial_scores", schemas.TRIAL_SCORES)

    def raw_log(self) -> FolderLog:
        """Return the log of unscored payments."""
        return FolderLog(self.location("raw_messages"))

    def scored_log(self) -> FolderLog:
        """Return the log of scored payments, consumed by the ledger and rollup jobs."""
        return FolderLog(self.location("scored_messages"))
