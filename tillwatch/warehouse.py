"""The reporting warehouse: master data, geography, ledger and rollup tables in one location and database."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators import customers, geo
from tillwatch.operators.ledger import LEDGER, get_ledger_table
from tillwatch.operators.rollups import get_rollup_tables
from tillwatch.parallel import run_per_key
from tillwatch.sources import schemas, storage
from tillwatch.sources.files import read_csv, read_geojson_features
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.master import MasterData

logger = logging.getLogger(__name__)

CARDHOLDERS = "dim_cardholders"
MERCHANTS = "dim_merchants"
CARDS = "dim_cards"
ORPHAN_CARDS = "orphan_cards"
STATES = "dim_states"
STATE_MAP = "user_state_map"
MARKETING_VIEW = "view_customer_marketing"

LOADED = "loaded"
SKIPPED = "skipped"

_STATE_MAP_COLUMNS = (
    "client_id bigint, state_code string, state_name string, updated_at timestamp"
)


class MissingTablesError(LookupError):
    """Raised when required warehouse tables do not exist."""


@dataclass(frozen=True)
class CatalogTables:
    """Read access to a warehouse from any session, using only its catalog database name."""

    spark: SparkSession
    database: str

    def read(self, table: str) -> DataFrame:
        """Read the current rows of a table or view."""
        return self.spark.table(f"{self.database}.{table}")

    def master_data(self) -> MasterData:
        """Return clients, merchants and cards for joining. Includes orphan cards, which can still make payments."""
        cards = self.read(CARDS).union(self.read(ORPHAN_CARDS))
        return MasterData.from_tables(
            self.read(CARDHOLDERS), cards, self.read(MERCHANTS)
        )


@dataclass(frozen=True)
class Warehouse:
    """A warehouse that stores each table as Parquet in ``<location>/<table>``. Every step is idempotent.

    Tables and views are published in the catalog database ``name``, which defaults to the location's last path segment.
    Spark caches a catalog table's file listing for the lifetime of a session, so each table is published as a view
    over its directory. Every session then sees the current rows without a refresh.
    """

    spark: SparkSession
    location: str
    name: str | None = None

    @property
    def database(self) -> str:
        """The catalog database of the published tables and views."""
        return self.name or re.sub(
            r"\W", "_", self.location.rstrip("/").rpartition("/")[2], flags=re.ASCII
        )

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.location}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read the table's current rows."""
        self.require([table])
        keyed_table = self._keyed_tables().get(table)
        return (
            keyed_table.read()
            if keyed_table
            else self.spark.read.parquet(self.path(table))
        )

    def require(self, tables: Iterable[str]) -> None:
        """Raise ``MissingTablesError`` listing any of the tables that do not exist."""
        missing_tables = [
            table
            for table in tables
            if not storage.exists(self.spark, self.path(table))
        ]
        if missing_tables:
            raise MissingTablesError(
                f"The warehouse at {self.location} lacks {', '.join(missing_tables)}"
            )

    def master_data(self) -> MasterData:
        """Return the stored clients, cards and merchants for joining."""
        return MasterData.from_tables(
            self.read(CARDHOLDERS), self.read(CARDS), self.read(MERCHANTS)
        )

    def load_cardholders(self, source: str | DataFrame, multiline: bool = True) -> str:
        """Load clients from a CSV file or raw DataFrame, unless already loaded. Return the action taken.

        A missing or empty file is skipped and leaves an empty table. ``multiline`` allows line breaks inside
        values such as addresses, but makes files unsplittable, so each is read by a single task.
        """
        read_raw = partial(self._raw, source, schemas.CARDHOLDERS, multiline)
        return self._load_once(
            CARDHOLDERS, lambda: customers.parse_cardholders(read_raw())
        )

    def load_merchants(self, source: str | DataFrame, multiline: bool = False) -> str:
        """Load merchants with the same semantics as ``load_cardholders``."""
        read_raw = partial(self._raw, source, schemas.MERCHANTS, multiline)
        return self._load_once(MERCHANTS, lambda: customers.parse_merchants(read_raw()))

    def load_cards(self, source: str | DataFrame, multiline: bool = False) -> str:
        """Load cards as in ``load_cardholders``. Cards with no matching client are written to ``orphan_cards``."""

        def parse_and_quarantine_orphans() -> DataFrame:
            cards = customers.parse_cards(self._raw(source, schemas.CARDS, multiline))
            matched_df, orphans_df = customers.split_orphan_cards(
                cards, self.read(CARDHOLDERS)
            )
            storage.overwrite_table(orphans_df, self.path(ORPHAN_CARDS))
            return matched_df

        return self._load_once(
            CARDS,
            parse_and_quarantine_orphans,
            source_was_empty=lambda: not self._is_loaded(ORPHAN_CARDS),
        )

    def load_states(self, source: str | DataFrame) -> str:
        """Load state shapes from a GeoJSON file, which must exist, or a DataFrame of features, unless already loaded."""

        def read_shapes() -> DataFrame:
            return geo.parse_state_shapes(
                read_geojson_features(self.spark, source)
                if isinstance(source, str)
                else source
            )

        return self._load_once(STATES, read_shapes, source_was_empty=lambda: False)

    def refresh_state_map(self) -> DataFrame:
        """Overwrite the mapping of clients to home states, log its coverage and return the mapping."""
        cardholders = self.read(CARDHOLDERS)
        home_states = geo.map_home_states(cardholders, self.read(STATES)).withColumn(
            "updated_at", F.current_timestamp()
        )
        state_map = storage.overwrite_table(home_states, self.path(STATE_MAP))
        coverage = geo.compute_mapping_coverage(cardholders, state_map).first()
        logger.info(
            "Mapped %d of %d clients with coordinates",
            coverage["mapped_cnt"],
            coverage["located_cnt"],
        )
        return state_map

    def create_absent_tables(self) -> None:
        """Create empty state map, ledger and rollup tables if they do not exist."""
        if not storage.exists(self.spark, self.path(STATE_MAP)):
            create_literal_df(self.spark, [], _STATE_MAP_COLUMNS).write.parquet(
                self.path(STATE_MAP)
            )
        tables = self._keyed_tables()
        run_per_key(self.spark, tables, lambda name: tables[name].create_if_absent())

    def publish_tables(self, tables: Collection[str] | None = None) -> None:
        """Publish the tables (all by default) as persistent views. Views of keyed tables deduplicate by key."""
        keyed_tables = self._keyed_tables()
        tables = tables or [
            CARDHOLDERS,
            MERCHANTS,
            CARDS,
            ORPHAN_CARDS,
            STATES,
            STATE_MAP,
            *keyed_tables,
        ]
        self.require(tables)
        for table in tables:
            select_all_sql = f"SELECT * FROM {storage.parquet_table_ref(self.spark, self.path(table))}"
            self._publish(
                table,
                keyed_tables[table].sql() if table in keyed_tables else select_all_sql,
            )

    def publish_marketing_view(self) -> DataFrame:
        """Publish the persistent marketing view and its source tables, and return the view."""
        tables = {"cardholders": CARDHOLDERS, "cards": CARDS, "state_map": STATE_MAP}
        self.publish_tables(tables.values())
        qualified_names = {
            placeholder: self._qualified(table) for placeholder, table in tables.items()
        }
        self._publish(
            MARKETING_VIEW, customers.MARKETING_VIEW_SQL.format(**qualified_names)
        )
        return self.spark.table(self._qualified(MARKETING_VIEW))

    def publish_rollup_views(self) -> list[str]:
        """Publish each rollup table with a persistent pass-through view, and return the view names."""
        rollup_tables = self._rollup_tables()
        self.publish_tables(rollup_tables)
        for table in rollup_tables:
            self._publish(f"view_{table}", f"SELECT * FROM {self._qualified(table)}")
        return [f"view_{table}" for table in rollup_tables]

    def publish_views(self) -> list[str]:
        """Publish all four views and return their names."""
        self.publish_marketing_view()
        return [*self.publish_rollup_views(), MARKETING_VIEW]

    def bootstrap(
        self, source_dir: str, multiline: Collection[str] = (CARDHOLDERS,)
    ) -> DataFrame:
        """Initialize the warehouse and return a report of each ``object_name``, its ``action`` and its ``row_count``.

        ``source_dir`` contains ``cardholders.csv``, ``merchants.csv``, ``payment_cards.csv`` and
        ``state_boundaries.geojson``. ``multiline`` lists the tables whose values may contain line breaks. Existing
        master data, ledger and rollups are preserved. If there are no clients, loading cards is deferred to a later run.
        """
        loaders = {
            CARDHOLDERS: partial(
                self.load_cardholders,
                f"{source_dir}/cardholders.csv",
                CARDHOLDERS in multiline,
            ),
            MERCHANTS: partial(
                self.load_merchants,
                f"{source_dir}/merchants.csv",
                MERCHANTS in multiline,
            ),
            STATES: partial(self.load_states, f"{source_dir}/state_boundaries.geojson"),
        }
        actions = run_per_key(self.spark, loaders, lambda table: loaders[table]())
        if self._is_loaded(CARDHOLDERS):
            actions[CARDS] = self.load_cards(
                f"{source_dir}/payment_cards.csv", CARDS in multiline
            )
        else:
            logger.warning(
                "The card file is not read until there are clients to own its cards"
            )
            actions[CARDS] = self.load_cards(
                create_literal_df(self.spark, [], schemas.CARDS)
            )
        self.refresh_state_map()
        self.create_absent_tables()
        self.publish_tables([MERCHANTS, ORPHAN_CARDS, STATES, LEDGER])
        actions |= {STATE_MAP: "replaced"} | dict.fromkeys(
            self._rollup_tables(), "ensured"
        )
        actions |= dict.fromkeys(self.publish_views(), "published")

        def build_report_row(name: str) -> tuple[str, str, int]:
            return name, actions[name], self.spark.table(self._qualified(name)).count()

        report_rows = run_per_key(self.spark, actions, build_report_row).values()
        return create_literal_df(
            self.spark,
            report_rows,
            "object_name string, action string, row_count bigint",
        )

    def compact(self) -> list[str]:
        """Compact the existing ledger and rollup tables and return their names. Their jobs must be stopped first."""
        existing_tables = {
            name: table
            for name, table in self._keyed_tables().items()
            if table.exists()
        }
        return list(
            run_per_key(
                self.spark,
                existing_tables,
                lambda name: existing_tables[name].compact(),
            )
        )

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.{name}"

    def _publish(self, name: str, query: str) -> None:
        # Use a separate directory for the database so that dropping it cannot delete table data.
        location = storage.to_absolute_path(self.spark, self.path("_database")).replace(
            "'", "\\'"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query}")

    def _rollup_tables(self) -> dict[str, KeyedTable]:
        return {
            f"rollup_{grain}": table
            for grain, table in get_rollup_tables(self.spark, self.location).items()
        }

    def _keyed_tables(self) -> dict[str, KeyedTable]:
        return {
            LEDGER: get_ledger_table(self.spark, self.location),
            **self._rollup_tables(),
        }

    def _raw(
        self, source: str | DataFrame, schema: StructType, multiline: bool
    ) -> DataFrame:
        if not isinstance(source, str):
            return source
        if not storage.exists(self.spark, source):
            logger.warning("There is no file at %s", source)
            return create_literal_df(self.spark, [], schema)
        return read_csv(self.spark, source, schema, multiline)

    def _is_loaded(self, table: str) -> bool:
        """Return whether the table has rows and a ``_SUCCESS`` marker, which Spark writes when a load completes."""
        is_committed = storage.exists(self.spark, f"{self.path(table)}/_SUCCESS")
        return is_committed and storage.has_rows(self.spark, self.path(table))

    def _load_once(
        self,
        table: str,
        read_source: Callable[[], DataFrame],
        source_was_empty: Callable[[], bool] = lambda: True,
    ) -> str:
        """Load a table unless already loaded. An empty result counts as skipped if ``source_was_empty`` returns true."""
        if self._is_loaded(table):
            logger.info("Skipped %s: it has rows already", table)
            return SKIPPED
        if (
            storage.overwrite_table(read_source(), self.path(table)).isEmpty()
            and source_was_empty()
        ):
            logger.warning("Skipped %s: its source is missing or empty", table)
            return SKIPPED
        return LOADED
