"""Jobs that map clients to their home states and build the marketing views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import customers, geo
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.storage import create_scratch_folder
from tillwatch.warehouse import Warehouse


def _load_home_states(dataset: Dataset) -> DataFrame:
    return geo.map_home_states(
        dataset.cardholders(), geo.parse_state_shapes(dataset.boundary_features())
    )


def _build_warehouse_with_geography(
    dataset: Dataset, location: str | None
) -> Warehouse:
    warehouse = Warehouse(
        dataset.spark, location or create_scratch_folder(dataset.spark, "warehouse")
    )
    warehouse.load_cardholders(dataset.cardholders())
    warehouse.load_states(dataset.boundary_features())
    return warehouse


def refresh_user_state_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map every client's home to the state that contains it, and overwrite the mapping in the warehouse.

    Clients and state shapes are first loaded into the warehouse at ``output_dir`` if they are missing.
    """
    warehouse = _build_warehouse_with_geography(Dataset(spark, data_dir), output_dir)
    return warehouse.refresh_state_map().select("client_id", "state_code", "state_name")


def customer_marketing_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the marketing view: every client with age band, debt ratio, home state and cards.

    Its source tables are first loaded into the warehouse at ``output_dir`` if they are missing.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _build_warehouse_with_geography(dataset, output_dir)
    warehouse.load_cards(dataset.cards())
    warehouse.refresh_state_map()
    return warehouse.publish_marketing_view()


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of how many clients with coordinates map to a known state."""
    dataset = Dataset(spark, data_dir)
    return geo.compute_mapping_coverage(
        dataset.cardholders(), _load_home_states(dataset)
    )


def marketing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clients, cards, credit limits, mean income and mean credit score by home state and age band for dashboards."""
    dataset = Dataset(spark, data_dir)
    return customers.summarize_segments(
        customers.parse_cardholders(dataset.cardholders()),
        customers.parse_cards(dataset.cards()),
        _load_home_states(dataset),
    )
