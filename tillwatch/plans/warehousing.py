"""Jobs that load a warehouse incrementally and query it the way downstream consumers do."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import money_sum
from tillwatch.operators import ledger
from tillwatch.parallel import run_in_parallel
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.message_log import FolderLog
from tillwatch.sources.storage import create_scratch_folder
from tillwatch.streaming.ledger import start_ledger
from tillwatch.streaming.replay import deliver_by_day
from tillwatch.streaming.rollups import start_rollups
from tillwatch.streaming.runner import Run, wait_for
from tillwatch.warehouse import (
    MARKETING_VIEW,
    MERCHANTS,
    STATE_MAP,
    CatalogTables,
    Warehouse,
)

_VIEW_METRICS_SCHEMA = """stage int, view_name string, row_count bigint, txn_cnt bigint, amount_sum decimal(18,2),
    fraud_cnt bigint, valid_cnt bigint, mapped_cnt bigint"""


def _create_warehouse_with_master_data(
    dataset: Dataset, location: str | None, name: str | None
) -> Warehouse:
    warehouse = Warehouse(
        dataset.spark,
        location or create_scratch_folder(dataset.spark, "warehouse"),
        name,
    )
    run_in_parallel(
        dataset.spark,
        lambda: (
            warehouse.load_cardholders(dataset.cardholders()),
            warehouse.load_cards(dataset.cards()),
        ),
        lambda: warehouse.load_merchants(dataset.merchants()),
        lambda: warehouse.load_states(dataset.boundary_features()),
        warehouse.create_absent_tables,
    )
    return warehouse


def _iter_daily_runs(
    dataset: Dataset, output_dir: str, job_name: str
) -> Iterator[tuple[FolderLog, Run]]:
    """Replay the scored log one day at a time, yielding the job's inbox and run after each day."""
    run = Run(f"{output_dir}/progress").stage(job_name)
    inbox = FolderLog(f"{run.progress_dir}/inbox")
    return (
        (inbox, run)
        for _ in deliver_by_day(dataset.scored_log().read(dataset.spark), inbox)
    )


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of per-row hashes over all columns."""
    row_json = F.to_json(
        F.struct("*"), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    return tuple(
        df.agg(F.count("*"), F.sum(F.xxhash64(row_json).cast("decimal(38,0)"))).first()
    )


def compact_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ledger from daily batches of the scored log, compacting modified partitions after each batch.

    The first batch containing an id takes precedence. The job fails if compaction changes any data.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark, "ledger")
    table = ledger.get_ledger_table(spark, output_dir)
    table.create_if_absent()
    for inbox, run in _iter_daily_runs(dataset, output_dir, "compacted-ledger"):
        wait_for(
            start_ledger(spark, inbox, dataset, output_dir, run, first_batch_wins=True)
        )
        checksum_before = _compute_checksum(table.read())
        compacted_days = table.compact()
        if _compute_checksum(table.read()) != checksum_before:
            raise RuntimeError(
                f"Compacting {', '.join(map(str, compacted_days))} changed the ledger at {table.location}"
            )
    return table.read().select(*ledger.LEDGER_COLUMNS)


def warehouse_fraud_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Load the ledger in daily batches and report payments and fraud by day, home state and merchant category.

    The tables are published to the database ``name``. A separate session builds the report using only the catalog.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse_with_master_data(dataset, output_dir, name)
    warehouse.refresh_state_map()
    warehouse.publish_tables()
    for inbox, run in _iter_daily_runs(dataset, warehouse.location, "daily-ledger"):
        wait_for(
            start_ledger(
                spark,
                inbox,
                CatalogTables(spark, warehouse.database),
                warehouse.location,
                run,
            )
        )
    catalog = CatalogTables(spark.newSession(), warehouse.database)
    return ledger.build_fraud_report(
        *map(catalog.read, (ledger.LEDGER, STATE_MAP, MERCHANTS))
    )


def _compute_view_metrics(catalog: CatalogTables, name: str) -> DataFrame:
    counts = {
        column: F.coalesce(F.sum(column), F.lit(0))
        for column in ("txn_cnt", "fraud_cnt", "valid_cnt")
    }
    rollup_metrics = [
        counts["txn_cnt"],
        money_sum(F.col("amount_sum")),
        counts["fraud_cnt"],
        counts["valid_cnt"],
        None,
    ]
    metrics = (
        [None] * 4 + [F.count("state_code")]
        if name == MARKETING_VIEW
        else rollup_metrics
    )
    return catalog.read(name).agg(F.lit(name), F.count("*"), *map(F.lit, metrics))


def serve_dashboard_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Publish the four dashboard views once and collect their metrics from a separate session at each load stage.

    Stage 0 has only master data, stage 1 maps clients to states, and each later stage loads one daily
    batch of the scored log into the rollups.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse_with_master_data(dataset, output_dir, name)
    views = warehouse.publish_views()
    catalog = CatalogTables(spark.newSession(), warehouse.database)

    def collect_metrics() -> list[tuple]:
        return reduce(
            DataFrame.union, [_compute_view_metrics(catalog, view) for view in views]
        ).collect()

    snapshots = [collect_metrics()]
    warehouse.refresh_state_map()
    snapshots.append(collect_metrics())
    for inbox, run in _iter_daily_runs(dataset, warehouse.location, "daily-rollups"):
        wait_for(start_rollups(spark, inbox, warehouse.location, run))
        snapshots.append(collect_metrics())
    return create_literal_df(
        spark,
        [(stage, *row) for stage, rows in enumerate(snapshots) for row in rows],
        _VIEW_METRICS_SCHEMA,
    )
