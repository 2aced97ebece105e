"""Ingestion jobs that load CSV exports into a table and publish the transaction history to the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.operators import events, exports
from tillwatch.operators.events import EVENT_FIELDS
from tillwatch.sources import schemas, storage
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.message_log import open_log

# Schema of a published event, with the timestamp kept as the original string.
_PUBLISHED_EVENT_SCHEMA = schemas.extend_schema(
    schemas.RAW_EVENT, order_time=schemas.TEXT
)


def _append_new_lines(df: DataFrame, location: str) -> DataFrame:
    """Append rows whose ``line_id`` is not already in the table, and return the full table."""
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)
    if storage.exists(spark, location):
        df = df.join(reader.parquet(location), "line_id", "left_anti")
    df.write.mode("append").parquet(location)
    return reader.parquet(location)


def ingest_transaction_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV export lines into ``export_transactions``, which is returned.

    Malformed lines go to ``quarantined_lines`` with their file name, text and reason. Previously
    ingested lines are skipped, so the job can be rerun whenever new files arrive.
    """
    output_dir = output_dir or storage.create_scratch_folder(spark, "ingest")
    lines_df = Dataset(spark, data_dir).export_lines()
    _append_new_lines(
        exports.get_malformed_records(lines_df), f"{output_dir}/quarantined_lines"
    )
    return _append_new_lines(
        exports.parse_valid_records(lines_df), f"{output_dir}/export_transactions"
    )


def preview_events(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the events with the lowest transaction ids for inspection before publishing."""
    publishable_df, _ = events.split_publishable(
        Dataset(spark, data_dir).transactions()
    )
    # The minimum ids of any `count` hash buckets give an upper bound on the id, which avoids a full-history shuffle.
    bucket_min_ids_df = publishable_df.groupBy(F.shiftright(F.hash("id"), 24)).agg(
        F.min("id").alias("id")
    )
    min_id_rows = bucket_min_ids_df.orderBy("id").take(count)
    candidates_df = (
        publishable_df.filter(F.col("id") <= min_id_rows[-1]["id"])
        if len(min_id_rows) == count
        else publishable_df
    )
    preview_df = candidates_df.distinct().orderBy("id").limit(count)
    return preview_df.select(
        F.row_number().over(Window.orderBy("id")).alias("row_no"), *EVENT_FIELDS
    )


def publish_transaction_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log: str | None = None,
    batch: str = "history",
) -> DataFrame:
    """Publish each row of the history as a JSON event keyed by client, and return the resulting log contents.

    ``log`` defaults to ``raw_messages.parquet`` in the output folder. Rows that cannot be converted
    to events are quarantined in ``unpublishable_transactions``. A folder-backed log accepts each
    ``batch`` name only once, so reruns are idempotent and a different history needs a new batch name.
    """
    output_dir = output_dir or storage.create_scratch_folder(spark, "publish")
    target_log = open_log(log or f"{output_dir}/raw_messages.parquet")
    publishable_df, unpublishable_df = events.split_publishable(
        Dataset(spark, data_dir).transactions()
    )
    storage.overwrite_table(
        unpublishable_df, f"{output_dir}/unpublishable_transactions"
    )

    # Sequence numbers are assigned before any shuffle, so they are deterministic across task retries.
    sequenced_df = publishable_df.withColumn(
        "seq", target_log.next_seq(spark) + F.monotonically_increasing_id()
    )
    target_log.publish(
        events.encode_messages(sequenced_df, EVENT_FIELDS, key="client_id"), batch
    )
    return events.decode_messages(
        target_log.read(spark), _PUBLISHED_EVENT_SCHEMA
    ).select("msg_key", *EVENT_FIELDS)
