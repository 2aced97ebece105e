"""Utilities for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.operators.running import with_running_aggregates, running_sum
from tillwatch.sources import storage
from tillwatch.sources.message_log import MessageLog


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. After a failure, it is replayed with the same rows, number and name."""

    rows: DataFrame
    number: int
    name: str


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger configuration for a streaming job.

    With an ``interval`` such as ``10 seconds``, the job runs until it is stopped. Without one, it
    processes the available data and terminates. In both cases it resumes from ``progress_dir``. The
    ledger and rollup jobs compact their tables every ``batches_per_compaction`` batches.
    """

    progress_dir: str
    interval: str | None = None
    batches_per_compaction: int = 100

    @property
    def checkpoint_dir(self) -> str:
        """The checkpoint location for the query's offsets and state."""
        return f"{self.progress_dir}/checkpoint"

    def compacts_after(self, batch: MicroBatch) -> bool:
        """Return whether the job's tables should be compacted after this batch."""
        return (batch.number + 1) % self.batches_per_compaction == 0

    def stage(self, name: str) -> Run:
        """Return a copy with a separate progress directory, so the named stage resumes independently."""
        return replace(self, progress_dir=f"{self.progress_dir}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a writer whose sink is already configured."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint_dir)
            .start()
        )

    def start_batches(
        self,
        stream_df: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``handler``, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # Batch numbers restart with a new progress directory, so include the query ID to keep names unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with storage.scratch_scope():
                handler(
                    MicroBatch(batch_df, batch_number, f"{query_id}-{batch_number:010}")
                )

        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def start_messages(
        self,
        spark: SparkSession,
        source: MessageLog,
        handler: Callable[[MicroBatch], None],
    ) -> StreamingQuery:
        """Start a query that passes a log's messages to ``handler`` in batches of increasing ``seq`` ranges.

        Each Spark micro-batch is split into chunks of at most the log's ``max_messages_per_batch``. Before the first
        chunk, a marker records the batch number, chunk count and chunk size, so a replayed batch is split and numbered
        identically. After each chunk, a completion marker lets replays skip it. Markers are empty directories.
        """
        markers_dir = f"{self.progress_dir}/cuts"
        marker_paths = storage.glob_paths(spark, f"{markers_dir}/delivery-*")
        splits = sorted(
            tuple(map(int, path.rsplit("-", 3)[1:])) for path in marker_paths
        )

        def process_in_chunks(batch: MicroBatch) -> None:
            first_chunk_number = batch.number + sum(
                parts - 1
                for batch_number, parts, _ in splits
                if batch_number < batch.number
            )
            if source.max_messages_per_batch and not (
                splits and splits[-1][0] == batch.number
            ):
                chunk_size = source.max_messages_per_batch
                if (parts := math.ceil(batch.rows.count() / chunk_size)) > 1:
                    storage.make_folder(
                        spark,
                        f"{markers_dir}/delivery-{batch.number}-{parts}-{chunk_size}",
                    )
                    splits.append((batch.number, parts, chunk_size))
            if not splits or splits[-1][0] != batch.number:
                handler(replace(batch, number=first_chunk_number))
                return
            _, parts, chunk_size = splits[-1]
            for chunk_index, chunk_df in enumerate(
                _iter_chunks(batch.rows, parts, chunk_size)
            ):
                done_marker = f"{markers_dir}/delivery-{batch.number}-{parts}-{chunk_size}/done-{chunk_index}"
                if not storage.exists(spark, done_marker):
                    with storage.scratch_scope():
                        handler(
                            MicroBatch(
                                chunk_df,
                                first_chunk_number + chunk_index,
                                f"{batch.name}-{chunk_index:06}",
                            )
                        )
                    storage.make_folder(spark, done_marker)

        return self.start_batches(source.stream(spark), process_in_chunks)


def _iter_chunks(
    messages: DataFrame, parts: int, chunk_size: int
) -> Iterator[DataFrame]:
    """Split the messages by ``seq`` order into ``parts`` chunks of at most ``chunk_size`` rows."""
    spark = messages.sparkSession
    staging_path = f"{storage.create_scratch_folder(spark, 'backlog')}/parts"
    numbered_df = with_running_aggregates(
        messages, [], ["seq"], {"part": running_sum(F.lit(1))}
    )
    numbered_df.withColumn(
        "part", F.floor((F.col("part") - 1) / chunk_size)
    ).write.parquet(staging_path, partitionBy="part")
    return (
        spark.read.schema(messages.schema).parquet(f"{staging_path}/part={chunk_index}")
        for chunk_index in range(parts)
    )


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
