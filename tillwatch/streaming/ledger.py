"""Streaming job that upserts scored payments into the ledger."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators import ledger
from tillwatch.operators.enrichment import prune_master_data
from tillwatch.operators.events import decode_scored
from tillwatch.parallel import run_in_parallel
from tillwatch.sources.batches import append_batch_if_absent
from tillwatch.sources.master import MasterSource
from tillwatch.sources.message_log import MessageLog
from tillwatch.sources.storage import materialize
from tillwatch.streaming.runner import MicroBatch, Run

ORPHANS = "ledger_orphans"
BATCH_COUNTS = "ledger_batches"


def start_ledger(
    spark: SparkSession,
    source: MessageLog,
    master_source: MasterSource,
    output_dir: str,
    run: Run,
    inverted_validity: bool = False,
    first_batch_wins: bool = False,
) -> StreamingQuery:
    """Upsert scored messages into ``ledger`` by id, creating the table if it does not exist.

    Rejected messages are written to ``ledger_orphans``, and per-batch read and rejected counts to
    ``ledger_batches``. See ``decode_scored`` for ``inverted_validity`` and ``get_ledger_table`` for
    ``first_batch_wins``.
    """
    table = ledger.get_ledger_table(spark, output_dir, first_batch_wins)
    table.create_if_absent()

    def process_batch(batch: MicroBatch) -> None:
        # Payloads account for most of a batch's size, so drop them before the lookup joins.
        decoded_df = decode_scored(
            batch.rows, ledger.LEDGER_FIELDS, inverted_validity
        ).drop("msg_key", "payload")
        decoded_df = materialize(decoded_df, "decoded")
        validated_df = materialize(
            ledger.with_rejection_reason(
                decoded_df, prune_master_data(decoded_df, master_source.master_data())
            ),
            "checked",
        )
        run_in_parallel(
            spark,
            lambda: table.upsert(
                materialize(ledger.build_ledger_entries(validated_df), "entries")
            ),
            lambda: append_batch_if_absent(
                ledger.get_rejected_messages(validated_df, batch.rows),
                f"{output_dir}/{ORPHANS}",
                batch.name,
            ),
            lambda: append_batch_if_absent(
                ledger.count_messages(validated_df),
                f"{output_dir}/{BATCH_COUNTS}",
                batch.name,
            ),
        )
        if run.compacts_after(batch):
            table.compact()

    return run.start_messages(spark, source, process_batch)
