"""Streaming job that maintains the merchant rollups from the scored stream."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import add_duration
from tillwatch.operators import rollups
from tillwatch.operators.events import decode_scored
from tillwatch.operators.rollups import GRAINS
from tillwatch.parallel import run_per_key, run_in_parallel
from tillwatch.sources.batches import append_batch_if_absent
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.message_log import MessageLog
from tillwatch.streaming.runner import MicroBatch, Run

logger = logging.getLogger(__name__)

WATERMARK_DELAY = "5 minutes"
LATE_MESSAGES = "late_messages"
LATE_COUNTS = "late_counts"

_ROWS_PER_TASK = 250_000

# The initial watermark is the Unix epoch, so pre-1970 events would be late even in the first batch.
# To avoid this, timestamps are shifted past the epoch by a whole number of days during windowing.
_ERA = timedelta(days=800_000)


def _assign_windows(df: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Explode each message into one row per ``grain``, with its tumbling ``window``."""
    for grain in grains:
        df = df.withColumn(
            grain, F.window("time", f"{GRAINS[grain].total_seconds():.0f} seconds")
        )
    windows = F.array(
        *[
            F.struct(F.lit(grain).alias("grain"), F.col(grain).alias("window"))
            for grain in grains
        ]
    )
    # Preserve the window column's metadata, which links it to the watermark.
    return df.select("*", F.inline(windows)).withMetadata(
        "window", df.schema[grains[0]].metadata
    )


def _build_totals_and_messages(
    payments: DataFrame, time_col: Column, lateness: str | None, grains: Sequence[str]
) -> DataFrame:
    """Compute running totals for all grains in a single aggregation.

    If ``lateness`` is set, the aggregation may drop late messages, so the individual messages are unioned with the
    totals. Message rows have a ``seq``; total rows have a null ``seq``.
    """
    shifted_df = payments.filter(F.col("is_object") & time_col.isNotNull()).withColumn(
        "time", add_duration(time_col, _ERA)
    )
    windowed_df = _assign_windows(
        shifted_df.withWatermark("time", lateness) if lateness else shifted_df, grains
    )
    window_bounds = {
        f"window_{bound}": add_duration(F.col(f"window.{bound}"), -_ERA)
        for bound in ("start", "end")
    }
    by_merchant = windowed_df.groupBy("grain", "window", rollups.merchant_key())
    totals = (
        by_merchant.agg(
            *rollups.payment_aggregates(), *rollups.arrival_time_aggregates()
        )
        .withColumns(window_bounds)
        .drop("window")
    )
    if not lateness:
        return totals.withColumn("seq", F.lit(None).cast("bigint"))
    messages = _assign_windows(shifted_df, grains).withColumns(window_bounds)
    messages = messages.select(
        "grain",
        "seq",
        "id",
        "order_time",
        rollups.merchant_key(),
        "amount",
        *window_bounds,
    )
    return totals.unionByName(messages, allowMissingColumns=True)


def _read_previous_watermark(
    spark: SparkSession, run: Run, batch_number: int
) -> Column:
    """Read the previous batch's watermark from the checkpoint. Spark uses it as this batch's late-data cutoff."""
    if batch_number == 0:
        return F.lit(None).cast("timestamp")
    offset_log = spark.read.text(
        f"{run.checkpoint_dir}/offsets/{batch_number - 1}", wholetext=True
    ).first()[0]
    return add_duration(
        F.timestamp_millis(
            F.lit(json.loads(offset_log.splitlines()[1])["batchWatermarkMs"])
        ),
        -_ERA,
    )


def start_rollups(
    spark: SparkSession,
    source: MessageLog,
    output_dir: str,
    run: Run,
    lateness: str | None = WATERMARK_DELAY,
    by_arrival: bool = False,
    inverted_validity: bool = False,
    grains: Sequence[str] = tuple(GRAINS),
) -> StreamingQuery:
    """Start a query that upserts each batch's updated totals into ``rollup_1m``, ``rollup_1h`` and ``rollup_1d``.

    ``lateness`` is the watermark delay: a window closes once an earlier batch contains an event timestamped that long
    after the window's end, however far in the future the event is. The window's state is then evicted, and its late
    messages are written to ``late_messages`` with the watermark that closed it. ``late_counts`` records their count
    per batch and grain. Without ``lateness``, windows never close and state for the selected ``grains`` is unbounded.

    ``by_arrival`` windows each JSON object by its log append time instead of ``order_time``, so incorrect producer
    timestamps have no effect. See ``decode_scored`` for ``inverted_validity``.
    """
    tables = rollups.get_rollup_tables(spark, output_dir)
    run_per_key(spark, grains, lambda grain: tables[grain].create_if_absent())
    is_total = F.col("seq").isNull()

    def record_late_messages(
        batch: MicroBatch, late_df: DataFrame, late_counts: dict[str, int]
    ) -> None:
        if any(late_counts.values()):
            logger.warning(
                "Batch %d came too late for some windows. Messages dropped: %s",
                batch.number,
                late_counts,
            )
        if any(late_counts.values()) or batch.number == 0:
            columns = (
                "grain",
                "seq",
                "id",
                "order_time",
                "merchant_id",
                "amount",
                "window_start",
                "cut_off",
            )
            append_batch_if_absent(
                late_df.select(*columns), f"{output_dir}/{LATE_MESSAGES}", batch.name
            )
        if late_counts:
            report_rows = [
                (batch.number, grain, late_counts.get(grain, 0)) for grain in grains
            ]
            report_df = create_literal_df(
                spark, report_rows, "batch bigint, grain string, dropped_cnt bigint"
            )
            append_batch_if_absent(
                report_df.coalesce(1), f"{output_dir}/{LATE_COUNTS}", batch.name
            )

    def process_batch(batch: MicroBatch) -> None:
        timestamp_cols = {
            "updated_at": F.current_timestamp(),
            "cut_off": _read_previous_watermark(spark, run, batch.number),
        }
        totals_and_late_df = (
            batch.rows.withColumns(timestamp_cols)
            .filter(is_total | (F.col("window_end") <= F.col("cut_off")))
            .persist()
        )
        try:
            # This action also executes no-data batches, in which Spark evicts the state of closed windows.
            counts = (
                totals_and_late_df.groupBy("grain")
                .agg(F.count_if(is_total), F.count_if(~is_total))
                .collect()
            )
            coalesced_df = totals_and_late_df.coalesce(
                max(
                    1,
                    math.ceil(
                        sum(num_totals + num_late for _, num_totals, num_late in counts)
                        / _ROWS_PER_TASK
                    ),
                )
            )

            def upsert_rollup(grain: str) -> None:
                if counts:
                    tables[grain].upsert(
                        coalesced_df.filter(is_total & (F.col("grain") == grain))
                    )
                if run.compacts_after(batch):
                    tables[grain].compact()

            steps = [lambda: run_per_key(spark, grains, upsert_rollup)]
            if lateness:
                steps.append(
                    lambda: record_late_messages(
                        batch,
                        coalesced_df.filter(~is_total),
                        {grain: num_late for grain, _, num_late in counts},
                    )
                )
            run_in_parallel(spark, *steps)
        finally:
            totals_and_late_df.unpersist()

    payments = decode_scored(
        source.stream(spark), ("id", *rollups.ROLLUP_FIELDS), inverted_validity
    )
    time_col = F.col("appended_at" if by_arrival else "order_time")
    return run.start_batches(
        _build_totals_and_messages(payments, time_col, lateness, grains),
        process_batch,
        output_mode="update",
    )
