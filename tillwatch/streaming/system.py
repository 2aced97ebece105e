"""Orchestration of the end-to-end streaming pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.features import SERVING_PIN_YEAR
from tillwatch.sources.master import MasterSource
from tillwatch.sources.message_log import MessageLog
from tillwatch.streaming.ledger import start_ledger
from tillwatch.streaming.rollups import WATERMARK_DELAY, start_rollups
from tillwatch.streaming.runner import Run, wait_for
from tillwatch.streaming.scorer import start_scorer


def start_pipeline(
    spark: SparkSession,
    source: MessageLog,
    master: MasterSource,
    model_dir: str | Sequence[str],
    scored_log: MessageLog,
    output_dir: str,
    run: Run,
    pin_year: int = SERVING_PIN_YEAR,
    lateness: str | None = WATERMARK_DELAY,
    by_arrival: bool = False,
) -> list[StreamingQuery]:
    """Start the scorer, which publishes to ``scored_log``, and the ledger and rollup jobs that consume it.

    Each stage has its own checkpoint. Without a trigger interval, the scorer runs to completion first,
    since the downstream jobs only process the data available when they start. If a stage fails to start,
    the others are stopped. See ``start_rollups`` for ``lateness`` and ``by_arrival``.
    """
    with ExitStack() as on_failure:
        scorer_query = start_scorer(
            spark,
            source,
            master,
            model_dir,
            scored_log,
            output_dir,
            run.stage("scorer"),
            pin_year,
        )
        on_failure.callback(scorer_query.stop)
        if run.interval is None:
            wait_for(scorer_query)
        ledger_query = start_ledger(
            spark, scored_log, master, output_dir, run.stage("ledger")
        )
        on_failure.callback(ledger_query.stop)
        rollups_query = start_rollups(
            spark, scored_log, output_dir, run.stage("rollups"), lateness, by_arrival
        )
        on_failure.pop_all()
    return [scorer_query, ledger_query, rollups_query]
