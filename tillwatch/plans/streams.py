"""Streaming jobs that process all available messages in a data directory's logs and then stop.

Each job stores its tables and checkpoints in ``output_dir``, so a rerun resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import money_sum
from tillwatch.functions.times import HOUR, to_local_date
from tillwatch.operators import events, ledger, rollups
from tillwatch.operators.features import DEPLOYED
from tillwatch.operators.rollups import TOTAL_COLUMNS
from tillwatch.operators.velocity import VELOCITY_COLUMNS
from tillwatch.plans.training import get_or_train_two_tier_model_dir
from tillwatch.sources.batches import read_batches
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.message_log import FolderLog
from tillwatch.sources.storage import create_scratch_folder
from tillwatch.streaming import intake, scorer
from tillwatch.streaming.ledger import BATCH_COUNTS, ORPHANS, start_ledger
from tillwatch.streaming.replay import deliver_by_day, deliver_in_parts
from tillwatch.streaming.rollups import LATE_MESSAGES, start_rollups
from tillwatch.streaming.runner import Run, wait_for
from tillwatch.streaming.system import start_pipeline


def _prepare_workspace(
    spark: SparkSession, output_dir: str | None, job: str
) -> tuple[str, Run]:
    output_dir = output_dir or create_scratch_folder(spark, job)
    return output_dir, Run(f"{output_dir}/progress").stage(job)


def _open_input_log(run: Run) -> FolderLog:
    return FolderLog(f"{run.progress_dir}/inbox")


def _run_decoder(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    output_dir, run = _prepare_workspace(spark, output_dir, "decoder")
    wait_for(
        intake.start_decoder(spark, Dataset(spark, data_dir).raw_log(), output_dir, run)
    )
    return read_batches(spark, f"{output_dir}/{table}")


def stream_decode_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the raw log's JSON messages into typed events, keeping duplicates and late events."""
    return _run_decoder(spark, data_dir, output_dir, intake.EVENTS).select(
        "seq", *events.EVENT_FIELDS
    )


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the malformed raw messages. The reason is ``not_an_object`` or the first invalid field."""
    return _run_decoder(spark, data_dir, output_dir, intake.DEAD_LETTERS)


def stamp_processing_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each event with its event time, its arrival time in Asia/Seoul and the delay between them."""
    output_dir, run = _prepare_workspace(spark, output_dir, "stamper")
    wait_for(
        intake.start_stamper(spark, Dataset(spark, data_dir).raw_log(), output_dir, run)
    )
    timestamped_df = spark.read.parquet(f"{output_dir}/{intake.STAMPED_EVENTS}")
    return timestamped_df.select(
        "seq", "id", "order_time", "processed_local", "delay_ms"
    )


def stream_validity_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that each event has a known client, card and merchant and no error, and report any rejection reason."""
    output_dir, run = _prepare_workspace(spark, output_dir, "gate")
    dataset = Dataset(spark, data_dir)
    wait_for(intake.start_gate(spark, dataset.raw_log(), dataset, output_dir, run))
    return read_batches(spark, f"{output_dir}/{intake.GATED_EVENTS}").select(
        "seq", "id", "is_valid", "reject_reason"
    )


def stream_velocity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, parts: int = 2
) -> DataFrame:
    """Compute each valid event's time gap, 24-hour count and 1-hour sum from its client's history at arrival.

    The log is replayed in ``parts`` chunks. The job stops after each and restarts with its state preserved.
    """
    output_dir, run = _prepare_workspace(spark, output_dir, "velocity")
    dataset = Dataset(spark, data_dir)
    input_log = _open_input_log(run)
    for _ in deliver_in_parts(dataset.raw_log().read(spark), input_log, parts):
        wait_for(
            scorer.start_feature_stream(spark, input_log, dataset, output_dir, run)
        )
    features_df = read_batches(spark, f"{output_dir}/{scorer.SERVING_FEATURES}")
    return features_df.select("seq", "id", "client_id", *VELOCITY_COLUMNS)


def stream_serving_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The 18 model inputs of each valid event, from master data and live velocity."""
    output_dir, run = _prepare_workspace(spark, output_dir, "features")
    dataset = Dataset(spark, data_dir)
    wait_for(
        scorer.start_feature_stream(spark, dataset.raw_log(), dataset, output_dir, run)
    )
    return read_batches(spark, f"{output_dir}/{scorer.SERVING_FEATURES}").select(
        "seq", "id", *DEPLOYED.columns
    )


def stream_score_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the raw log and return the decisions as published to ``scored_messages.parquet``.

    If ``model_dir`` is omitted, both models are first trained on the transaction history in ``data_dir``.
    """
    output_dir, run = _prepare_workspace(spark, output_dir, "scorer")
    dataset = Dataset(spark, data_dir)
    scored_log = Dataset(spark, output_dir).scored_log()
    model_dir = get_or_train_two_tier_model_dir(dataset, model_dir)
    wait_for(
        scorer.start_scorer(
            spark, dataset.raw_log(), dataset, model_dir, scored_log, output_dir, run
        )
    )
    return scorer.read_decisions(spark, scored_log)


def stream_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the scorer, ledger and rollups on the raw log, and return hourly totals with their ledger row counts.

    If ``model_dir`` is omitted, both models are first trained on the transaction history in ``data_dir``.
    """
    output_dir, run = _prepare_workspace(spark, output_dir, "system")
    dataset = Dataset(spark, data_dir)
    scored_log = Dataset(spark, output_dir).scored_log()
    model_dir = get_or_train_two_tier_model_dir(dataset, model_dir)
    wait_for(
        *start_pipeline(
            spark, dataset.raw_log(), dataset, model_dir, scored_log, output_dir, run
        )
    )
    ledger_df = ledger.get_ledger_table(spark, output_dir).read()
    ledger_counts_df = rollups.group_by_window_and_merchant(
        ledger_df, "order_time", HOUR
    ).agg(F.count("*").alias("ledger_cnt"))
    hourly_df = (
        rollups.get_rollup_tables(spark, output_dir)["1h"]
        .read()
        .join(ledger_counts_df, list(rollups.ROLLUP_KEYS), "left")
    )
    return hourly_df.select(
        "window_start", "merchant_id", *TOTAL_COLUMNS, "ledger_cnt"
    ).fillna({"ledger_cnt": 0})


def _run_ledger(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    output_dir, run = _prepare_workspace(spark, output_dir, "ledger")
    dataset = Dataset(spark, data_dir)
    wait_for(start_ledger(spark, dataset.scored_log(), dataset, output_dir, run))
    return output_dir


def stream_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ledger from the scored log: one row per payment with valid foreign keys (first write wins)."""
    return (
        ledger.get_ledger_table(spark, _run_ledger(spark, data_dir, output_dir))
        .read()
        .select(*ledger.LEDGER_COLUMNS)
    )


def ledger_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the scored messages rejected by the ledger, retained with their reason and payload to avoid data loss."""
    return read_batches(spark, f"{_run_ledger(spark, data_dir, output_dir)}/{ORPHANS}")


def ledger_resume_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new ledger from the scored log incrementally, one run per arrival date, and return per-run metrics."""
    output_dir, run = _prepare_workspace(spark, None, "ledger")
    dataset = Dataset(spark, data_dir)
    input_log = _open_input_log(run)
    table = ledger.get_ledger_table(spark, output_dir)
    run_metrics, previous_totals = [], (0, 0, 0)
    for delivery_date in deliver_by_day(dataset.scored_log().read(spark), input_log):
        wait_for(
            start_ledger(
                spark, input_log, dataset, output_dir, run, first_batch_wins=True
            )
        )
        batch_counts_df = read_batches(spark, f"{output_dir}/{BATCH_COUNTS}")
        row_count, total_amount = (
            table.read().agg(F.count("*"), money_sum(F.col("amount"))).first()
        )
        current_totals = (
            *batch_counts_df.agg(F.sum("read_cnt"), F.sum("refused_cnt")).first(),
            row_count,
        )
        read, rejected, inserted = (
            curr - prev
            for curr, prev in zip(current_totals, previous_totals, strict=True)
        )
        run_metrics.append(
            (
                delivery_date,
                read,
                rejected,
                inserted,
                read - rejected - inserted,
                row_count,
                total_amount,
            )
        )
        previous_totals = current_totals
    return create_literal_df(
        spark,
        run_metrics,
        """delivery_date date, read_cnt bigint, refused_cnt bigint, inserted_cnt bigint, repeated_cnt bigint,
        ledger_rows bigint, ledger_amount decimal(18,2)""",
    )


def stream_merchant_rollups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute minute, hour and day totals per merchant. The backlog is read as one batch, so no message is late."""
    output_dir, run = _prepare_workspace(spark, output_dir, "rollups")
    wait_for(
        start_rollups(spark, Dataset(spark, data_dir).scored_log(), output_dir, run)
    )
    return rollups.read_all_grains(rollups.get_rollup_tables(spark, output_dir))


def stream_rollups_by_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute merchant rollups by processing time to show the load each merchant puts on the system."""
    output_dir, run = _prepare_workspace(spark, output_dir, "arrival-rollups")
    wait_for(
        start_rollups(
            spark,
            Dataset(spark, data_dir).scored_log(),
            output_dir,
            run,
            by_arrival=True,
        )
    )
    return rollups.read_all_grains(rollups.get_rollup_tables(spark, output_dir))


def _run_rollups_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None, **options: object
) -> str:
    output_dir, run = _prepare_workspace(spark, output_dir, "daily-rollups")
    input_log = _open_input_log(run)
    messages_df = Dataset(spark, data_dir).scored_log().read(spark)
    # Replay an empty log as one empty batch so that the job still creates its tables.
    for _ in (
        deliver_in_parts(messages_df, input_log, 1)
        if messages_df.isEmpty()
        else deliver_by_day(messages_df, input_log)
    ):
        wait_for(start_rollups(spark, input_log, output_dir, run, **options))
    return output_dir


def stream_rollups_late_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute rollups from a day-by-day replay of the log with a five-minute watermark.

    A late message may be dropped from its minute window but still count in its hour or day window.
    """
    output_dir = _run_rollups_by_day(spark, data_dir, output_dir)
    return rollups.read_all_grains(rollups.get_rollup_tables(spark, output_dir))


def rollup_late_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the late messages dropped in a day-by-day replay, once per grain, with the watermark that excluded them."""
    return read_batches(
        spark, f"{_run_rollups_by_day(spark, data_dir, output_dir)}/{LATE_MESSAGES}"
    )


def rollup_resume_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log day by day without a watermark and return daily totals with their first and last arrival dates."""
    output_dir = _run_rollups_by_day(
        spark, data_dir, output_dir, lateness=None, grains=["1d"]
    )
    daily_df = rollups.get_rollup_tables(spark, output_dir)["1d"].read()
    delivery_columns = [
        to_local_date(F.col(f"{prefix}_arrival")).alias(f"{prefix}_delivery")
        for prefix in ("first", "last")
    ]
    return daily_df.select(
        "window_start", "merchant_id", *TOTAL_COLUMNS, *delivery_columns
    )
