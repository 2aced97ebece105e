"""Streaming scorer: decode, validate, enrich, add velocity features, apply both models and publish."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import format_timestamp
from tillwatch.models.serving import ServingModels
from tillwatch.operators.enrichment import PARTY_KEYS, prune_master_data
from tillwatch.operators.events import (
    EVENT_FIELDS,
    decode_messages,
    encode_messages,
    validate_events,
)
from tillwatch.operators.features import (
    DEPLOYED,
    SERVING_ATTRIBUTES,
    SERVING_PIN_YEAR,
    build_serving_features,
)
from tillwatch.operators.skew import KeyValues, hot_key_rows, collect_key_values
from tillwatch.operators.tiers import TIER1, TIER2
from tillwatch.parallel import run_in_parallel
from tillwatch.session import changed_settings
from tillwatch.sources import schemas
from tillwatch.sources.batches import append_batch_if_absent
from tillwatch.sources.master import MasterSource
from tillwatch.sources.message_log import MessageLog
from tillwatch.sources.storage import materialize
from tillwatch.streaming.history import VelocityHistory
from tillwatch.streaming.intake import decode_batch
from tillwatch.streaming.runner import MicroBatch, Run

SERVING_FEATURES = "serving_features"

# A batch is small if it has few enough events to collect their keys and its clients have at most this many history rows.
SMALL_HISTORY_ROWS = 50_000
# For small batches, adaptive query execution, code generation and task scheduling cost more than the processing itself.
SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
}


def _start_validated_stream(
    spark: SparkSession,
    source: MessageLog,
    master: MasterSource,
    output_dir: str,
    run: Run,
    write_batch: Callable[[MicroBatch, DataFrame, DataFrame], None],
) -> StreamingQuery:
    """Start a query that passes each batch's valid and rejected events to ``write_batch``.

    Valid events are enriched with master data and velocity features.
    """
    history = VelocityHistory(f"{run.progress_dir}/velocity")

    def validate_payments(payments: DataFrame, keys: KeyValues) -> DataFrame:
        pruned_master = prune_master_data(payments, master.master_data(), keys)
        return materialize(
            validate_events(payments, pruned_master, SERVING_ATTRIBUTES), "gated"
        )

    def process_batch(batch: MicroBatch) -> None:
        def process_payments(payments: DataFrame, keys: KeyValues) -> None:
            # History can be read in parallel with validation: it stays unchanged for clients with only rejected events.
            validated_df, prior_history = run_in_parallel(
                spark,
                lambda: validate_payments(payments, keys),
                lambda: history.recall(payments, batch.number, keys),
            )
            rejected_df = validated_df.filter(~F.col("is_valid"))
            history.advance(
                validated_df.filter("is_valid"),
                batch.number,
                prior_history,
                lambda valid_df: write_batch(batch, valid_df, rejected_df),
            )

        def process_with_tuned_settings(payments: DataFrame) -> None:
            keys = collect_key_values(payments, *PARTY_KEYS)
            max_history_rows = min(
                SMALL_HISTORY_ROWS, hot_key_rows(payments.sparkSession)
            )
            is_small_batch = keys["client_id"] is not None and history.holds_at_most(
                max_history_rows, payments, batch.number, keys
            )
            # Each streaming query has its own session, so these settings do not affect other jobs.
            with changed_settings(
                payments.sparkSession, SMALL_BATCH_SETTINGS if is_small_batch else {}
            ):
                process_payments(payments, keys)

        decode_batch(batch, output_dir, process_with_tuned_settings)

    return run.start_messages(spark, source, process_batch)


def _write_features(
    batch: MicroBatch,
    valid_df: DataFrame,
    output_dir: str,
    pin_year: int = SERVING_PIN_YEAR,
) -> None:
    features = build_serving_features(valid_df, pin_year).select(
        "seq", "id", "client_id", *DEPLOYED.columns
    )
    append_batch_if_absent(features, f"{output_dir}/{SERVING_FEATURES}", batch.name)


def decide(
    valid_df: DataFrame,
    rejected_df: DataFrame,
    models: ServingModels,
    pin_year: int = SERVING_PIN_YEAR,
) -> DataFrame:
    """Return a fraud decision for every event, preserving the original event fields.

    Valid events must include ``SERVING_ATTRIBUTES`` and velocity features. Rejected events get null
    probabilities and have neither fraud flag set.
    """
    cascade = models.cascade
    original_event = F.struct("seq", *EVENT_FIELDS, "is_valid")
    features = build_serving_features(
        valid_df.withColumn("event", original_event), pin_year
    )
    scored_df = models.score(features).select("event", TIER1, TIER2)
    return scored_df.unionByName(
        rejected_df.select(original_event.alias("event")), allowMissingColumns=True
    ).select(
        "event.*",
        TIER1,
        TIER2,
        *cascade.thresholds(),
        cascade.is_fraud().alias("is_fraud"),
        cascade.is_severe_fraud().alias("is_severe_fraud"),
    )


def start_feature_stream(
    spark: SparkSession,
    source: MessageLog,
    master: MasterSource,
    output_dir: str,
    run: Run,
) -> StreamingQuery:
    """Start a query that writes each valid event's features to ``serving_features``, in model input order."""

    def write_batch(
        batch: MicroBatch, valid_df: DataFrame, rejected_df: DataFrame
    ) -> None:
        _write_features(batch, valid_df, output_dir)

    return _start_validated_stream(spark, source, master, output_dir, run, write_batch)


def start_scorer(
    spark: SparkSession,
    source: MessageLog,
    master: MasterSource,
    model_dir: str | Sequence[str],
    target: MessageLog,
    output_dir: str,
    run: Run,
    pin_year: int = SERVING_PIN_YEAR,
    keep_features: bool = False,
) -> StreamingQuery:
    """Start a query that publishes a decision to ``target`` for every well-formed message in ``source``.

    ``model_dir`` is the directory of a saved two-tier model, or the directories of a block model and
    a challenge model. Malformed messages are written to ``dead_letters`` in ``output_dir``. If
    ``keep_features`` is set, the model inputs are written to ``serving_features``. Decisions retain
    their event time, add ``processed_at``, and are keyed by ID so that duplicates of a payment stay in
    order. PIN age is computed relative to ``pin_year``. The job fails if a client's messages reach the
    log out of ``seq`` order.
    """
    models = ServingModels.load(spark, model_dir)

    def publish_decisions(
        batch: MicroBatch, valid_df: DataFrame, rejected_df: DataFrame
    ) -> None:
        if keep_features:
            _write_features(batch, valid_df, output_dir, pin_year)
        decisions = decide(valid_df, rejected_df, models, pin_year).withColumns(
            {
                "order_time": format_timestamp(F.col("order_time")),
                "processed_at": format_timestamp(F.current_timestamp()),
            }
        )
        target.publish(
            encode_messages(
                decisions, [*schemas.DECISION.names, "processed_at"], key="id"
            ),
            batch.name,
        )

    return _start_validated_stream(
        spark, source, master, output_dir, run, publish_decisions
    )


def read_decisions(spark: SparkSession, log: MessageLog) -> DataFrame:
    """Read the decisions that a scorer has published to the log."""
    return decode_messages(log.read(spark), schemas.DECISION).select(
        "seq", *schemas.DECISION.names
    )
