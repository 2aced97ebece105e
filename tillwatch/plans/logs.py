"""Batch jobs that backfill, validate or reproduce the output of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import BUSINESS_TIMEZONE, to_local_date, read_time
from tillwatch.models.serving import ServingModels
from tillwatch.operators import events, ledger, rollups
from tillwatch.operators.cleaning import get_first_per_key, deduplicate_by_id
from tillwatch.operators.features import SERVING_ATTRIBUTES
from tillwatch.operators.live_velocity import history_entries, with_live_velocity
from tillwatch.operators.rollups import ROLLUP_FIELDS
from tillwatch.operators.velocity import VELOCITY_COLUMNS, with_client_velocity
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.storage import materialize, create_scratch_folder
from tillwatch.streaming.scorer import decide
from tillwatch.warehouse import Warehouse


def _read_scored_payments(data: Dataset, *fields: str) -> DataFrame:
    return events.decode_scored(data.scored_log().read(data.spark), fields).select(
        "seq", "appended_at", *fields
    )


def _with_live_velocity(valid_df: DataFrame) -> DataFrame:
    """Add velocity features to materialized valid events using the live scorer's logic."""
    return valid_df.join(
        with_live_velocity(history_entries(valid_df)).select("seq", *VELOCITY_COLUMNS),
        "seq",
    )


def merchant_rollup_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the three rollup tables from the stored log and publish their views.

    Unlike the streaming job, this deduplicates payments, keeping the first message, and drops no late data.
    """
    output_dir = output_dir or create_scratch_folder(spark, "backfill")
    messages_df = _read_scored_payments(
        Dataset(spark, data_dir), "id", *ROLLUP_FIELDS
    ).dropna(subset=["id", "order_time"])
    tables = rollups.get_rollup_tables(spark, output_dir)
    rollups.rebuild_rollups(get_first_per_key(messages_df, ["id"], "seq"), tables)
    Warehouse(spark, output_dir).publish_rollup_views()
    return rollups.read_all_grains(tables)


def rollup_by_processing_day(
    spark: SparkSession, data_dir: str, zone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Aggregate payment totals by merchant and local processing date."""
    messages_df = _read_scored_payments(
        Dataset(spark, data_dir), "id", *ROLLUP_FIELDS
    ).dropna(subset=["id"])
    local_day = to_local_date(F.col("appended_at"), zone).alias("local_day")
    return messages_df.groupBy(local_day, rollups.merchant_key()).agg(
        *rollups.payment_aggregates()
    )


def ledger_rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rollups with the ledger by day and merchant, accounting for duplicate and rejected messages."""
    data = Dataset(spark, data_dir)
    messages_df = _read_scored_payments(data, *events.REQUIRED_FIELDS)
    return ledger.reconcile(
        ledger.with_rejection_reason(messages_df, data.master_data())
    )


def velocity_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how far each live velocity feature differs from what training gives the same payment.

    The scorer goes by arrival, keeps signs and forgets after a day. Training goes by event time,
    takes sizes and sees each payment once.
    """
    data = Dataset(spark, data_dir)
    validated_df = events.validate_events(
        events.get_valid_events(events.decode_raw(data.raw_log().read(spark))),
        data.master_data(),
    )
    valid_df = materialize(
        validated_df.filter("is_valid").select("seq", *events.REQUIRED_FIELDS), "valid"
    )
    payments_df = get_first_per_key(
        _with_live_velocity(valid_df), ["id"], "seq"
    ).select(
        "id",
        "client_id",
        F.col("order_time").alias("txn_time"),
        F.abs("amount").alias("amount"),
        *[F.col(name).alias(f"live_{name}") for name in VELOCITY_COLUMNS],
    )

    def build_skew_metrics(name: str) -> Column:
        difference = F.col(f"live_{name}") - F.col(name)
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("compared_cnt"),
            F.count_if(difference > 0).alias("live_higher_cnt"),
            F.count_if(difference < 0).alias("live_lower_cnt"),
            F.avg(F.abs(difference).cast("double")).alias("mean_abs_diff"),
        )

    comparison_df = with_client_velocity(materialize(payments_df, "payments"))
    return comparison_df.agg(
        F.array(*map(build_skew_metrics, VELOCITY_COLUMNS)).alias("features")
    ).select(F.inline("features"))


def rescore_with_deployed_models(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Return the decisions the live scorer would publish if the history were replayed once in id order.

    Uses the scorer's validation, velocity, features and cascade with the deployed two-tier model in ``model_dir``.
    Every id gets a row. Transactions that would never reach the scorer have only a ``set_aside_reason``.
    """
    data = Dataset(spark, data_dir)
    models = ServingModels.load(spark, model_dir)
    publishable_df, unpublishable_df = events.split_publishable(data.transactions())
    events_df = publishable_df.withColumns(
        {"seq": F.col("id"), "order_time": read_time(F.col("order_time"))}
    )
    invalid_time_df = events_df.filter(F.col("order_time").isNull()).select(
        "id", F.lit("unreadable_time")
    )
    excluded_df = (
        unpublishable_df.select("id", F.col("reason").alias("set_aside_reason"))
        .union(invalid_time_df)
        .distinct()
    )
    events_df = deduplicate_by_id(events_df.dropna(subset=["order_time"]))
    validated_df = materialize(
        events.validate_events(events_df, data.master_data(), SERVING_ATTRIBUTES),
        "gated",
    )
    decisions_df = decide(
        _with_live_velocity(validated_df.filter("is_valid")),
        validated_df.filter(~F.col("is_valid")),
        models,
    )
    return decisions_df.drop("seq").unionByName(excluded_df, allowMissingColumns=True)
