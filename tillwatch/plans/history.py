"""Jobs on the payment history: cleaning, enrichment, velocity, audits and a batch replay of decisions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import money_sum, safe_divide
from tillwatch.functions.times import HOUR
from tillwatch.operators import cleaning, enrichment, features, velocity
from tillwatch.operators.enrichment import LABEL
from tillwatch.operators.profiling import profile_columns
from tillwatch.operators.rollups import group_by_window_and_merchant
from tillwatch.operators.tiers import DEPLOYED_CASCADE, TIER1, TIER2
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.master import CLIENT_MONEY_COLUMNS
from tillwatch.sources.storage import (
    materialize,
    overwrite_table,
    create_scratch_folder,
)


def load_valid_history(data: Dataset, *columns: str) -> DataFrame:
    """Load the id and the given parsed columns for transactions that have a timestamp, client and card."""
    return cleaning.get_valid_transactions(data.transactions()).select("id", *columns)


def load_labelled_history(
    data: Dataset, *columns: str, how: str = "inner"
) -> DataFrame:
    """Load valid transactions joined to their labels. Use ``how="left"`` to keep unlabelled transactions."""
    return enrichment.with_labels(
        load_valid_history(data, *columns), data.labels(), how
    )


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the row, non-null and blank counts for each raw transaction column."""
    return profile_columns(Dataset(spark, data_dir).transactions())


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and parse the transaction history, and quarantine invalid rows.

    Writes ``clean_transactions``, which is returned, and ``quarantined_transactions``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "clean")
    raw_df = Dataset(spark, data_dir).transactions()
    overwrite_table(
        cleaning.get_invalid_transactions(raw_df),
        f"{output_dir}/quarantined_transactions",
    )
    return overwrite_table(
        cleaning.get_valid_transactions(raw_df), f"{output_dir}/clean_transactions"
    )


def enrich_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich labelled transactions with the client's profile and, if the client owns the card, its attributes."""
    data = Dataset(spark, data_dir)
    history_df = load_labelled_history(data, "client_id", "card_id")
    return enrichment.with_client_and_own_card(history_df, data.master_data()).select(
        "id",
        LABEL,
        "client_found",
        "card_found",
        "current_age",
        "credit_score",
        *CLIENT_MONEY_COLUMNS,
        "credit_limit",
        "has_chip",
        "card_brand",
    )


def transaction_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-transaction fraud signals: utilization, income ratio, swiped chip card, time of day and PIN age."""
    data = Dataset(spark, data_dir)
    history_df = materialize(
        load_valid_history(
            data, "txn_time", "client_id", "card_id", "amount", "use_chip"
        ),
        "history",
    )
    return features.with_risk_signals(
        history_df, data.master_data(), features.latest_year(history_df)
    ).select(
        "id",
        "amount",
        "utilization_ratio",
        "amount_income_ratio",
        "tech_mismatch",
        "hour",
        "is_night",
        "pin_years_gap",
    )


def client_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client velocity per transaction: time since the previous payment, 24-hour count and one-hour spend."""
    history_df = load_valid_history(
        Dataset(spark, data_dir), "client_id", "txn_time", "amount"
    )
    return velocity.with_client_velocity(materialize(history_df, "history")).select(
        "id", "client_id", "txn_time", *velocity.VELOCITY_COLUMNS
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card velocity per transaction: time since the previous payment and 24-hour count."""
    history_df = load_valid_history(
        Dataset(spark, data_dir), "card_id", "txn_time", "amount"
    )
    return velocity.with_card_velocity(materialize(history_df, "history")).select(
        "id", "card_id", "txn_time", "time_diff_seconds", "count_24h"
    )


def first_per_card_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by card and timestamp, keeping the lowest id and counting the transactions in each group."""
    history_df = load_valid_history(
        Dataset(spark, data_dir), "card_id", "txn_time", "client_id", "signed_amount"
    )
    deduplicated_df = cleaning.get_first_per_key(
        history_df, ["card_id", "txn_time"], "id", txn_cnt=F.count("*")
    )
    return deduplicated_df.withColumnRenamed("signed_amount", "amount")


def history_reference_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return transactions that reference an unknown client, card or merchant, or use another client's card.

    Writes rows whose three foreign keys all match to ``matched_transactions`` and the rest to
    ``orphan_transactions``.
    """
    output_dir = output_dir or create_scratch_folder(spark, "audit")
    data = Dataset(spark, data_dir)
    audited_df = materialize(
        enrichment.audit_parties(
            cleaning.parse_transactions(data.transactions()), data.master_data()
        ),
        "audited",
    )
    is_orphan = (
        F.col("unknown_client") | F.col("unknown_card") | F.col("unknown_merchant")
    )
    matched_df = overwrite_table(
        audited_df.filter(~is_orphan), f"{output_dir}/matched_transactions"
    )
    orphans_df = overwrite_table(
        audited_df.filter(is_orphan), f"{output_dir}/orphan_transactions"
    )
    return orphans_df.union(matched_df.filter("foreign_card")).select(
        "id",
        "client_id",
        "card_id",
        "merchant_id",
        *enrichment.unknown_party_conditions(),
        "foreign_card",
    )


def merchant_hourly_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history through validation, velocity and the cascade, and aggregate decisions by merchant and hour.

    Two fixed formulas replace the models, so no training is needed. The tier 1 score approaches 1
    as the client's one-hour spend grows, and the tier 2 score as the amount grows beyond 5% of the
    card's credit limit. Rejected payments are counted but never scored.
    """
    data = Dataset(spark, data_dir)
    history_df = load_valid_history(
        data,
        "txn_time",
        "client_id",
        "card_id",
        "merchant_id",
        "signed_amount",
        "errors",
    )
    payments_df = history_df.filter(F.col("signed_amount").isNotNull())
    validated_df = enrichment.validate_payments(
        payments_df, data.master_data(), F.col("errors").isNotNull(), ["credit_limit"]
    )
    columns = (
        "id",
        "client_id",
        "merchant_id",
        "txn_time",
        "signed_amount",
        "credit_limit",
        "is_valid",
    )
    validated_df = materialize(validated_df.select(*columns), "gated").withColumn(
        "amount", F.abs("signed_amount")
    )

    spend_1h = F.col("sum_amt_1h")
    amount = F.col("amount")
    credit_limit = F.when(F.col("credit_limit") > 0, F.col("credit_limit")).otherwise(1)
    scored_df = velocity.with_client_velocity(
        validated_df.filter("is_valid")
    ).withColumns(
        {
            TIER1: safe_divide(spend_1h, spend_1h + 2),
            TIER2: safe_divide(amount, amount + credit_limit * Decimal("0.05")),
        }
    )
    all_payments_df = scored_df.unionByName(
        validated_df.filter(~F.col("is_valid")), allowMissingColumns=True
    )
    totals_df = group_by_window_and_merchant(all_payments_df, "txn_time", HOUR).agg(
        F.count("*").alias("txn_cnt"),
        money_sum(F.col("signed_amount")).alias("amount_sum"),
        F.count_if("is_valid").alias("valid_cnt"),
        F.count_if(DEPLOYED_CASCADE.is_fraud()).alias("fraud_cnt"),
        F.count_if(DEPLOYED_CASCADE.is_severe_fraud()).alias("severe_cnt"),
    )
    return totals_df.drop("window_end")
