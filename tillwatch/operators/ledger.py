"""The ledger table: one row per scored payment with a known client, card and merchant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import money_sum
from tillwatch.functions.text import normalise_category_code, first_matching_reason
from tillwatch.functions.times import to_local_date
from tillwatch.operators.cleaning import get_first_per_key
from tillwatch.operators.customers import NO_STATE
from tillwatch.operators.enrichment import unknown_party_conditions, with_parties
from tillwatch.operators.rollups import merchant_key
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.master import MasterData
from tillwatch.sources.schemas import AMOUNT, BIGINT, FLAG, TEXT, TIME, build_schema
from tillwatch.sources.storage import materialize

LEDGER = "ledger"
LEDGER_SCHEMA = build_schema(
    id=BIGINT,
    order_id=BIGINT,
    order_time=TIME,
    client_id=BIGINT,
    card_id=BIGINT,
    merchant_id=BIGINT,
    amount=AMOUNT,
    error=TEXT,
    is_valid=FLAG,
    is_fraud=FLAG,
    is_severe_fraud=FLAG,
    processed_at=TIME,
    seq=BIGINT,
)
LEDGER_COLUMNS = tuple(name for name in LEDGER_SCHEMA.names if name != "seq")
LEDGER_FIELDS = tuple(name for name in LEDGER_COLUMNS if name != "processed_at")


def get_ledger_table(
    spark: SparkSession, location: str, first_batch_wins: bool = False
) -> KeyedTable:
    """Return the warehouse's ledger table, partitioned by ``order_day``. Rows keep their source message's ``seq``.

    Upserts keep the message with the lowest ``seq`` per id, regardless of merge order; duplicates only advance
    ``processed_at``. With ``first_batch_wins``, the other stored fields never change, even for a lower ``seq``.
    """

    def merge(existing: Column, incoming: Column) -> Column:
        first = (
            existing
            if first_batch_wins
            else F.when(incoming["seq"] < existing["seq"], incoming).otherwise(existing)
        )
        return first.withField(
            "processed_at",
            F.greatest(existing["processed_at"], incoming["processed_at"]),
        )

    return KeyedTable(
        spark,
        f"{location}/{LEDGER}",
        LEDGER_SCHEMA,
        ("id",),
        "order_time",
        "order_day",
        merge,
    )


def with_rejection_reason(events: DataFrame, master: MasterData) -> DataFrame:
    """Add the ledger's rejection ``reason`` to each decoded scored message, or null if it is accepted."""
    is_malformed = F.col("id").isNull() | F.col("order_time").isNull()
    reason = first_matching_reason(
        {"unreadable": is_malformed, **unknown_party_conditions()}
    )
    return with_parties(events, master).select(*events.columns, reason.alias("reason"))


def build_ledger_entries(validated_events: DataFrame) -> DataFrame:
    """Deduplicate accepted messages into one ledger row per id, keeping the earliest message."""
    accepted = validated_events.filter(F.col("reason").isNull()).fillna(
        {"order_id": 0, "error": "success"}
    )
    return get_first_per_key(
        accepted, ["id"], "seq", processed_at=F.max("appended_at")
    ).select(*LEDGER_SCHEMA.names)


def get_rejected_messages(
    validated_events: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the rejected messages with their id, reason and payload."""
    rejected = validated_events.filter(F.col("reason").isNotNull()).select(
        "seq", "id", "reason"
    )
    return rejected.join(messages.select("seq", "payload"), "seq")


def count_messages(validated_events: DataFrame) -> DataFrame:
    """Return one row with the read and rejected message counts and the latest arrival time."""
    return validated_events.agg(
        F.count("*").alias("read_cnt"),
        F.count("reason").alias("refused_cnt"),
        F.max("appended_at").alias("last_arrival"),
    )


def build_fraud_report(
    entries: DataFrame, state_map: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate ledger payments, clients, flags and amounts by ``order_day``, client home state and MCC."""
    mcc_lookup = merchants.select(F.col("id").alias("merchant_id"), "mcc")
    enriched = entries.join(state_map, "client_id", "left").join(
        mcc_lookup, "merchant_id", "left"
    )
    state = F.coalesce("state_code", F.lit(NO_STATE))
    mcc = normalise_category_code(F.col("mcc"))
    return enriched.groupBy(
        "order_day", state.alias("state_code"), mcc.alias("mcc")
    ).agg(
        F.count("*").alias("txn_cnt"),
        F.count_distinct("client_id").alias("client_cnt"),
        F.count_if(~F.col("is_valid")).alias("rejected_cnt"),
        F.count_if("is_fraud").alias("fraud_cnt"),
        F.count_if("is_severe_fraud").alias("severe_cnt"),
        money_sum(F.col("amount")).alias("amount_sum"),
        money_sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount"),
    )


def reconcile(validated_events: DataFrame) -> DataFrame:
    """Return the days and merchants whose rollup count exceeds the ledger count, with a breakdown by cause.

    Rollups count every message with an ``order_time``. The ledger excludes rejected messages and duplicate ids.
    """
    keys = ["order_day", "merchant_id"]
    messages = validated_events.filter(F.col("order_time").isNotNull()).select(
        "seq",
        "id",
        to_local_date(F.col("order_time")).alias("order_day"),
        merchant_key(),
        "amount",
        F.col("reason").isNotNull().alias("refused"),
    )
    messages = materialize(messages, "reconciliation")
    rollup_totals = messages.groupBy(*keys).agg(
        F.count("*").alias("rollup_cnt"),
        F.count_if("refused").alias("refused_cnt"),
        money_sum(F.col("amount")).alias("rollup_amount"),
    )
    ledger_totals = (
        get_first_per_key(messages.filter(~F.col("refused")), ["id"], "seq")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("ledger_cnt"),
            money_sum(F.col("amount")).alias("ledger_amount"),
        )
    )
    joined = rollup_totals.join(ledger_totals, keys, "left").fillna(
        0, ["ledger_cnt", "ledger_amount"]
    )
    return joined.filter(F.col("rollup_cnt") > F.col("ledger_cnt")).select(
        *keys,
        "rollup_cnt",
        "ledger_cnt",
        (F.col("rollup_cnt") - F.col("ledger_cnt") - F.col("refused_cnt")).alias(
            "repeated_cnt"
        ),
        "refused_cnt",
        "rollup_amount",
        "ledger_amount",
    )
