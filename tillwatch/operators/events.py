"""Encode, decode and validate JSON payment events. All functions also support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.payload import parse_json_object, extract_typed_fields
from tillwatch.functions.text import first_matching_reason, or_default, read_money
from tillwatch.functions.times import BUSINESS_TIMEZONE, format_timestamp
from tillwatch.operators.enrichment import validate_payments
from tillwatch.sources import schemas
from tillwatch.sources.master import MasterData

NO_ERROR = "-"
EVENT_FIELDS = tuple(schemas.RAW_EVENT.names)
REQUIRED_FIELDS = ("id", "order_time", "client_id", "card_id", "merchant_id", "amount")


def split_publishable(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into publishable events and rejected rows with a ``reason``.

    The timestamp is passed through as a string for the consumer to validate. Non-numeric characters
    in the amount, such as a currency name, are stripped.
    """
    amount = read_money(F.regexp_replace("amount", "[^0-9.-]", ""))
    null_checks = {
        f"missing_{party}": F.col(f"{party}_id").isNull()
        for party in ("client", "card", "merchant")
    }
    checked_df = raw_df.withColumn(
        "reason",
        first_matching_reason({"unreadable_amount": amount.isNull(), **null_checks}),
    )
    events = checked_df.filter(F.col("reason").isNull()).withColumns(
        {
            "order_time": F.col("txn_date"),
            "amount": amount,
            "error": or_default(F.col("errors"), NO_ERROR),
        }
    )
    return events.select(*EVENT_FIELDS), checked_df.filter(F.col("reason").isNotNull())


def encode_messages(
    events: DataFrame, fields: Sequence[Column | str], key: str
) -> DataFrame:
    """Serialize each event to a message with the same ``seq`` and a JSON payload of ``fields``."""
    return events.select(
        "seq",
        F.current_timestamp().alias("appended_at"),
        F.col(key).cast("string").alias("msg_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("payload"),
    )


def decode_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the payload's fields (null if unparseable) and an ``is_object`` flag. No message is dropped."""
    # The explode blocks predicate pushdown. Without it, each downstream filter would parse the payload again.
    parsed_df = messages.withColumn(
        "parsed", F.explode(F.array(parse_json_object(F.col("payload"), schema)))
    )
    return parsed_df.select(
        *messages.columns,
        F.col("parsed").isNotNull().alias("is_object"),
        *extract_typed_fields(F.col("parsed"), schema),
    )


def decode_scored(
    messages: DataFrame,
    fields: Sequence[str] = tuple(schemas.SCORED_EVENT.names),
    inverted_validity: bool = False,
) -> DataFrame:
    """Decode the given fields of scored messages.

    ``inverted_validity`` is for logs from a producer that sets ``is_valid`` on rejected payments.
    """
    events = decode_messages(
        messages, StructType([schemas.SCORED_EVENT[name] for name in fields])
    )
    return (
        events.withColumn("is_valid", ~F.col("is_valid"))
        if inverted_validity
        else events
    )


def decode_raw(messages: DataFrame) -> DataFrame:
    """Decode raw messages. ``reason`` is the first failed check for a malformed message, and null otherwise."""
    checks = {
        "not_an_object": ~F.col("is_object"),
        **{name: F.col(name).isNull() for name in REQUIRED_FIELDS},
    }
    return decode_messages(messages, schemas.RAW_EVENT).withColumn(
        "reason", first_matching_reason(checks)
    )


def get_valid_events(decoded_df: DataFrame) -> DataFrame:
    """Return the well-formed, typed events from the output of ``decode_raw``."""
    return decoded_df.filter(F.col("reason").isNull()).select(
        "seq", "appended_at", *EVENT_FIELDS
    )


def get_dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the malformed messages from the output of ``decode_raw``, with their payload and reason."""
    return decoded_df.filter(F.col("reason").isNotNull()).select(
        "seq", "appended_at", "payload", "reason"
    )


def validate_events(
    events: DataFrame, master: MasterData, attributes: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_valid``, ``reject_reason`` and master ``attributes``. Only an explicit ``-`` means no error."""
    return validate_payments(
        events, master, ~F.col("error").eqNullSafe(NO_ERROR), attributes
    )


def with_processing_time(
    events: DataFrame, processing_time: Column, timezone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Add ``processing_time`` as a local time string in ``timezone``, and its lag behind event time in milliseconds."""
    return events.withColumns(
        {
            "processed_local": format_timestamp(processing_time, timezone),
            "delay_ms": F.unix_millis(processing_time) - F.unix_millis("order_time"),
        }
    )
