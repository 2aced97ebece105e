"""Parse transactions from CSV export lines, isolating malformed lines from adjacent records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import (
    blank_to_null,
    first_matching_reason,
    read_code,
    parse_integer,
    read_money,
)
from tillwatch.functions.times import read_time
from tillwatch.sources import schemas
from tillwatch.sources.files import BYTE_ORDER_MARK

_FIELD_NAMES = schemas.TRANSACTIONS.names
_HEADER = ",".join(_FIELD_NAMES)
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^,"][^,]*+|)'
_FIRST_FIELD_PATTERN = r'\A("?)([^,"]*)\1,'


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and header lines, and add a rejection ``reason`` that is null for valid lines."""
    line_text = F.col("line_text")
    ignored_lines = [
        prefix + line for prefix in ("", BYTE_ORDER_MARK) for line in ("", _HEADER)
    ]
    reason = first_matching_reason(
        {
            "unclosed_quote": F.regexp_count(line_text, F.lit('"')) % 2 == 1,
            "wrong_field_count": ~line_text.rlike(
                rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(_FIELD_NAMES) - 1}}}\z"
            ),
            "unreadable_id": parse_integer(
                F.regexp_extract(line_text, _FIRST_FIELD_PATTERN, 2)
            ).isNull(),
        }
    )
    return lines.filter(~line_text.isin(ignored_lines)).withColumn("reason", reason)


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse each valid line into a typed transaction. Unparseable values other than the id become null."""
    string_schema = schemas.build_schema(
        **dict.fromkeys(_FIELD_NAMES, schemas.TEXT)
    ).simpleString()
    fields = F.from_csv("line_text", string_schema, {"escape": '"'})
    records = (
        _validate_lines(lines)
        .filter(F.col("reason").isNull())
        .select("line_id", F.inline(F.array(fields)))
    )

    def text_column(name: str) -> Column:
        return blank_to_null(F.col(name)).alias(name)

    def integer_column(name: str, data_type: str = "bigint") -> Column:
        return parse_integer(F.col(name), data_type).alias(name)

    return records.select(
        "line_id",
        integer_column("id"),
        read_time(F.col("txn_date")).alias("txn_time"),
        integer_column("client_id"),
        integer_column("card_id"),
        read_money(F.col("amount")).alias("amount"),
        text_column("use_chip"),
        integer_column("merchant_id"),
        text_column("merchant_city"),
        text_column("merchant_state"),
        read_code(F.col("zip")).alias("zip"),
        integer_column("mcc", "int"),
        text_column("errors"),
    )


def get_malformed_records(lines: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, with their rejection ``reason``."""
    return _validate_lines(lines).filter(F.col("reason").isNotNull())
