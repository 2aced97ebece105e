"""Strict parsing of JSON payloads.

``from_json`` is permissive: it coerces numbers to strings and strings to decimals, and ignores
trailing content after the object. That is unsafe for payments, so the affected fields are parsed
as variants, which preserve their JSON type, and a type mismatch yields null.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillwatch.functions.text import MONEY
from tillwatch.functions.times import read_time

_AMOUNT_LIMIT = 10**12
# The field name is random so that a payload cannot spoof the end marker.
_END_MARKER = f"end_{secrets.token_hex(8)}"
# Captures everything up to the next NaN outside a string literal.
_BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def _parse_string(variant: Column) -> Column:
    # Only string variants cast to binary, and trying the cast is much cheaper than schema_of_variant.
    return variant.try_cast("binary").cast("string")


def _number_or_boolean_text(variant: Column) -> Column:
    return F.when(_parse_string(variant).isNull(), variant.try_cast("string"))


def _parse_amount(variant: Column) -> Column:
    in_range = F.abs(variant.try_cast("double")) < _AMOUNT_LIMIT
    return F.when(in_range, _number_or_boolean_text(variant).try_cast(MONEY))


def _parse_boolean(variant: Column) -> Column:
    return _number_or_boolean_text(variant).try_cast("boolean")


# Maps each declared type to (type passed to from_json, converter for the parsed value).
_FIELD_PARSERS = {
    "long": (LongType(), lambda col: col),
    "double": (DoubleType(), lambda col: col),
    "timestamp": (StringType(), read_time),
    "decimal": (VariantType(), _parse_amount),
    "string": (VariantType(), _parse_string),
    "boolean": (VariantType(), _parse_boolean),
}


def parse_json_object(payload: Column, schema: StructType) -> Column:
    """Parse a payload into a struct for ``extract_typed_fields``; null unless it is exactly one JSON object.

    Some producers write missing values as an unquoted ``NaN``, which is parsed as null. The payload
    is wrapped in an array and followed by an end marker, which is parsed as the second element only
    if the payload is complete and has no trailing content.
    """
    fields = [
        StructField(field.name, _FIELD_PARSERS[field.dataType.typeName()][0])
        for field in schema
    ]
    sanitized = F.when(
        payload.contains("NaN"), F.regexp_replace(payload, _BARE_NAN_PATTERN, "$1null")
    ).otherwise(payload)
    parsed = F.from_json(
        F.concat(F.lit("["), sanitized, F.lit(f',{{"{_END_MARKER}":1}}]')),
        ArrayType(StructType([*fields, StructField(_END_MARKER, LongType())])),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    validated = F.filter(
        F.array(parsed),
        lambda pair: (F.size(pair) == 2) & F.get(pair, 1)[_END_MARKER].isNotNull(),
    )
    return F.get(F.get(validated, 0), 0)


def extract_typed_fields(parsed: Column, schema: StructType) -> list[Column]:
    """Extract a parsed object's fields as their declared types. Booleans accept 1, 0, true or false."""
    return [
        _FIELD_PARSERS[field.dataType.typeName()][1](parsed[field.name]).alias(
            field.name
        )
        for field in schema
    ]
