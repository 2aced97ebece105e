"""Parse strings from payment system exports into typed values. Malformed input yields null, never an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
UNKNOWN = "Unknown"


def blank_to_null(text: Column) -> Column:
    """Replace empty or space-only strings with null."""
    return F.when(F.trim(text) != "", text)


def or_default(text: Column, default: str = UNKNOWN) -> Column:
    """Replace null, empty or space-only strings with ``default``."""
    return F.coalesce(blank_to_null(text), F.lit(default))


def remove_chars(text: Column, characters: str) -> Column:
    """Remove every occurrence of the given characters."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def read_money(text: Column) -> Column:
    """Parse a signed amount from a string such as ``$1,234.50``, ``$-77.00`` or ``-$77``."""
    cleaned = F.trim(remove_chars(text, "$,"))
    return F.when(
        cleaned.rlike(r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"), cleaned.try_cast(MONEY)
    )


def read_code(text: Column) -> Column:
    """Parse a postal code as an integer. Exports may format 731 as ``731``, ``00731`` or ``731.0``."""
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(r"\A[0-9]{1,9}(?:\.0)?\z"), digits.try_cast("int"))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign as an integer; null if the value overflows ``data_type``."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def normalise_category_code(code: Column) -> Column:
    """Convert a numeric code to its canonical string for use as a categorical feature."""
    return F.coalesce(code.cast("string"), F.lit(UNKNOWN))


def ordinal_encode(text: Column, categories: Sequence[str]) -> Column:
    """Return the zero-based index of the text in ``categories``, or null if it is not found."""
    return (
        F.nullif(F.array_position(F.lit(list(categories)), text), F.lit(0)) - 1
    ).cast("int")


def first_matching_reason(checks: dict[str, Column]) -> Column:
    """Return the name of the first check whose condition is true, or null if none is."""
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in checks.items()]
    )
