"""Arithmetic expressions that safely handle division by zero, nulls and infinities."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.text import MONEY


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning zero when undefined, as is conventional for classification metrics."""
    return F.coalesce(safe_divide(numerator, denominator), F.lit(0.0))


def decimal_divide(numerator: Column, denominator: Column) -> Column:
    """Divide amounts or counts below 10^13 as decimals, with enough scale to round ties exactly."""
    return F.try_divide(
        numerator.cast("decimal(23,10)"), denominator.cast("decimal(15,2)")
    )


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with zero, preserving the data type."""
    return F.when(is_finite(number), number).otherwise(0)


def to_cents(amount: Column) -> Column:
    """Convert an amount to bigint cents, which are much faster to sum than a high-precision decimal."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert cents to a decimal amount."""
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY)


def money_sum(amount: Column) -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)
