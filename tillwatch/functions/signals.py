"""Row-level fraud signals and customer attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import decimal_divide, safe_divide

NIGHT_END_HOUR = 6


def tech_mismatch(has_chip: Column, use_chip: Column) -> Column:
    """Return 1 if a chip card was swiped, which suggests a cloned magnetic stripe, otherwise 0."""
    return F.when((has_chip == "YES") & (use_chip == "Swipe Transaction"), 1).otherwise(
        0
    )


def utilization_ratio(amount: Column, credit_limit: Column) -> Column:
    """Return the ratio of the payment amount to the credit limit. A zero or null limit is treated as 1."""
    return safe_divide(amount, F.when(credit_limit != 0, credit_limit).otherwise(1))


def amount_income_ratio(amount: Column, yearly_income: Column) -> Column:
    """Return ``amount / (yearly_income + 1)``. Adding 1 keeps the ratio defined for zero income."""
    return safe_divide(amount, yearly_income + 1)


def is_night(hour: Column) -> Column:
    """Return 1 for hours 0 to 5, otherwise 0."""
    return (hour < NIGHT_END_HOUR).cast("int")


def age_group(age_col: str) -> str:
    """Build SQL that buckets an age column into marketing age groups. Null ages fall in the last group."""
    when_clauses = " ".join(
        f"WHEN {age_col} < {decade + 10} THEN '{decade}s'"
        for decade in (20, 30, 40, 50)
    )
    return f"CASE WHEN {age_col} < 20 THEN '<20' {when_clauses} ELSE '60+' END"


def debt_to_income(debt: str, income: str) -> str:
    """Build SQL for the debt-to-income ratio, rounded half-up to five places; null for zero or null income."""
    return f"round(try_divide({debt}::DECIMAL(23,10), {income}::DECIMAL(15,2)), 5)::DECIMAL(20,5)"


def debt_percent(debt: Column, income: Column) -> Column:
    """Return debt as a percentage of income, rounded half-even to two places; null for zero or null income."""
    return (F.bround(decimal_divide(debt, income), 4) * 100).cast("decimal(20,2)")
