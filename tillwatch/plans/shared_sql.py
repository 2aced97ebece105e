"""DuckDB expressions and common table expressions shared by the plans' SQL queries."""

from __future__ import annotations

# Thresholds deployed in production.
TIER1_THRESHOLD = "0.99816559::DOUBLE"
TIER2_THRESHOLD = "0.56802705::DOUBLE"


def null_if_blank(expr: str) -> str:
    """Return SQL that converts a blank string to null."""
    return f"CASE WHEN trim({expr}, ' ') <> '' THEN {expr} END"


def parse_amount(expr: str) -> str:
    """Return SQL that parses a string as a signed amount, or null if invalid."""
    cleaned = f"trim(translate({expr}, '$,', ''), ' ')"
    pattern = r"-?[0-9]{1,12}(\.[0-9]{1,2})?"
    return f"CASE WHEN regexp_full_match({cleaned}, '{pattern}') THEN TRY_CAST({cleaned} AS DECIMAL(18,2)) END"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?"
    is_timestamp = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_timestamp} THEN TRY_CAST({expr} AS TIMESTAMP) END"


def parse_postal_code(expr: str) -> str:
    """Return SQL that parses a string as an integer postal code, or null if invalid."""
    return rf"TRY_CAST(regexp_extract({expr}, '^([0-9]{{1,9}})(\.0)?$', 1) AS INTEGER)"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for the quotient as a double, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def rounded_quotient(
    numerator: str, denominator: str, scale: int, half_even: bool
) -> str:
    """Return SQL that divides numbers with at most two decimal places and rounds in exact integer arithmetic."""
    dividend = f"abs(({numerator})::DECIMAL(30,2) * {100 * 10**scale})::HUGEINT"
    divisor = f"nullif(abs(({denominator})::DECIMAL(30,2) * 100)::HUGEINT, 0)"
    tie_rounds_up = f"({dividend} // {divisor}) % 2 = 1" if half_even else "true"
    rounds_up = f"2 * ({dividend} % {divisor}) > {divisor} OR (2 * ({dividend} % {divisor}) = {divisor} AND {tie_rounds_up})"
    unscaled_value = f"sign({numerator}) * sign({denominator}) * ({dividend} // {divisor} + ({rounds_up})::INTEGER)"
    return f"({unscaled_value})::DECIMAL(28,0) * {10**-scale:.{scale}f}"


MASTER_DATA = f"""
clients AS (
    SELECT * REPLACE (
        {parse_amount("per_capita_income")} AS per_capita_income,
        {parse_amount("yearly_income")} AS yearly_income,
        {parse_amount("total_debt")} AS total_debt
    ) FROM cardholders
),
cards AS (SELECT * REPLACE ({parse_amount("credit_limit")} AS credit_limit) FROM payment_cards)"""

HISTORY = f"""
typed AS (
    SELECT id, {parse_timestamp("txn_date")} AS txn_time, client_id, card_id, merchant_id,
           {parse_amount("raw.amount")} AS signed_amount, abs(signed_amount) AS amount,
           coalesce({null_if_blank("use_chip")}, 'Unknown') AS use_chip,
           coalesce({null_if_blank("merchant_state")}, 'Online') AS merchant_state,
           coalesce({parse_postal_code("zip")}::VARCHAR, 'Unknown') AS zip,
           coalesce(mcc::VARCHAR, 'Unknown') AS mcc,
           {null_if_blank("errors")} AS errors
    FROM (SELECT DISTINCT * FROM card_transactions) raw
),
usable AS (SELECT * FROM typed WHERE txn_time IS NOT NULL AND client_id IS NOT NULL AND card_id IS NOT NULL)"""

LABELLED_HISTORY = f"""{HISTORY},
labelled AS (
    SELECT usable.*, (fraud_target IS NOT DISTINCT FROM 'Yes')::INTEGER AS is_fraud
    FROM usable JOIN fraud_labels USING (id)
)"""


def client_velocity(table: str) -> str:
    """Build a query for per-client velocity features, using a self-join over each row's trailing 24 hours."""
    return f"""
    SELECT this.id, any_value(this.gap) AS time_diff_seconds, count(past.amount) AS count_24h,
           (sum(past.amount) FILTER (past.txn_time > this.txn_time - INTERVAL 1 HOUR))::DECIMAL(18,2) AS sum_amt_1h
    FROM (SELECT *, {seconds_since_previous("client_id")} AS gap FROM {table}) this
    JOIN {table} past ON past.client_id = this.client_id
     AND past.txn_time > this.txn_time - INTERVAL 24 HOUR AND past.txn_time <= this.txn_time
    WHERE past.txn_time < this.txn_time OR past.id <= this.id
    GROUP BY this.id"""


def card_velocity(table: str) -> str:
    """Build a query for per-card velocity features. At the current row's timestamp, only the lowest id is counted."""
    return f"""
    SELECT this.id, any_value(this.gap) AS time_diff_seconds, count(past.amount) AS count_24h
    FROM (
        SELECT *, {seconds_since_previous("card_id")} AS gap, min(id) OVER (PARTITION BY card_id, txn_time) AS first_id
        FROM {table}
    ) this
    JOIN {table} past ON past.card_id = this.card_id
     AND past.txn_time > this.txn_time - INTERVAL 24 HOUR AND past.txn_time <= this.txn_time
    WHERE past.txn_time < this.txn_time OR past.id = this.first_id
    GROUP BY this.id"""


def seconds_since_previous(key: str) -> str:
    """Return SQL for the seconds since the previous row with the same key, or 999999 if there is none."""
    previous_time = f"lag(txn_time) OVER (PARTITION BY {key} ORDER BY txn_time, id)"
    return f"coalesce((epoch_us(txn_time) - epoch_us({previous_time})) / 1e6, 999999)"


def risk_signals(table: str) -> str:
    """Build a query that adds client attributes, card attributes (if the client owns the card) and row-level signals."""
    return f"""
    SELECT t.*, c.current_age, c.credit_score, c.num_credit_cards, k.credit_limit,
           coalesce({null_if_blank("k.card_brand")}, 'Unknown') AS card_brand,
           t.amount::DOUBLE / coalesce(nullif(k.credit_limit, 0), 1) AS utilization_ratio,
           t.amount::DOUBLE / nullif(c.yearly_income + 1, 0) AS amount_income_ratio,
           coalesce(k.has_chip = 'YES' AND t.use_chip = 'Swipe Transaction', false)::INTEGER AS tech_mismatch,
           hour(t.txn_time)::INTEGER AS hour, (hour(t.txn_time) < 6)::INTEGER AS is_night,
           ((SELECT year(max(txn_time)) FROM {table}) - k.year_pin_last_changed)::INTEGER AS pin_years_gap
    FROM {table} t
    LEFT JOIN clients c ON c.id = t.client_id
    LEFT JOIN cards k ON k.id = t.card_id AND k.client_id = t.client_id"""


def is_unknown_key(key: str, table: str) -> str:
    """Return a SQL predicate that is true if the foreign key is null or matches no id in the table."""
    return f"coalesce({key} NOT IN (SELECT id FROM {table}), true)"


UNKNOWN_CLIENT = is_unknown_key("client_id", "cardholders")
UNKNOWN_CARD = is_unknown_key("card_id", "payment_cards")
UNKNOWN_MERCHANT = is_unknown_key("merchant_id", "merchants")
