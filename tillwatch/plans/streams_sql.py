"""DuckDB SQL equivalents of the model-independent plans in ``tillwatch.plans.streams``."""

from __future__ import annotations

from tillwatch.plans import shared_sql as sql


def _extract_if_type(field: str, json_types: str, value_expr: str) -> str:
    return f"CASE WHEN json_type(body, '$.{field}') IN ({json_types}) THEN {value_expr} END AS {field}"


def _extract_integer(field: str) -> str:
    return _extract_if_type(
        field, "'BIGINT', 'UBIGINT'", f"TRY_CAST(body ->> '$.{field}' AS BIGINT)"
    )


def _extract_string(field: str) -> str:
    return _extract_if_type(field, "'VARCHAR'", f"body ->> '$.{field}'")


def _extract_boolean(field: str) -> str:
    json_text = f"(body -> '$.{field}')::VARCHAR"
    return f"CASE WHEN {json_text} IN ('1', 'true') THEN true WHEN {json_text} IN ('0', 'false') THEN false END AS {field}"


def _build_decoded_cte(log_table: str) -> str:
    raw_amount = "(body ->> '$.amount')"
    parsed_amount = f"CASE WHEN abs(TRY_CAST({raw_amount} AS DOUBLE)) < 1e12 THEN TRY_CAST({raw_amount} AS DECIMAL(18,2)) END"
    return f"""
decoded AS (
    SELECT seq, appended_at::TIMESTAMP AS appended_at, payload,
           coalesce(json_type(body) = 'OBJECT', false) AS is_object,
           {sql.parse_timestamp("(body ->> '$.order_time')")} AS order_time,
           {", ".join(map(_extract_integer, ("id", "client_id", "card_id", "merchant_id", "order_id")))},
           {_extract_if_type("amount", "'BIGINT', 'UBIGINT', 'DOUBLE'", parsed_amount)},
           {_extract_string("use_chip")}, {_extract_string("error")},
           {", ".join(map(_extract_boolean, ("is_valid", "is_fraud", "is_severe_fraud")))}
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM {log_table})
)"""


_UNKNOWN_KEY_CASES = f"""
    WHEN {sql.UNKNOWN_CLIENT} THEN 'unknown_client'
    WHEN {sql.UNKNOWN_CARD} THEN 'unknown_card'
    WHEN {sql.UNKNOWN_MERCHANT} THEN 'unknown_merchant'"""

_RAW = f"""{_build_decoded_cte("raw_messages")},
judged AS (
    SELECT * EXCLUDE (is_valid),
           CASE WHEN NOT is_object THEN 'not_an_object' WHEN id IS NULL THEN 'id'
                WHEN order_time IS NULL THEN 'order_time' WHEN client_id IS NULL THEN 'client_id'
                WHEN card_id IS NULL THEN 'card_id' WHEN merchant_id IS NULL THEN 'merchant_id'
                WHEN amount IS NULL THEN 'amount' END AS reason
    FROM decoded
),
well_formed AS (SELECT * FROM judged WHERE reason IS NULL)"""

VALIDATED_EVENTS = f"""{_RAW},
gated AS (
    SELECT *, reject_reason IS NULL AS is_valid FROM (
        SELECT *, CASE {_UNKNOWN_KEY_CASES} WHEN error IS DISTINCT FROM '-' THEN 'error' END AS reject_reason
        FROM well_formed
    )
)"""

# An entry is evicted from a client's state once a subsequent message has an event time at least 24 hours later.
LIVE = f"""{VALIDATED_EVENTS},
accepted AS (SELECT seq, id, client_id, card_id, merchant_id, order_time, amount, use_chip FROM gated WHERE is_valid),
remaining AS (
    SELECT DISTINCT this.seq, this.order_time AS t, past.order_time, past.amount, past.card_id
    FROM accepted this JOIN accepted past ON past.client_id = this.client_id AND past.seq <= this.seq
    QUALIFY past.order_time
            > max(past.order_time) OVER (PARTITION BY this.seq ORDER BY past.seq DESC) - INTERVAL 24 HOUR
),
live AS (
    SELECT * FROM accepted JOIN (
        SELECT seq,
               CASE WHEN count(*) = 1 THEN 999999
                    ELSE greatest(epoch_us(t) - epoch_us(list(order_time ORDER BY order_time DESC)[2]), 0) / 1e6
               END AS time_diff_seconds,
               count(*) AS count_24h,
               (sum(amount) FILTER (order_time >= t - INTERVAL 1 HOUR))::DECIMAL(18,2) AS sum_amt_1h
        FROM remaining GROUP BY seq, t
    ) USING (seq)
)"""

SCORED = _build_decoded_cte("scored_messages")

VALIDATED_SCORED = f"""{SCORED},
checked AS (
    SELECT *, CASE WHEN id IS NULL OR order_time IS NULL THEN 'unreadable' {_UNKNOWN_KEY_CASES} END AS reason FROM decoded
)"""

MERCHANT_TOTALS = """
    coalesce(merchant_id, 0) AS merchant_id, count(*) AS txn_cnt, coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount_sum,
    count(*) FILTER (is_fraud) AS fraud_cnt, count(*) FILTER (is_valid) AS valid_cnt"""

DELIVERED = f"""{SCORED},
delivered AS (
    SELECT *, max(order_time) OVER (ORDER BY appended_at::DATE GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 5 MINUTE AS cut_off
    FROM decoded
)"""


def assign_windows(table: str) -> str:
    """Build a subquery that assigns each message one window per grain, skipping messages with no event time."""
    return f"""(
        SELECT *, date_trunc(unit, order_time) AS window_start, window_start + ('1 ' || unit)::INTERVAL AS window_end
        FROM (SELECT *, unnest(['1m', '1h', '1d']) AS grain, unnest(['minute', 'hour', 'day']) AS unit FROM {table})
        WHERE order_time IS NOT NULL
    )"""


def build_rollups_query(table: str, condition: str = "true") -> str:
    """Build the minute, hour and day rollup query for messages with an event time. ``condition`` may use window columns."""
    return f"""
    SELECT grain, window_start, window_end, {MERCHANT_TOTALS}
    FROM {assign_windows(table)} WHERE {condition}
    GROUP BY 1, 2, 3, 4"""


def build_ledger_query(first_by: str) -> str:
    """Build the ledger query, deduplicating by id and keeping the first valid message in ``first_by`` order."""
    return f"""
    WITH {VALIDATED_SCORED}
    SELECT id, coalesce(order_id, 0) AS order_id, order_time, client_id, card_id, merchant_id, amount,
           coalesce(error, 'success') AS error, is_valid, is_fraud, is_severe_fraud,
           max(appended_at) OVER (PARTITION BY id) AS processed_at
    FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {first_by}) = 1"""


DECODED_EVENTS = f"""
WITH {_RAW} SELECT seq, id, order_time, client_id, card_id, merchant_id, amount, use_chip, error FROM well_formed
"""

DEAD_LETTERS = f"WITH {_RAW} SELECT seq, appended_at, payload, reason FROM judged WHERE reason IS NOT NULL"

STAMPED_EVENTS = f"""
WITH {_RAW}
SELECT seq, id, order_time,
       strftime(appended_at AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Seoul', '%Y-%m-%d %H:%M:%S.%g') AS processed_local,
       epoch_us(appended_at) // 1000 - epoch_us(order_time) // 1000 AS delay_ms
FROM well_formed
"""

GATED_EVENTS = (
    f"WITH {VALIDATED_EVENTS} SELECT seq, id, is_valid, reject_reason FROM gated"
)

LIVE_VELOCITY = f"WITH {LIVE} SELECT seq, id, client_id, time_diff_seconds, count_24h, sum_amt_1h FROM live"

SERVING_FEATURES = f"""
WITH {LIVE}, {sql.MASTER_DATA}
SELECT seq, live.id, amount, amount::DOUBLE / coalesce(nullif(credit_limit, 0), 1) AS utilization_ratio,
       {sql.share("amount", "yearly_income + 1")} AS amount_income_ratio,
       coalesce(has_chip = 'YES' AND use_chip = 'Swipe Transaction', false)::INTEGER AS tech_mismatch,
       coalesce(2020 - year_pin_last_changed, 0) AS pin_years_gap, coalesce(num_cards_issued, 0) AS num_credit_cards,
       hour(order_time)::INTEGER AS hour, (hour(order_time) < 6)::INTEGER AS is_night,
       time_diff_seconds, count_24h, sum_amt_1h,
       coalesce(current_age, 0) AS current_age, coalesce(credit_score, 0) AS credit_score,
       coalesce(mcc::VARCHAR, 'Unknown') AS mcc,
       coalesce({sql.null_if_blank("merchant_state")}, 'Online') AS merchant_state,
       coalesce({sql.parse_postal_code("zip")}::VARCHAR, 'Unknown') AS zip,
       coalesce({sql.null_if_blank("use_chip")}, 'Unknown') AS use_chip,
       coalesce({sql.null_if_blank("card_brand")}, 'Unknown') AS card_brand
FROM live
JOIN clients c ON c.id = live.client_id
JOIN cards k ON k.id = live.card_id
JOIN merchants m ON m.id = live.merchant_id
"""

LEDGER = build_ledger_query(first_by="seq")

LEDGER_ORPHANS = f"WITH {VALIDATED_SCORED} SELECT seq, id, reason, payload FROM checked WHERE reason IS NOT NULL"

LEDGER_RUNS = f"""
WITH {VALIDATED_SCORED},
delivered AS (
    SELECT appended_at::DATE AS delivery_date, reason, amount,
           reason IS NULL AND row_number() OVER (PARTITION BY id, reason ORDER BY delivery_date, seq) = 1 AS inserted
    FROM checked
)
SELECT delivery_date, count(*) AS read_cnt, count(reason) AS refused_cnt, count(*) FILTER (inserted) AS inserted_cnt,
       count(*) FILTER (reason IS NULL AND NOT inserted) AS repeated_cnt,
       (sum(count(*) FILTER (inserted)) OVER so_far)::BIGINT AS ledger_rows,
       coalesce(sum(sum(amount) FILTER (inserted)) OVER so_far, 0)::DECIMAL(18,2) AS ledger_amount
FROM delivered
GROUP BY delivery_date
WINDOW so_far AS (ORDER BY delivery_date)
"""

MERCHANT_ROLLUPS = f"WITH {SCORED} {build_rollups_query('decoded')}"

ROLLUPS_BY_ARRIVAL = f"""
WITH {SCORED}, arrived AS (SELECT * REPLACE (appended_at AS order_time) FROM decoded WHERE is_object)
{build_rollups_query("arrived")}
"""

ROLLUPS_WITHOUT_LATE_MESSAGES = f"WITH {DELIVERED} {build_rollups_query('delivered', 'cut_off IS NULL OR window_end > cut_off')}"

LATE_MESSAGES = f"""
WITH {DELIVERED}
SELECT grain, seq, id, order_time, coalesce(merchant_id, 0) AS merchant_id, amount, window_start, cut_off
FROM {assign_windows("delivered")} WHERE window_end <= cut_off
"""

DAILY_ROLLUP_WITH_DELIVERIES = f"""
WITH {SCORED}
SELECT date_trunc('day', order_time)::TIMESTAMP AS window_start, {MERCHANT_TOTALS},
       min(appended_at)::DATE AS first_delivery, max(appended_at)::DATE AS last_delivery
FROM decoded WHERE order_time IS NOT NULL
GROUP BY 1, 2
"""
