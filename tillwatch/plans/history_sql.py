"""DuckDB SQL reference queries that reproduce the results of ``tillwatch.plans.history``."""

from __future__ import annotations

from tillwatch.plans import shared_sql as sql
from tillwatch.sources.schemas import TRANSACTIONS

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position} AS column_no, '{field.dataType.simpleString()}' AS data_type,
           count(*) AS row_cnt, count({field.name}) AS non_null_cnt,
           count(*) FILTER (trim({field.name}::VARCHAR, ' ') = '') AS blank_cnt
    FROM card_transactions""" for position, field in enumerate(TRANSACTIONS, start=1))

CLEAN_TRANSACTIONS = f"WITH {sql.HISTORY} SELECT * FROM usable"

ENRICHED_TRANSACTIONS = f"""
WITH {sql.LABELLED_HISTORY}, {sql.MASTER_DATA}
SELECT t.id, is_fraud, c.id IS NOT NULL AS client_found, k.id IS NOT NULL AS card_found,
       current_age, credit_score, per_capita_income, yearly_income, total_debt, credit_limit,
       coalesce({sql.null_if_blank("has_chip")}, 'NO') AS has_chip,
       coalesce({sql.null_if_blank("card_brand")}, 'Unknown') AS card_brand
FROM labelled t
LEFT JOIN clients c ON c.id = t.client_id
LEFT JOIN cards k ON k.id = t.card_id AND k.client_id = t.client_id
"""

RISK_SIGNALS = f"""
WITH {sql.HISTORY}, {sql.MASTER_DATA}
SELECT id, amount, utilization_ratio, amount_income_ratio, tech_mismatch, hour, is_night, pin_years_gap
FROM ({sql.risk_signals("usable")})
"""

CLIENT_VELOCITY = f"""
WITH {sql.HISTORY}
SELECT id, client_id, txn_time, time_diff_seconds, count_24h, sum_amt_1h
FROM usable JOIN ({sql.client_velocity("usable")}) USING (id)
"""

CARD_VELOCITY = f"""
WITH {sql.HISTORY}
SELECT id, card_id, txn_time, time_diff_seconds, count_24h
FROM usable JOIN ({sql.card_velocity("usable")}) USING (id)
"""

FIRST_PER_CARD_INSTANT = f"""
WITH {sql.HISTORY}
SELECT card_id, txn_time, id, client_id, signed_amount AS amount, count(*) OVER same_instant AS txn_cnt
FROM usable
WINDOW same_instant AS (PARTITION BY card_id, txn_time)
QUALIFY id = min(id) OVER same_instant
"""

PARTY_AUDIT = f"""
WITH {sql.HISTORY},
flagged AS (
    SELECT id, client_id, card_id, merchant_id,
           {sql.UNKNOWN_CLIENT} AS unknown_client,
           {sql.UNKNOWN_CARD} AS unknown_card,
           {sql.UNKNOWN_MERCHANT} AS unknown_merchant,
           EXISTS (FROM payment_cards k WHERE k.id = t.card_id AND k.client_id <> t.client_id) AS foreign_card
    FROM typed t
)
SELECT * FROM flagged WHERE unknown_client OR unknown_card OR unknown_merchant OR foreign_card
"""

HOURLY_DECISIONS = f"""
WITH {sql.HISTORY}, {sql.MASTER_DATA},
gated AS (
    SELECT *, errors IS NULL AND NOT ({sql.UNKNOWN_CLIENT} OR {sql.UNKNOWN_CARD} OR {sql.UNKNOWN_MERCHANT}) AS is_valid
    FROM usable WHERE amount IS NOT NULL
),
valid_rows AS (SELECT * FROM gated WHERE is_valid),
scores AS (
    SELECT t.id, sum_amt_1h::DOUBLE / (sum_amt_1h + 2) AS p1,
           amount::DOUBLE / (amount + CASE WHEN credit_limit > 0 THEN credit_limit ELSE 1 END * 0.05) AS p2
    FROM valid_rows t JOIN ({sql.client_velocity("valid_rows")}) USING (id) JOIN cards k ON k.id = t.card_id
)
SELECT date_trunc('hour', txn_time) AS window_start, coalesce(merchant_id, 0) AS merchant_id,
       count(*) AS txn_cnt, sum(signed_amount)::DECIMAL(18,2) AS amount_sum,
       count(*) FILTER (is_valid) AS valid_cnt,
       count(*) FILTER (p1 >= {sql.TIER1_THRESHOLD} OR p2 >= {sql.TIER2_THRESHOLD}) AS fraud_cnt,
       count(*) FILTER (p1 >= {sql.TIER1_THRESHOLD}) AS severe_cnt
FROM gated LEFT JOIN scores USING (id)
GROUP BY 1, 2
"""
