"""DuckDB SQL reference queries that reproduce the results of ``tillwatch.plans.features``."""

from __future__ import annotations

from tillwatch.plans import shared_sql as sql

_SIGNALS_CTE = f"""{sql.LABELLED_HISTORY}, {sql.MASTER_DATA},
signals AS ({sql.risk_signals("labelled")})"""

_CONTEXT_CTE = f"""{_SIGNALS_CTE},
context AS (
    SELECT id, coalesce(amount, 0) AS amount, {sql.share("amount", "credit_limit")} AS utilization_ratio,
           coalesce(amount_income_ratio, 0) AS amount_income_ratio, tech_mismatch,
           coalesce(pin_years_gap, 0) AS pin_years_gap, coalesce(num_credit_cards, 0) AS num_credit_cards,
           hour, is_night,
           CASE WHEN mcc = 'Unknown' THEN 0 ELSE avg(is_fraud) OVER (PARTITION BY mcc) END AS mcc_risk,
           avg(is_fraud) OVER (PARTITION BY merchant_state) AS state_risk,
           CASE WHEN zip = 'Unknown' THEN avg(is_fraud) OVER ()
                ELSE avg(is_fraud) OVER (PARTITION BY zip) END AS zip_risk,
           coalesce(current_age, 0) AS current_age, coalesce(credit_score, 0) AS credit_score, is_fraud
    FROM signals
)"""

_STATE_CODES_CTE = f"""{sql.HISTORY},
state_codes AS (
    SELECT merchant_state, (row_number() OVER (ORDER BY merchant_state) - 1)::INTEGER AS state_index,
           count(*) AS txn_cnt, count(*) / sum(count(*)) OVER () AS state_freq
    FROM typed WHERE errors IS NULL GROUP BY merchant_state
)"""

DEPLOYED_FEATURES = f"""
WITH {_SIGNALS_CTE}
SELECT id, amount, utilization_ratio, amount_income_ratio, tech_mismatch, pin_years_gap, num_credit_cards,
       hour, is_night, time_diff_seconds, count_24h, sum_amt_1h, current_age, credit_score,
       mcc, merchant_state, zip, use_chip, card_brand, is_fraud
FROM signals JOIN ({sql.client_velocity("labelled")}) USING (id)
"""

CATEGORY_RISKS = f"""
WITH {sql.LABELLED_HISTORY}
SELECT feature, category, count(*) AS txn_cnt, sum(is_fraud)::BIGINT AS fraud_cnt, avg(is_fraud) AS risk
FROM labelled UNPIVOT (category FOR feature IN (mcc, merchant_state, zip))
GROUP BY feature, category
"""

UNLABELLED_RISKS = f"""
WITH {sql.LABELLED_HISTORY}
SELECT id,
       coalesce(avg(is_fraud) OVER (PARTITION BY t.mcc), avg(is_fraud) OVER ()) AS mcc_risk,
       coalesce(avg(is_fraud) OVER (PARTITION BY t.merchant_state), avg(is_fraud) OVER ()) AS state_risk,
       coalesce(CASE WHEN t.zip <> 'Unknown' THEN avg(is_fraud) OVER (PARTITION BY t.zip) END,
                avg(is_fraud) OVER ()) AS zip_risk
FROM usable t LEFT JOIN labelled USING (id)
QUALIFY is_fraud IS NULL
"""

STATE_CODES = f"WITH {_STATE_CODES_CTE} SELECT * FROM state_codes"

BASIC_FEATURES = f"""
WITH {_STATE_CODES_CTE}, {sql.MASTER_DATA}
SELECT t.id, amount, state_index, count(*) OVER (PARTITION BY merchant_state) / count(*) OVER () AS state_freq,
       current_age, CASE gender WHEN 'Female' THEN 0 WHEN 'Male' THEN 1 END AS is_male,
       ({sql.rounded_quotient("total_debt * 100", "yearly_income", 2, True)})::DECIMAL(20,2) AS debt_percent,
       list_position(['Visa', 'Mastercard', 'Discover', 'Amex'], card_brand) - 1 AS brand_code,
       list_position(['Credit', 'Debit', 'Debit (Prepaid)'], card_type) - 1 AS type_code,
       max(year_pin_last_changed) OVER () - year_pin_last_changed AS pin_years_gap,
       (fraud_target = 'Yes')::INTEGER AS is_fraud
FROM typed t
JOIN fraud_labels l ON l.id = t.id
JOIN clients c ON c.id = t.client_id
JOIN cards k ON k.id = t.card_id
JOIN state_codes USING (merchant_state)
WHERE errors IS NULL AND fraud_target IN ('Yes', 'No')
"""

CONTEXT_FEATURES = f"WITH {_CONTEXT_CTE} SELECT * FROM context"

VELOCITY_FEATURES = f"""
WITH {_CONTEXT_CTE}
SELECT context.* EXCLUDE (is_fraud), time_diff_seconds, count_24h, coalesce(sum_amt_1h, 0) AS sum_amt_1h, is_fraud
FROM context JOIN ({sql.client_velocity("labelled")}) USING (id)
"""

COMPACT_FEATURES = f"""
WITH {_SIGNALS_CTE}
SELECT id, coalesce(amount, 0) AS amount, coalesce(utilization_ratio, 0) AS utilization_ratio,
       avg(is_fraud) OVER (PARTITION BY mcc) AS mcc_risk,
       avg(is_fraud) OVER (PARTITION BY zip) AS zip_risk,
       avg(is_fraud) OVER (PARTITION BY merchant_state) AS merchant_state_risk,
       tech_mismatch, coalesce(pin_years_gap, 0) AS pin_years_gap, time_diff_seconds, count_24h, hour, is_night,
       coalesce(current_age, 0) AS current_age, coalesce(credit_score, 0) AS credit_score, is_fraud
FROM signals JOIN ({sql.card_velocity("labelled")}) USING (id)
"""
