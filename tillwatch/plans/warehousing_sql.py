"""DuckDB SQL equivalents of the jobs in ``tillwatch.plans.warehousing``."""

from __future__ import annotations

from tillwatch.plans import customers_sql, streams_sql

LEDGER_BY_DELIVERY = streams_sql.build_ledger_query(first_by="appended_at::DATE, seq")

FRAUD_REPORT = f"""
SELECT order_time::DATE AS order_day, coalesce(state_code, 'none') AS state_code,
       coalesce(mcc::VARCHAR, 'Unknown') AS mcc, count(*) AS txn_cnt, count(DISTINCT client_id) AS client_cnt,
       count(*) FILTER (NOT is_valid) AS rejected_cnt, count(*) FILTER (is_fraud) AS fraud_cnt,
       count(*) FILTER (is_severe_fraud) AS severe_cnt, coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount_sum,
       coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(18,2) AS fraud_amount
FROM ({streams_sql.LEDGER})
LEFT JOIN ({customers_sql.HOME_STATES}) USING (client_id)
JOIN merchants ON merchants.id = merchant_id
GROUP BY 1, 2, 3
"""

VIEW_METRICS_BY_STAGE = f"""
WITH {streams_sql.DELIVERED},
staged AS (SELECT *, 1 + dense_rank() OVER (ORDER BY appended_at::DATE) AS since FROM delivered),
stages AS (SELECT unnest(range(coalesce(max(since), 1) + 1))::INTEGER AS stage FROM staged),
kept AS (FROM {streams_sql.assign_windows("staged")} WHERE cut_off IS NULL OR window_end > cut_off)
SELECT stage, 'view_rollup_' || views.grain AS view_name,
       count(DISTINCT (window_start, coalesce(merchant_id, 0))) FILTER (seq IS NOT NULL) AS row_count,
       count(seq) AS txn_cnt, coalesce(sum(amount), 0)::DECIMAL(18,2) AS amount_sum,
       count(*) FILTER (is_fraud) AS fraud_cnt, count(*) FILTER (is_valid) AS valid_cnt, NULL::BIGINT AS mapped_cnt
FROM (SELECT stage, unnest(['1m', '1h', '1d']) AS grain FROM stages) views
LEFT JOIN kept ON kept.grain = views.grain AND since <= stage
GROUP BY 1, 2
UNION ALL
SELECT stage, 'view_customer_marketing', row_count, NULL, NULL, NULL, NULL, CASE WHEN stage > 0 THEN mapped ELSE 0 END
FROM stages, (SELECT count(*) AS row_count, count(state_code) AS mapped FROM ({customers_sql.MARKETING_VIEW}))
"""
