"""DuckDB SQL equivalents of the model-independent plans in ``tillwatch.plans.logs``."""

from __future__ import annotations

from tillwatch.plans.shared_sql import client_velocity
from tillwatch.plans.streams_sql import (
    VALIDATED_SCORED,
    LIVE,
    MERCHANT_TOTALS,
    SCORED,
    build_rollups_query,
)

DEDUPLICATED_ROLLUPS = f"""
WITH {SCORED},
first_messages AS (
    SELECT * FROM decoded WHERE id IS NOT NULL AND order_time IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY id)
)
{build_rollups_query("first_messages")}
"""

TOTALS_BY_PROCESSING_DAY = f"""
WITH {SCORED}
SELECT (appended_at AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Seoul')::DATE AS local_day, {MERCHANT_TOTALS}
FROM decoded WHERE id IS NOT NULL
GROUP BY 1, 2
"""

RECONCILIATION = f"""
WITH {VALIDATED_SCORED},
classified AS (
    SELECT *, reason IS NULL AND seq = min(seq) OVER (PARTITION BY id, reason) AS in_ledger
    FROM checked WHERE order_time IS NOT NULL
)
SELECT order_time::DATE AS order_day, coalesce(merchant_id, 0) AS merchant_id, count(*) AS rollup_cnt,
       count(*) FILTER (in_ledger) AS ledger_cnt, count(*) FILTER (reason IS NULL AND NOT in_ledger) AS repeated_cnt,
       count(reason) AS refused_cnt, coalesce(sum(amount), 0)::DECIMAL(18,2) AS rollup_amount,
       coalesce(sum(amount) FILTER (in_ledger), 0)::DECIMAL(18,2) AS ledger_amount
FROM classified
GROUP BY 1, 2
HAVING repeated_cnt + refused_cnt > 0
"""

VELOCITY_SKEW = f"""
WITH {LIVE},
compared AS (
    SELECT * REPLACE (abs(amount) AS amount), order_time AS txn_time FROM live
    QUALIFY seq = min(seq) OVER (PARTITION BY id)
),
differences AS (
    SELECT unnest(['time_diff_seconds', 'count_24h', 'sum_amt_1h']) AS feature,
           unnest([c.time_diff_seconds - t.time_diff_seconds, c.count_24h - t.count_24h, c.sum_amt_1h - t.sum_amt_1h])
               AS difference
    FROM compared c JOIN ({client_velocity("compared")}) t USING (id)
)
SELECT feature, count(difference) AS compared_cnt, count(*) FILTER (difference > 0) AS live_higher_cnt,
       count(*) FILTER (difference < 0) AS live_lower_cnt, avg(abs(difference)) AS mean_abs_diff
FROM (SELECT unnest(['time_diff_seconds', 'count_24h', 'sum_amt_1h']) AS feature) LEFT JOIN differences USING (feature)
GROUP BY feature
"""
