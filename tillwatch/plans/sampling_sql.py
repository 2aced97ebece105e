"""DuckDB SQL equivalents of the non-random plans in ``tillwatch.plans.sampling``."""

from __future__ import annotations

from tillwatch.plans import shared_sql as sql

CLASS_BALANCE = f"""
WITH {sql.LABELLED_HISTORY}
SELECT (SELECT count(*) FROM usable) - count(*) AS unlabelled_cnt,
       count(*) FILTER (is_fraud = 1) AS fraud_cnt,
       count(*) FILTER (is_fraud = 0) AS innocent_cnt,
       avg(is_fraud) AS fraud_rate,
       innocent_cnt / nullif(fraud_cnt, 0) AS innocents_per_fraud
FROM labelled
"""

CLASS_WEIGHTS = f"""
WITH {sql.LABELLED_HISTORY},
sized AS (SELECT id, is_fraud, count(*) OVER () AS total, count(*) OVER (PARTITION BY is_fraud) AS own FROM labelled)
SELECT id, is_fraud,
       CASE WHEN is_fraud = 1 THEN (total - own) / own ELSE 1 END AS ratio_weight,
       (CASE WHEN is_fraud = 1 THEN 25 ELSE 1 END)::DOUBLE AS constant_weight,
       total / (2 * own) AS balanced_weight
FROM sized
"""
