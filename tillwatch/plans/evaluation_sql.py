"""DuckDB SQL reference queries that reproduce the exact results of ``tillwatch.plans.evaluation``."""

from __future__ import annotations

from tillwatch.plans.shared_sql import (
    TIER1_THRESHOLD,
    TIER2_THRESHOLD,
    rounded_quotient,
    share,
)

_STANDARD_THRESHOLDS = "[0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.96, 0.97, 0.98, 0.99, 0.995, 0.999]"

_RATE_COLUMNS = f"""
    {share("tp", "tp + fp")} AS "precision", {share("tp", "tp + fn")} AS recall,
    {share("2 * tp", "2 * tp + fp + fn")} AS f1"""

_OPERATING_POINT_COLUMNS = 'threshold, tp, fp, "precision", recall'


def _build_model_scores_cte(table: str) -> str:
    return f"""
models AS (SELECT unnest(['tier1', 'tier2']) AS model),
scored AS (
    SELECT * FROM (
        SELECT 'tier1' AS model, p_tier1 AS score, true_label FROM {table}
        UNION ALL SELECT 'tier2', p_tier2, true_label FROM {table}
    ) WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1
)"""


_MODEL_SCORES_CTE = _build_model_scores_cte("holdout_scores")

_TRIAL_SCORES_CTE = """
scored AS (
    SELECT trial AS model, score, true_label FROM trial_scores JOIN holdout_scores USING (id)
    WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1
),
models AS (SELECT DISTINCT model FROM scored)"""

_COMPLETE_ROWS_CTE = """
complete AS (
    SELECT * FROM holdout_scores WHERE true_label IN (0, 1) AND p_tier1 BETWEEN 0 AND 1 AND p_tier2 BETWEEN 0 AND 1
)"""

_CURVE_CTE = f"""
curve AS (
    SELECT *, {_RATE_COLUMNS} FROM (
        SELECT DISTINCT model, score AS threshold,
               (sum(true_label) OVER from_top)::BIGINT AS tp, (sum(1 - true_label) OVER from_top)::BIGINT AS fp,
               (sum(true_label) OVER (PARTITION BY model) - sum(true_label) OVER from_top)::BIGINT AS fn
        FROM scored WINDOW from_top AS (PARTITION BY model ORDER BY score DESC)
    )
)"""


def _build_sweep_cte(thresholds: str) -> str:
    return f"""
sweep AS (
    SELECT *, {_RATE_COLUMNS} FROM (
        SELECT model, threshold,
               count(*) FILTER (true_label = 0 AND score < threshold::DOUBLE) AS tn,
               count(*) FILTER (true_label = 0 AND score >= threshold::DOUBLE) AS fp,
               count(*) FILTER (true_label = 1 AND score < threshold::DOUBLE) AS fn,
               count(*) FILTER (true_label = 1 AND score >= threshold::DOUBLE) AS tp
        FROM (SELECT model, unnest({thresholds}) AS threshold FROM models) LEFT JOIN scored USING (model)
        GROUP BY model, threshold
    )
)"""


def _rounded_rate(numerator: str, denominator: str) -> str:
    return f"coalesce({rounded_quotient(numerator, denominator, 4, True)}, 0)::DECIMAL(5,4)"


CONFUSION_MATRIX = f"""
WITH {_MODEL_SCORES_CTE}, {_build_sweep_cte(f"[CASE model WHEN 'tier1' THEN {TIER1_THRESHOLD} ELSE {TIER2_THRESHOLD} END]")}
SELECT model, threshold, tn, fp, fn, tp FROM sweep
"""

CLASSIFICATION_REPORT = f"""
WITH {_MODEL_SCORES_CTE}, {_build_sweep_cte("[0.500, 0.800, 0.900]")},
classes AS (
    SELECT threshold, line, {_RATE_COLUMNS}, tp + fn AS support, {share("tp + tn", "tp + tn + fp + fn")} AS accuracy
    FROM (
        SELECT threshold, '1' AS line, tp, fp, fn, tn FROM sweep WHERE model = 'tier1'
        UNION ALL SELECT threshold, '0', tn, fn, fp, tp FROM sweep WHERE model = 'tier1'
    )
)
SELECT * FROM classes
UNION ALL
SELECT threshold, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY threshold
UNION ALL
SELECT threshold, 'weighted', {share('sum("precision" * support)', "sum(support)")},
       {share("sum(recall * support)", "sum(support)")}, {share("sum(f1 * support)", "sum(support)")},
       sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY threshold
"""

THRESHOLD_SWEEP = f"""
WITH {_MODEL_SCORES_CTE}, {_build_sweep_cte(_STANDARD_THRESHOLDS)}
SELECT threshold, tp, fp, fn, "precision", recall, f1 FROM sweep WHERE model = 'tier1'
"""

FIRST_PRECISE_THRESHOLD = f"""
WITH {_MODEL_SCORES_CTE}, {_build_sweep_cte(_STANDARD_THRESHOLDS)}
SELECT model, {_OPERATING_POINT_COLUMNS}
FROM models LEFT JOIN (SELECT * FROM sweep WHERE tp > 0 AND tp >= 99 * fp) USING (model)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY threshold) = 1
"""

PRECISION_RECALL_CURVE = f"WITH {_MODEL_SCORES_CTE}, {_CURVE_CTE} SELECT {_OPERATING_POINT_COLUMNS}, f1 FROM curve WHERE model = 'tier1'"

AVERAGE_PRECISION = f"""
WITH {_MODEL_SCORES_CTE}, {_CURVE_CTE}
SELECT models.model, count(score) AS row_cnt, count(*) FILTER (true_label = 1) AS fraud_cnt,
       coalesce(avg("precision") FILTER (true_label = 1), 0) AS average_precision
FROM models LEFT JOIN scored USING (model) LEFT JOIN curve ON curve.model = scored.model AND threshold = score
GROUP BY models.model
"""

ROC_AUC = f"""
WITH {_MODEL_SCORES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
              + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT model, count(*) FILTER (true_label = 1) AS fraud_cnt, count(*) FILTER (true_label = 0) AS innocent_cnt,
       (sum(mid_rank * true_label) - fraud_cnt * (fraud_cnt + 1) / 2) / nullif(fraud_cnt * innocent_cnt, 0) AS roc_auc
FROM models LEFT JOIN ranked USING (model)
GROUP BY model
"""

MOST_SUSPICIOUS = """
SELECT (row_number() OVER (ORDER BY p_tier1 DESC, id))::INTEGER AS place, id, p_tier1, true_label
FROM holdout_scores WHERE p_tier1 BETWEEN 0 AND 1
QUALIFY place <= 10
"""

RECALL_AT_PRECISION = f"""
WITH {_MODEL_SCORES_CTE}, {_CURVE_CTE}
SELECT target_precision, {_OPERATING_POINT_COLUMNS}
FROM (SELECT unnest([0.9, 0.95, 0.98, 0.99, 0.995, 0.999]) AS target_precision)
LEFT JOIN (SELECT * FROM curve WHERE model = 'tier1') ON tp >= target_precision * (tp + fp)
QUALIFY row_number() OVER (PARTITION BY target_precision ORDER BY tp DESC, threshold) = 1
"""

PRECISION_AT_RECALL = f"""
WITH {_MODEL_SCORES_CTE}, {_CURVE_CTE}
SELECT target_recall, {_OPERATING_POINT_COLUMNS}
FROM (SELECT unnest([0.900, 0.970]) AS target_recall)
LEFT JOIN (SELECT * FROM curve WHERE model = 'tier2' AND tp > 0) ON tp >= target_recall * (tp + fn)
QUALIFY row_number() OVER (PARTITION BY target_recall ORDER BY "precision" DESC, threshold) = 1
"""

BEST_F1 = f"""
WITH {_MODEL_SCORES_CTE}, {_CURVE_CTE}
SELECT scope, {_OPERATING_POINT_COLUMNS}, f1
FROM (SELECT unnest(['all', 'below_tier1']) AS scope)
LEFT JOIN (SELECT * FROM curve WHERE model = 'tier1') ON scope = 'all' OR threshold < {TIER1_THRESHOLD}
QUALIFY row_number() OVER (PARTITION BY scope ORDER BY f1 DESC, threshold) = 1
"""

TIER_DECISIONS = f"""
SELECT id, coalesce(p_tier1 BETWEEN {TIER1_THRESHOLD} AND 1, false) AS is_severe_fraud,
       is_severe_fraud OR coalesce(p_tier2 BETWEEN {TIER2_THRESHOLD} AND 1, false) AS is_fraud,
       CASE WHEN is_severe_fraud THEN 'block' WHEN is_fraud THEN 'challenge' ELSE 'pass' END AS decision
FROM holdout_scores
"""

TIER_REPORT = f"""
WITH {_COMPLETE_ROWS_CTE},
counts AS (
    SELECT tier, count(id) AS txn_cnt, count(*) FILTER (true_label = 1) AS fraud_cnt,
           count(*) FILTER (true_label = 0) AS innocent_cnt
    FROM (SELECT unnest(['block', 'challenge', 'pass']) AS tier)
    LEFT JOIN (complete JOIN ({TIER_DECISIONS}) USING (id)) ON decision = tier
    GROUP BY tier
)
SELECT *, {share("fraud_cnt", "txn_cnt")} AS "precision",
       {share("fraud_cnt", "sum(fraud_cnt) OVER ()")} AS recall,
       {share("txn_cnt", "sum(txn_cnt) OVER ()")} AS txn_share,
       {share("fraud_cnt", "innocent_cnt")} AS frauds_per_innocent,
       coalesce(1000000 * innocent_cnt // nullif(sum(txn_cnt) OVER (), 0), 0)::BIGINT AS innocents_per_million,
       {share("sum(fraud_cnt) FILTER (tier <> 'pass') OVER ()", "sum(fraud_cnt) OVER ()")} AS total_recall
FROM counts
"""

CALIBRATED_TIERS = f"""
WITH {_COMPLETE_ROWS_CTE}, {_build_model_scores_cte("complete")}, {_CURVE_CTE},
blocking AS (
    SELECT first(threshold ORDER BY tp DESC, threshold) AS th1 FROM curve WHERE model = 'tier1' AND tp >= 99 * fp
),
policies AS (
    SELECT 'recall_90' AS policy, (FROM blocking) AS th1, first(threshold ORDER BY "precision" DESC, threshold) AS th2
    FROM curve WHERE model = 'tier2' AND tp > 0 AND tp >= 9 * fn
    UNION ALL
    SELECT 'best_f1', (FROM blocking), first(threshold ORDER BY f1 DESC, threshold)
    FROM curve WHERE model = 'tier1' AND threshold < coalesce((FROM blocking), 2)
),
counts AS (
    SELECT policy, tier, th1, th2, count(id) AS txn_cnt, count(*) FILTER (true_label = 1) AS fraud_cnt
    FROM (SELECT *, unnest(['block', 'challenge', 'pass']) AS tier FROM policies)
    LEFT JOIN complete ON tier = CASE
        WHEN p_tier1 >= th1 THEN 'block'
        WHEN CASE policy WHEN 'best_f1' THEN p_tier1 ELSE p_tier2 END >= th2 THEN 'challenge'
        ELSE 'pass' END
    GROUP BY policy, tier, th1, th2
)
SELECT *, {share("fraud_cnt", "txn_cnt")} AS "precision",
       {share("fraud_cnt", "sum(fraud_cnt) OVER (PARTITION BY policy)")} AS recall
FROM counts
"""

TRIAL_LEADERBOARD = f"""
WITH {_TRIAL_SCORES_CTE}, {_build_sweep_cte("[0.9, 0.95, 0.99, 0.995]")},
rounded AS (
    SELECT model AS trial, threshold, tp, fp, {_rounded_rate("tp", "tp + fp")} AS "precision",
           {_rounded_rate("tp", "tp + fn")} AS recall, {_rounded_rate("2 * tp", "2 * tp + fp + fn")} AS f1
    FROM sweep
),
ranked AS (
    SELECT CASE threshold WHEN 0.995 THEN 'block' ELSE 'challenge' END AS board,
           row_number() OVER (PARTITION BY threshold ORDER BY "precision" DESC, recall DESC, trial) AS place, *
    FROM rounded WHERE threshold >= 0.99
    UNION ALL
    SELECT 'f1', row_number() OVER (ORDER BY low.f1 DESC, high.f1 DESC, trial), low.*
    FROM rounded low JOIN rounded high USING (trial) WHERE low.threshold = 0.9 AND high.threshold = 0.95
)
SELECT board, place::INTEGER AS place, trial, tp, fp, "precision", recall, f1 FROM ranked WHERE place <= 10
"""

BEST_TRIALS = f"""
WITH {_TRIAL_SCORES_CTE}, {_CURVE_CTE},
candidates AS (
    SELECT model AS trial, threshold, unnest(['recall_at_precision', 'precision_at_recall', 'f1']) AS objective,
           unnest([CASE WHEN tp >= 99 * fp THEN recall END,
                   CASE WHEN 3 * tp >= 97 * fn THEN "precision" END, f1]) AS rate
    FROM curve WHERE tp + fn > 0
),
best AS (
    SELECT objective, trial, max(rate) AS metric,
           first(threshold ORDER BY rate DESC, threshold) FILTER (rate IS NOT NULL) AS threshold
    FROM candidates GROUP BY objective, trial
)
SELECT *, metric IS NOT NULL
          AND row_number() OVER (PARTITION BY objective ORDER BY metric DESC NULLS LAST, trial) = 1 AS chosen
FROM best
"""
