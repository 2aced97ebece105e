"""Check every plan that has an exact result against its independent reference SQL query."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillwatch.plans import (
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    logs,
    logs_sql,
    sampling,
    sampling_sql,
    streams,
    streams_sql,
    warehousing,
    warehousing_sql,
)

REFERENCE_SQL_BY_PLAN = {
    customers.refresh_user_state_map: customers_sql.HOME_STATES,
    customers.customer_marketing_view: customers_sql.MARKETING_VIEW,
    customers.geo_coverage: customers_sql.MAPPING_COVERAGE,
    customers.marketing_segments: customers_sql.MARKETING_SEGMENTS,
    ingest.ingest_transaction_export: ingest_sql.EXPORT_TRANSACTIONS,
    ingest.publish_transaction_events: ingest_sql.PUBLISHED_EVENTS,
    ingest.preview_events: ingest_sql.DEDUPLICATED_EVENTS,
    history.profile_transactions: history_sql.COLUMN_PROFILE,
    history.clean_transactions: history_sql.CLEAN_TRANSACTIONS,
    history.enrich_labelled_transactions: history_sql.ENRICHED_TRANSACTIONS,
    history.transaction_risk_features: history_sql.RISK_SIGNALS,
    history.client_velocity: history_sql.CLIENT_VELOCITY,
    history.card_velocity: history_sql.CARD_VELOCITY,
    history.first_per_card_instant: history_sql.FIRST_PER_CARD_INSTANT,
    history.history_reference_audit: history_sql.PARTY_AUDIT,
    history.merchant_hourly_decisions: history_sql.HOURLY_DECISIONS,
    features.build_training_features: features_sql.DEPLOYED_FEATURES,
    features.category_risk_maps: features_sql.CATEGORY_RISKS,
    features.apply_risk_encoding: features_sql.UNLABELLED_RISKS,
    features.state_encodings: features_sql.STATE_CODES,
    features.features_v1_basic: features_sql.BASIC_FEATURES,
    features.features_v2_context: features_sql.CONTEXT_FEATURES,
    features.features_v3_velocity: features_sql.VELOCITY_FEATURES,
    features.features_v6_compact: features_sql.COMPACT_FEATURES,
    sampling.class_balance: sampling_sql.CLASS_BALANCE,
    sampling.class_weights: sampling_sql.CLASS_WEIGHTS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.first_threshold_at_precision: evaluation_sql.FIRST_PRECISE_THRESHOLD,
    evaluation.pr_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.top_suspicious: evaluation_sql.MOST_SUSPICIOUS,
    evaluation.recall_at_precision: evaluation_sql.RECALL_AT_PRECISION,
    evaluation.precision_at_recall: evaluation_sql.PRECISION_AT_RECALL,
    evaluation.best_f1_threshold: evaluation_sql.BEST_F1,
    evaluation.tier_cascade: evaluation_sql.TIER_DECISIONS,
    evaluation.tier_report: evaluation_sql.TIER_REPORT,
    evaluation.calibrate_tiers: evaluation_sql.CALIBRATED_TIERS,
    evaluation.trial_leaderboard: evaluation_sql.TRIAL_LEADERBOARD,
    evaluation.select_best_trial: evaluation_sql.BEST_TRIALS,
    streams.stream_decode_events: streams_sql.DECODED_EVENTS,
    streams.stream_dead_letters: streams_sql.DEAD_LETTERS,
    streams.stamp_processing_time: streams_sql.STAMPED_EVENTS,
    streams.stream_validity_gate: streams_sql.GATED_EVENTS,
    streams.stream_velocity: streams_sql.LIVE_VELOCITY,
    streams.stream_serving_features: streams_sql.SERVING_FEATURES,
    streams.stream_ledger: streams_sql.LEDGER,
    streams.ledger_orphans: streams_sql.LEDGER_ORPHANS,
    streams.ledger_resume_runs: streams_sql.LEDGER_RUNS,
    streams.stream_merchant_rollups: streams_sql.MERCHANT_ROLLUPS,
    streams.stream_rollups_by_arrival: streams_sql.ROLLUPS_BY_ARRIVAL,
    streams.stream_rollups_late_data: streams_sql.ROLLUPS_WITHOUT_LATE_MESSAGES,
    streams.rollup_resume_upserts: streams_sql.DAILY_ROLLUP_WITH_DELIVERIES,
    streams.rollup_late_messages: streams_sql.LATE_MESSAGES,
    warehousing.compact_ledger: warehousing_sql.LEDGER_BY_DELIVERY,
    warehousing.warehouse_fraud_report: warehousing_sql.FRAUD_REPORT,
    warehousing.serve_dashboard_views: warehousing_sql.VIEW_METRICS_BY_STAGE,
    logs.merchant_rollup_backfill: logs_sql.DEDUPLICATED_ROLLUPS,
    logs.rollup_by_processing_day: logs_sql.TOTALS_BY_PROCESSING_DAY,
    logs.ledger_rollup_reconciliation: logs_sql.RECONCILIATION,
    logs.velocity_serving_skew: logs_sql.VELOCITY_SKEW,
}

# Session time zone to use for each data directory fixture.
TIMEZONE_BY_FIXTURE = {
    "sample_dir": "UTC",
    "awkward_dir": "America/St_Johns",
    "empty_dir": "UTC",
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run all selected comparisons concurrently, since running small jobs serially leaves most cores idle."""
    sessions = {folder: spark.newSession() for folder in TIMEZONE_BY_FIXTURE}
    for folder, timezone in TIMEZONE_BY_FIXTURE.items():
        sessions[folder].conf.set("spark.sql.session.timeZone", timezone)

    def compare(plan: Callable, folder: str, data_dir: str) -> None:
        assert_matches_sql(
            plan(sessions[folder], data_dir), REFERENCE_SQL_BY_PLAN[plan], data_dir
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["plan"], params["folder"]) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        yield {
            case: pool.submit(compare, *case, request.getfixturevalue(case[1]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN)
@pytest.mark.parametrize("folder", TIMEZONE_BY_FIXTURE)
def test_plan_matches_reference_sql(comparisons, plan, folder):
    comparisons[plan, folder].result()
