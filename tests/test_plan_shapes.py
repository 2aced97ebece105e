"""Tests for the physical plan properties that jobs need to scale to large data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import NO_BROADCAST_CONF, large_data_conf, assert_matches_sql
from tillwatch.operators import cleaning, enrichment, events, velocity
from tillwatch.operators.customers import build_marketing_view, parse_cardholders
from tillwatch.operators.skew import semi_join_on_key
from tillwatch.plans import (
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    history,
    history_sql,
    streams,
    streams_sql,
)
from tillwatch.session import changed_settings
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.storage import materialize

SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture
def data(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_payload_is_parsed_once_when_filtering_on_multiple_fields(spark, data, plan_of):
    assert (
        plan_of(
            events.get_valid_events(events.decode_raw(data.raw_log().read(spark)))
        ).count("from_json")
        == 1
    )


def test_cleaning_prunes_unused_columns(data, plan_of):
    plan = plan_of(history.load_valid_history(data, "amount"), "formatted")
    assert (
        "ReadSchema: struct<id:bigint,txn_date:string,client_id:bigint,card_id:bigint,amount:string>"
        in plan
    )


def test_deduplicates_map_side_and_reuses_shuffle_for_label_join(spark, data, plan_of):
    with changed_settings(spark, large_data_conf(hot_key_rows=0)):
        plan = plan_of(history.load_labelled_history(data, "amount", "zip"))
    assert "row_number(), 1, Partial" in plan
    assert plan.count("Exchange") == 2


def test_velocity_without_hot_keys_uses_one_shuffle_and_one_sort(data, plan_of):
    history_df = materialize(
        cleaning.get_valid_transactions(data.transactions()), "history"
    )
    plan = plan_of(velocity.with_client_velocity(history_df))
    assert (plan.count("Exchange"), plan.count("Sort")) == (1, 1)


def test_score_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "GreaterThanOrEqual(p_tier1,0.0)" in plan_of(
        evaluation.threshold_sweep(spark, sample_dir), "formatted"
    )


def create_skewed_df(spark, *key_columns: str):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).withColumns(
        dict.fromkeys(key_columns, skewed_key)
    )


@pytest.mark.parametrize("cut_to_the_batch", [False, True])
def test_large_master_table_lookups_use_skew_joins(
    spark, data, plan_of, cut_to_the_batch
):
    payments_df = create_skewed_df(spark, "client_id", "card_id", "merchant_id")
    master_data = (
        enrichment.prune_master_data(payments_df, data.master_data())
        if cut_to_the_batch
        else data.master_data()
    )
    with changed_settings(spark, SKEW_JOIN_CONF):
        joined_df = enrichment.with_parties(payments_df, master_data)
        assert len(joined_df.collect()) == 60_000
    assert plan_of(joined_df).count("SortMergeJoin(skew=true)") == 3


def test_semi_join_uses_skew_join_for_hot_key(spark, plan_of):
    stored_df = create_skewed_df(spark, "client_id")
    incoming_df = create_skewed_df(spark, "client_id")
    with changed_settings(spark, SKEW_JOIN_CONF):
        counts_df = (
            semi_join_on_key(stored_df, incoming_df, "client_id")
            .groupBy("client_id", "id")
            .count()
        )
        assert len(counts_df.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in plan_of(counts_df)


def test_marketing_view_uses_skew_join_for_client_with_many_cards(spark, data, plan_of):
    cards_df = create_skewed_df(
        spark, "client_id", "card_brand", "card_type", "credit_limit"
    )
    state_map_df = spark.range(100).selectExpr(
        "id AS client_id", "'AA' AS state_code", "'Square' AS state_name"
    )
    with changed_settings(spark, SKEW_JOIN_CONF):
        view_df = build_marketing_view(
            parse_cardholders(data.cardholders()), cards_df, state_map_df
        )
        view_df.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(view_df)


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        pytest.param(
            history.merchant_hourly_decisions,
            history_sql.HOURLY_DECISIONS,
            id="decisions",
        ),
        pytest.param(
            features.features_v6_compact, features_sql.COMPACT_FEATURES, id="features"
        ),
        pytest.param(
            features.state_encodings, features_sql.STATE_CODES, id="state codes"
        ),
        pytest.param(
            evaluation.select_best_trial, evaluation_sql.BEST_TRIALS, id="curves"
        ),
        pytest.param(
            customers.marketing_segments,
            customers_sql.MARKETING_SEGMENTS,
            id="geography",
        ),
        pytest.param(
            streams.stream_velocity, streams_sql.LIVE_VELOCITY, id="live velocity"
        ),
    ],
)
def test_large_data_code_paths_match_reference_sql(spark, sample_dir, plan, statement):
    with changed_settings(spark, large_data_conf(hot_key_rows=25)):
        assert_matches_sql(plan(spark, sample_dir), statement, sample_dir)
