"""Tests for the streaming scorer with trained models: standalone, across restarts, in batch mode and end to end."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tests.support import (
    assert_matches_sql,
    crash_and_resume,
    collect_sorted_rows,
    run_sql,
    to_pandas,
)
from tillwatch.cli import main
from tillwatch.models.fraud_model import FraudModel
from tillwatch.operators.events import EVENT_FIELDS
from tillwatch.operators.tiers import TIER1, TIER2
from tillwatch.plans import ingest, logs, streams, streams_sql, training
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.message_log import FolderLog
from tillwatch.streaming.replay import deliver_in_parts
from tillwatch.streaming.runner import Run, wait_for
from tillwatch.streaming.scorer import decide, read_decisions, start_scorer
from tillwatch.streaming.system import start_pipeline
from tillwatch.warehouse import Warehouse


@pytest.fixture(scope="module")
def model_dir(spark, sample_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("model"))
    training.train_two_tier_models(
        spark, sample_dir, output_dir, tier1_trees=3, tier2_trees=3
    )
    return output_dir


@pytest.fixture(scope="module")
def decisions(spark, sample_dir, model_dir):
    return streams.stream_score_events(spark, sample_dir, model_dir=model_dir)


def test_every_well_formed_event_is_published_unchanged(decisions, sample_dir):
    assert_matches_sql(
        decisions.select("seq", *EVENT_FIELDS), streams_sql.DECODED_EVENTS, sample_dir
    )
    validity_sql = f"SELECT seq, is_valid FROM ({streams_sql.GATED_EVENTS})"
    assert_matches_sql(decisions.select("seq", "is_valid"), validity_sql, sample_dir)


def test_valid_event_scores_match_saved_model(spark, decisions, sample_dir, model_dir):
    features_df = spark.createDataFrame(
        run_sql(streams_sql.SERVING_FEATURES, sample_dir)
    )
    expected_df = FraudModel.load(spark, model_dir).score(features_df)
    assert collect_sorted_rows(
        decisions.where("is_valid"), "seq", TIER1, TIER2
    ) == collect_sorted_rows(expected_df, "seq", TIER1, TIER2)


def test_fraud_flags_match_cascade_thresholds(spark, decisions, model_dir):
    decisions_pdf = to_pandas(decisions)
    thresholds = FraudModel.load(spark, model_dir).thresholds
    assert collect_sorted_rows(decisions.select("th1", "th2").distinct()) == [
        (thresholds[TIER1], thresholds[TIER2])
    ]
    assert (
        decisions_pdf.loc[~decisions_pdf["is_valid"], [TIER1, TIER2]]
        .isna()
        .all(axis=None)
    )
    assert decisions_pdf["is_severe_fraud"].equals(
        decisions_pdf[TIER1] >= decisions_pdf["th1"]
    )
    assert decisions_pdf["is_fraud"].equals(
        decisions_pdf["is_severe_fraud"]
        | (decisions_pdf[TIER2] >= decisions_pdf["th2"])
    )
    is_night = decisions_pdf["order_time"].dt.hour < 6
    assert (
        decisions_pdf.loc[is_night, TIER1].mean()
        > decisions_pdf.loc[~is_night, TIER1].mean()
    )


def test_decisions_are_unaffected_by_batch_size_and_crashes(
    spark, decisions, sample_dir, model_dir, tmp_path
):
    dataset = Dataset(spark, sample_dir)
    run = Run(str(tmp_path / "progress"))
    input_log = FolderLog(str(tmp_path / "inbox"), 1500)
    output_log = FolderLog(str(tmp_path / "published"))

    def start_query(run: Run):
        return start_scorer(
            spark, input_log, dataset, model_dir, output_log, str(tmp_path), run
        )

    # Each delivery has three files with interleaved messages and exceeds the maximum batch size.
    for part in deliver_in_parts(
        dataset.raw_log().read(spark).repartition(3), input_log, parts=2
    ):
        if part == 2:
            crash_and_resume(start_query, run)
        else:
            wait_for(start_query(run))
    assert len(list((tmp_path / "published").glob("batch-*"))) == 4
    assert collect_sorted_rows(
        read_decisions(spark, output_log)
    ) == collect_sorted_rows(decisions)


def test_only_small_history_batches_use_one_shuffle_partition_and_decisions_match(
    spark, decisions, sample_dir, model_dir, tmp_path, monkeypatch
):
    dataset = Dataset(spark, sample_dir)
    shuffle_partitions = []
    input_log = FolderLog(str(tmp_path / "inbox"), 200)
    output_log = FolderLog(str(tmp_path / "published"))
    input_log.publish(dataset.raw_log().read(spark).orderBy("seq").limit(600), "first")

    def decide_spy(valid_df, *args):
        shuffle_partitions.append(
            valid_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if len(shuffle_partitions) == 2:
            monkeypatch.setattr("tillwatch.streaming.scorer.SMALL_HISTORY_ROWS", 0)
        return decide(valid_df, *args)

    monkeypatch.setattr("tillwatch.streaming.scorer.decide", decide_spy)
    wait_for(
        start_scorer(
            spark,
            input_log,
            dataset,
            model_dir,
            output_log,
            str(tmp_path),
            Run(str(tmp_path / "progress")),
        )
    )
    assert shuffle_partitions == ["1", "1", "4"]
    expected_df = decisions.join(input_log.read(spark), "seq", "left_semi")
    assert collect_sorted_rows(
        read_decisions(spark, output_log)
    ) == collect_sorted_rows(expected_df)


def test_batch_rescoring_matches_streaming_decisions(
    spark, awkward_dir, model_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    work_dir = str(tmp_path)
    replay_dataset = Dataset(spark, work_dir)
    sorted_df = dataset.transactions().distinct().coalesce(1).sortWithinPartitions("id")
    sorted_df.write.parquet(replay_dataset.location("card_transactions"))
    ingest.publish_transaction_events(spark, work_dir, output_dir=work_dir)
    wait_for(
        start_scorer(
            spark,
            replay_dataset.raw_log(),
            dataset,
            model_dir,
            replay_dataset.scored_log(),
            work_dir,
            Run(f"{work_dir}/progress"),
        )
    )
    rescored_df = logs.rescore_with_deployed_models(spark, awkward_dir, model_dir)
    assert not rescored_df.where("is_valid").isEmpty()
    assert collect_sorted_rows(rescored_df, "id") == collect_sorted_rows(
        sorted_df, "id"
    )
    batch_decisions_df = rescored_df.where("set_aside_reason IS NULL").drop(
        "set_aside_reason"
    )
    assert collect_sorted_rows(batch_decisions_df) == collect_sorted_rows(
        read_decisions(spark, replay_dataset.scored_log()).drop("seq")
    )


def test_scorer_computes_pin_age_from_configured_year(
    spark, tiny_dir, model_dir, tmp_path, monkeypatch
):
    dataset = Dataset(spark, tiny_dir)
    recorded_gaps = []
    original_score = FraudModel.score

    def score_spy(model: FraudModel, features_df):
        recorded_gaps.extend(
            collect_sorted_rows(
                features_df.select("year_pin_last_changed", "pin_years_gap").dropna()
            )
        )
        return original_score(model, features_df)

    monkeypatch.setattr(FraudModel, "score", score_spy)
    output_log = FolderLog(str(tmp_path / "published"))
    run = Run(str(tmp_path / "progress"))
    wait_for(
        start_scorer(
            spark,
            dataset.raw_log(),
            dataset,
            model_dir,
            output_log,
            str(tmp_path),
            run,
            pin_year=2030,
        )
    )
    assert {year + gap for year, gap in recorded_gaps} == {2030}


def test_pipeline_stops_all_queries_if_a_stage_fails_to_start(
    spark, tiny_dir, model_dir, tmp_path, monkeypatch
):
    dataset = Dataset(spark, tiny_dir)
    run = Run(str(tmp_path / "progress"), interval="1 second")
    raw_log = FolderLog(str(tmp_path / "raw"))
    scored_log = FolderLog(str(tmp_path / "scored"))
    monkeypatch.setattr(
        "tillwatch.streaming.system.start_rollups",
        Mock(side_effect=OSError("made to fail")),
    )
    with pytest.raises(OSError, match="made to fail"):
        start_pipeline(
            spark, raw_log, dataset, model_dir, scored_log, str(tmp_path), run
        )
    assert spark.streams.active == []


def test_rejects_single_tier_model(spark, sample_dir, model_dir, tmp_path):
    dataset = Dataset(spark, sample_dir)
    two_tier_model = FraudModel.load(spark, model_dir)
    FraudModel(
        two_tier_model.vectorizer, {"score": two_tier_model.classifiers[TIER1]}
    ).save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not a two-tier model"):
        streams.stream_score_events(spark, dataset.folder, model_dir=str(tmp_path))


def test_system_command_forwards_window_options_and_max_batch_size(spark, monkeypatch):
    stage_mocks = {
        name: Mock() for name in ("start_scorer", "start_ledger", "start_rollups")
    }
    for name, stage_mock in stage_mocks.items():
        monkeypatch.setattr(f"tillwatch.streaming.system.{name}", stage_mock)
    options = ["--lateness", "2 days", "--by-arrival", "--max-messages-per-batch", "9"]
    main(
        [
            "system",
            "warehouse",
            "--raw",
            "raw",
            "--scored",
            "scored",
            "--models",
            "first",
            "second",
            *options,
        ]
    )
    assert stage_mocks["start_scorer"].call_args.args[1:4:2] == (
        FolderLog("raw", 9),
        ["first", "second"],
    )
    assert stage_mocks["start_rollups"].call_args.args[-2:] == ("2 days", True)


def test_end_to_end_aggregates_match_scorer_decisions(
    spark, decisions, sample_dir, model_dir
):
    known_parties_sql = f"SELECT seq FROM ({streams_sql.GATED_EVENTS}) WHERE is_valid OR reject_reason = 'error'"
    decisions_pdf = to_pandas(decisions).sort_values("seq")
    accepted_pdf = decisions_pdf[
        decisions_pdf["seq"].isin(
            run_sql(known_parties_sql, sample_dir)["seq"].to_pylist()
        )
    ]
    decisions_pdf["in_ledger"] = decisions_pdf["seq"].isin(
        accepted_pdf.drop_duplicates("id")["seq"]
    )
    expected = decisions_pdf.assign(payments=1).groupby(
        [decisions_pdf["order_time"].dt.floor("h"), "merchant_id"]
    )
    expected = (
        expected[["payments", "amount", "is_fraud", "is_valid", "in_ledger"]]
        .sum()
        .reset_index()
    )
    actual_df = streams.stream_end_to_end(spark, sample_dir, model_dir=model_dir)
    assert collect_sorted_rows(actual_df) == list(
        expected.itertuples(index=False, name=None)
    )


def test_live_and_backlog_runs_produce_same_warehouse_tables(
    spark, tiny_dir, model_dir, tmp_path
):
    dataset = Dataset(spark, tiny_dir)
    backlog = Warehouse(spark, str(tmp_path / "backlog"))
    live = Warehouse(spark, str(tmp_path / "live"))
    backlog.load_cardholders(dataset.cardholders())
    backlog.load_cards(dataset.cards())
    backlog.load_merchants(dataset.merchants())
    raw_log = dataset.raw_log()
    scored_log = FolderLog(live.path("scored"))
    main(
        [
            "system",
            backlog.location,
            "--raw",
            raw_log.location,
            "--scored",
            backlog.path("scored"),
            "--models",
            model_dir,
        ]
    )

    run = Run(live.path("progress"), interval="1 second")
    queries = start_pipeline(
        spark, raw_log, backlog, model_dir, scored_log, live.location, run
    )
    try:
        # Wait twice: a consumer's first wait may return based on a poll made before the scorer published.
        for query in queries * 2:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    def read_table_rows(warehouse: Warehouse, table: str) -> list[tuple]:
        return collect_sorted_rows(
            warehouse.read(table).drop(
                "processed_at", "first_arrival", "last_arrival", "updated_at"
            )
        )

    for table in ("ledger", "rollup_1m", "rollup_1d"):
        assert read_table_rows(live, table) == read_table_rows(backlog, table) != []
