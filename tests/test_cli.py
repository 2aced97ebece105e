"""Tests for the CLI and the tables that plans write to their output directories."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import assert_matches_sql, collect_sorted_rows, run_sql
from tillwatch.cli import build_parser, main, discover_plans
from tillwatch.operators.encodings import RiskEncoder
from tillwatch.operators.features import DEPLOYED
from tillwatch.operators.rollups import read_all_grains, get_rollup_tables
from tillwatch.plans import (
    history_sql,
    ingest,
    ingest_sql,
    logs_sql,
    sampling_sql,
    streams_sql,
)
from tillwatch.sources.dataset import Dataset


def run_plan_twice(plan: str, data_dir: str, output_dir: Path) -> None:
    for _ in range(2):
        main(["run", plan, data_dir, "--output-dir", str(output_dir), "--show", "1"])


def row_count(spark, *table_paths: Path) -> int:
    return sum(
        spark.read.parquet(str(path), recursiveFileLookup=True).count()
        for path in table_paths
    )


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_plans())


def test_plan_parameters_are_exposed_as_cli_options(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "top_suspicious",
            tiny_dir,
            "--places",
            "3",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "top")), "place") == [
        (1,),
        (2,),
        (3,),
    ]


def test_every_export_line_is_ignored_accepted_or_quarantined_once(
    spark, awkward_dir, tmp_path
):
    run_plan_twice("ingest_transaction_export", awkward_dir, tmp_path)
    records = run_sql(
        "FROM export_lines WHERE line_text <> '' AND line_text NOT LIKE '%id,txn_date%'",
        awkward_dir,
    )
    assert (
        row_count(
            spark, tmp_path / "export_transactions", tmp_path / "quarantined_lines"
        )
        == records.num_rows
    )
    reasons_df = (
        spark.read.parquet(str(tmp_path / "quarantined_lines"))
        .select("reason")
        .distinct()
    )
    assert collect_sorted_rows(reasons_df) == [
        ("unclosed_quote",),
        ("unreadable_id",),
        ("wrong_field_count",),
    ]


def test_every_transaction_is_published_or_quarantined_once(
    spark, awkward_dir, tmp_path
):
    run_plan_twice("publish_transaction_events", awkward_dir, tmp_path)
    published_count = run_sql(ingest_sql.PUBLISHED_EVENTS, awkward_dir).num_rows
    assert row_count(spark, tmp_path / "raw_messages.parquet") == published_count
    quarantined_count = row_count(spark, tmp_path / "unpublishable_transactions")
    assert (
        published_count + quarantined_count
        == Dataset(spark, awkward_dir).transactions().count()
    )


def test_second_batch_appends_to_log_with_unique_sequence_numbers(
    spark, awkward_dir, tmp_path
):
    for batch in ("january", "february"):
        published_df = ingest.publish_transaction_events(
            spark, awkward_dir, str(tmp_path), batch=batch
        )
    seq_df = (
        Dataset(spark, str(tmp_path)).raw_log().read(spark).select("seq").distinct()
    )
    assert (
        seq_df.count()
        == published_df.count()
        == 2 * run_sql(ingest_sql.PUBLISHED_EVENTS, awkward_dir).num_rows
    )


@pytest.mark.parametrize(
    ("plan", "tables"),
    [
        ("clean_transactions", ["clean_transactions", "quarantined_transactions"]),
        ("history_reference_audit", ["matched_transactions", "orphan_transactions"]),
    ],
)
def test_every_transaction_is_written_to_exactly_one_table(
    spark, awkward_dir, tmp_path, plan, tables
):
    run_plan_twice(plan, awkward_dir, tmp_path)
    valid_ids, rejected_ids = (
        set(collect_sorted_rows(spark.read.parquet(str(tmp_path / table)), "id"))
        for table in tables
    )
    assert rejected_ids
    assert valid_ids ^ rejected_ids == set(
        collect_sorted_rows(Dataset(spark, awkward_dir).transactions(), "id")
    )


def test_feature_job_writes_feature_order_and_quarantined_rows(
    spark, awkward_dir, tmp_path
):
    run_plan_twice("build_training_features", awkward_dir, tmp_path)
    feature_order = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "feature_order"))
    )
    assert tuple(name for _, name, _ in feature_order) == DEPLOYED.columns
    assert (
        tuple(name for _, name, is_categorical in feature_order if is_categorical)
        == DEPLOYED.categorical
    )
    invalid_rows_sql = f"FROM card_transactions ANTI JOIN ({history_sql.CLEAN_TRANSACTIONS}) USING (id)"
    assert (
        row_count(spark, tmp_path / "quarantined_transactions")
        == run_sql(invalid_rows_sql, awkward_dir).num_rows
    )


def test_basic_feature_job_quarantines_invalid_labels(spark, awkward_dir, tmp_path):
    run_plan_twice("features_v1_basic", awkward_dir, tmp_path)
    invalid_labels_sql = (
        "FROM fraud_labels WHERE coalesce(fraud_target, '') NOT IN ('Yes', 'No')"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "unclear_labels")),
        invalid_labels_sql,
        awkward_dir,
    )


def test_saved_risk_maps_include_overall_fraud_rate(spark, awkward_dir, tmp_path):
    run_plan_twice("category_risk_maps", awkward_dir, tmp_path)
    fraud_rate = run_sql(sampling_sql.CLASS_BALANCE, awkward_dir)["fraud_rate"][
        0
    ].as_py()
    assert RiskEncoder.load(
        spark, str(tmp_path / "risk_maps")
    ).overall_risk == pytest.approx(fraud_rate)


def test_backfill_overwrites_streaming_rollups(spark, awkward_dir, tmp_path):
    tables = get_rollup_tables(spark, str(tmp_path))
    main(
        [
            "rollups",
            str(tmp_path),
            "--scored",
            Dataset(spark, awkward_dir).scored_log().location,
        ]
    )
    assert_matches_sql(
        read_all_grains(tables), streams_sql.MERCHANT_ROLLUPS, awkward_dir
    )
    run_plan_twice("merchant_rollup_backfill", awkward_dir, tmp_path)
    assert_matches_sql(
        read_all_grains(tables), logs_sql.DEDUPLICATED_ROLLUPS, awkward_dir
    )
    assert collect_sorted_rows(
        spark.table(f"{tmp_path.name}.view_rollup_1h")
    ) == collect_sorted_rows(tables["1h"].read())
