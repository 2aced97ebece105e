"""Tests for scratch storage, message logs and file readers."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.support import collect_sorted_rows, parse_utc
from tillwatch.parallel import run_per_key
from tillwatch.session import changed_settings
from tillwatch.sources import schemas, storage
from tillwatch.sources.batches import append_batch_if_absent, read_batches
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.files import BYTE_ORDER_MARK, read_csv
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.message_log import (
    FolderLog,
    KafkaLog,
    from_kafka_records,
    open_log,
)

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.BIGINT, value=schemas.TEXT)


def create_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key bigint, value string")


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with changed_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with changed_settings(spark, {"spark.checkpoint.dir": tmp_path}):
            materialized_df = storage.materialize(
                create_key_value_df(spark, (1, "a")), "test"
            )
    assert all(
        Path(urlparse(file_uri).path).is_relative_to(tmp_path)
        for file_uri in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(1, "a")]


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(
        storage.get_shared_folder(mock_session_without_shared_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_session_without_shared_dir("yarn"))


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = storage.create_scratch_folder(spark, "outside")
    with storage.scratch_scope():
        scoped_folders = run_per_key(
            spark,
            ["first", "second"],
            lambda purpose: storage.create_scratch_folder(spark, purpose),
        )
        assert all(storage.exists(spark, folder) for folder in scoped_folders.values())
    assert not any(storage.exists(spark, folder) for folder in scoped_folders.values())
    assert storage.exists(spark, unscoped_folder)


def test_batch_append_is_idempotent(spark, tmp_path):
    for batch_name, key in [("a", 1), ("b", 2), ("a", 3)]:
        append_batch_if_absent(
            create_key_value_df(spark, (key, batch_name)), str(tmp_path), batch_name
        )
    assert collect_sorted_rows(read_batches(spark, str(tmp_path))) == [
        (1, "a"),
        (2, "b"),
    ]


@pytest.mark.parametrize(
    "header",
    ["value,key", f"{BYTE_ORDER_MARK}value,key", f'{BYTE_ORDER_MARK}"value","key"'],
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_is_read_by_column_name(spark, tmp_path, header, line_end):
    csv_path = tmp_path / "pairs.csv"
    csv_path.write_bytes(
        line_end.join([header, '" a, ""b""\nü ",1', "#c\\,x", ",3", ""]).encode()
    )
    assert collect_sorted_rows(read_csv(spark, str(csv_path), KEY_VALUE_SCHEMA)) == [
        (1, ' a, "b"\nü '),
        (3, None),
        (None, "#c\\"),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_reads_csv_folder_mixing_files_with_and_without_bom(spark, tmp_path, multiline):
    for key, encoding in enumerate(["utf-8", "utf-8-sig", "utf-8"]):
        (tmp_path / f"part-{key}.csv").write_text(
            f"key,value\n{key}.0,ü\n", encoding=encoding
        )
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA, multiline)
    ) == [(0, "ü"), (1, "ü"), (2, "ü")]


def test_rejects_csv_missing_a_schema_column(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("key\n1\n")
    with pytest.raises(ValueError, match="lacks the columns value"):
        read_csv(spark, str(tmp_path / "pairs.csv"), KEY_VALUE_SCHEMA)


@pytest.mark.parametrize("header", ["fraud_target,id", "target,id"])
def test_dataset_reads_csv_tables(spark, tmp_path, header):
    (tmp_path / "fraud_labels.csv").write_text(f"{header}\nYes,7\n")
    assert collect_sorted_rows(Dataset(spark, str(tmp_path)).labels()) == [(7, "Yes")]


def test_open_log_parses_folder_and_kafka_locations():
    assert open_log("/logs/raw") == FolderLog("/logs/raw")
    assert open_log("kafka://a:9092,b:9092/raw") == KafkaLog(
        "a:9092,b:9092", "raw", "earliest"
    )
    assert open_log("kafka://a:9092/raw?latest") == KafkaLog("a:9092", "raw", "latest")
    assert open_log("kafka://a:9092/raw", 500).max_messages_per_batch == 500
    with pytest.raises(ValueError, match="topic"):
        open_log("kafka://a:9092")


def test_kafka_records_get_unique_seq_preserving_partition_order(spark):
    arrival_time = parse_utc("2020-01-01 00:00:00")
    records_df = create_literal_df(
        spark,
        [
            (b"1", b"third", 0, 1, arrival_time),
            (None, b"second", 4, 0, arrival_time),
            (b"1", b"first", 0, 0, arrival_time),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema == schemas.MESSAGES
    assert [row[1:] for row in collect_sorted_rows(messages_df)] == [
        (datetime(2020, 1, 1), "1", "first"),
        (datetime(2020, 1, 1), None, "second"),
        (datetime(2020, 1, 1), "1", "third"),
    ]
