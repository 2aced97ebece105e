"""Tests for streaming job guarantees across batches, restarts and failures. All payments are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import TABLE_SCHEMAS, write_table
from tests.support import crash_and_resume, collect_sorted_rows, parse_utc
from tillwatch.cli import main
from tillwatch.operators.ledger import get_ledger_table
from tillwatch.operators.rollups import read_all_grains, get_rollup_tables
from tillwatch.sources.batches import read_batches
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.message_log import FolderLog
from tillwatch.streaming.ledger import BATCH_COUNTS, ORPHANS, start_ledger
from tillwatch.streaming.replay import deliver_by_day, deliver_in_parts
from tillwatch.streaming.rollups import LATE_COUNTS, LATE_MESSAGES, start_rollups
from tillwatch.streaming.runner import Run, wait_for
from tillwatch.warehouse import Warehouse


class PaymentProducer:
    """Publishes payments to a log, split across two files. Each message arrives `seq` seconds after noon."""

    def __init__(self, spark, location: Path):
        self.spark = spark
        self.log = FolderLog(str(location))
        self.positions = count(1)

    def send(self, *payments: dict | str) -> None:
        defaults = {
            "order_time": "2020-02-20 10:00:00",
            "client_id": 1,
            "card_id": 1,
            "merchant_id": 1,
            "error": "-",
        }
        payloads = [
            json.dumps(defaults | payment) if isinstance(payment, dict) else payment
            for payment in payments
        ]
        rows = [
            (
                seq,
                parse_utc("2020-02-20 12:00:00") + timedelta(seconds=seq),
                None,
                payload,
            )
            for payload, seq in zip(payloads, self.positions, strict=False)
        ]
        schema = "seq bigint, appended_at timestamp, msg_key string, payload string"
        self.log.publish(
            create_literal_df(self.spark, rows, schema).repartition(2), str(rows[0][0])
        )


@pytest.fixture
def terminal(spark, tmp_path) -> PaymentProducer:
    return PaymentProducer(spark, tmp_path / "log")


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(str(tmp_path / "progress"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def write_master_data(folder: Path, ids: list[int]) -> None:
    for table in ("cardholders", "payment_cards", "merchants"):
        write_table(
            folder,
            table,
            [(row_id, *[None] * (len(TABLE_SCHEMAS[table]) - 1)) for row_id in ids],
        )


@pytest.fixture
def master(spark, tmp_path) -> Dataset:
    write_master_data(tmp_path, [1])
    return Dataset(spark, str(tmp_path))


def test_backlog_is_read_in_bounded_ordered_batches_and_resumes_after_failure(
    spark, terminal, run
):
    seen_batches = []
    pending_failures = [RuntimeError("made to crash")]

    def process_batch(batch) -> None:
        seen_batches.append(
            (
                batch.number,
                "".join(
                    payload for (payload,) in collect_sorted_rows(batch.rows, "payload")
                ),
            )
        )
        if batch.number == 1 and pending_failures:
            raise pending_failures.pop()

    terminal.send(*"abcdefg")
    with pytest.raises(StreamingQueryException, match="made to crash"):
        wait_for(
            run.start_messages(
                spark,
                FolderLog(terminal.log.location, max_messages_per_batch=3),
                process_batch,
            )
        )
    terminal.send(*"hijk")
    wait_for(run.start_messages(spark, terminal.log, process_batch))
    assert seen_batches == [(0, "abc"), (1, "def"), (1, "def"), (2, "g"), (3, "hijk")]


def test_ledger_deduplication_keeps_lowest_seq_even_if_it_arrives_last(
    spark, terminal, master, output, run
):
    terminal.positions, run = iter([7, 3]), Run(
        run.progress_dir, batches_per_compaction=1
    )
    for payment in (
        {"id": 1, "amount": 70, "order_time": "2020-02-21 10:00:00"},
        {"id": 1, "amount": 30},
    ):
        terminal.send(payment)
        wait_for(start_ledger(spark, terminal.log, master, output, run))
    ledger_df = spark.read.parquet(f"{output}/ledger/days")
    assert collect_sorted_rows(ledger_df, "amount", "order_day", "processed_at") == [
        (30, date(2020, 2, 20), datetime(2020, 2, 20, 12, 0, 7))
    ]


def test_ledger_keeps_first_write_across_crashes_and_compaction(
    spark, terminal, master, output, run
):
    def start_query(run: Run):
        return start_ledger(spark, terminal.log, master, output, run)

    terminal.send(
        {"id": 1, "amount": 77, "card_id": 9},
        {"id": 1, "amount": 10},
        {"id": 1, "amount": 88},
        {"id": 2},
    )
    wait_for(start_query(run))
    main(["compact", output])
    terminal.send(
        {"id": 1, "amount": 99},
        {"id": 2, "amount": 99},
        {"id": 3, "amount": -1.5, "error": None},
        "ping",
    )
    crash_and_resume(start_query, run)

    assert collect_sorted_rows(
        get_ledger_table(spark, output).read(), "id", "amount", "error", "processed_at"
    ) == [
        (1, 10, "-", datetime(2020, 2, 20, 12, 0, 5)),
        (2, None, "-", datetime(2020, 2, 20, 12, 0, 6)),
        (3, Decimal("-1.5"), "success", datetime(2020, 2, 20, 12, 0, 7)),
    ]
    orphans_df = read_batches(spark, f"{output}/{ORPHANS}")
    assert collect_sorted_rows(orphans_df, "seq", "reason") == [
        (1, "unknown_card"),
        (8, "unreadable"),
    ]
    assert collect_sorted_rows(
        read_batches(spark, f"{output}/{BATCH_COUNTS}"), "read_cnt", "refused_cnt"
    ) == [(4, 1), (4, 1)]


def test_ledger_command_corrects_inverted_validity_flag(
    spark, terminal, master, output
):
    warehouse = Warehouse(spark, output)
    warehouse.load_cardholders(master.cardholders())
    warehouse.load_cards(master.cards())
    warehouse.load_merchants(master.merchants())
    terminal.send({"id": 1, "is_valid": 0}, {"id": 2, "is_valid": 1})
    main(["ledger", output, "--scored", terminal.log.location, "--inverted-validity"])
    assert collect_sorted_rows(warehouse.read("ledger"), "id", "is_valid") == [
        (1, True),
        (2, False),
    ]


def read_rollup_counts(spark, output_dir: str) -> dict[tuple[str, str], int]:
    rollup_rows = collect_sorted_rows(
        read_all_grains(get_rollup_tables(spark, output_dir)),
        "grain",
        "window_start",
        "txn_cnt",
    )
    return {
        (grain, f"{window_start:%H:%M}"): txn_cnt
        for grain, window_start, txn_cnt in rollup_rows
    }


def test_late_payment_updates_only_open_windows(spark, terminal, output, run):
    terminal.send(
        {"order_time": "2020-02-20 10:00:10"}, {"order_time": "2020-02-20 10:06:00"}
    )
    first_query = start_rollups(spark, terminal.log, output, run)
    wait_for(first_query)
    assert first_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3

    terminal.send(
        {"order_time": "2020-02-20 10:00:30"}, {"order_time": "2020-02-20 10:01:00"}
    )
    crash_and_resume(lambda run: start_rollups(spark, terminal.log, output, run), run)
    assert read_rollup_counts(spark, output) == {
        ("1m", "10:00"): 1,
        ("1m", "10:01"): 1,
        ("1m", "10:06"): 1,
        ("1h", "10:00"): 4,
        ("1d", "00:00"): 4,
    }
    late_df = read_batches(spark, f"{output}/{LATE_MESSAGES}")
    assert collect_sorted_rows(late_df, "grain", "seq", "cut_off") == [
        ("1m", 3, datetime(2020, 2, 20, 10, 1))
    ]


@pytest.mark.parametrize(
    ("options", "dropped"), [([], 1), (["--by-arrival", "--lateness", "1 hour"], 0)]
)
def test_reports_rows_dropped_as_late_after_future_dated_payment(
    spark, terminal, output, options, dropped
):
    for order_time in ("2099-01-01 00:00:00", "2020-02-20 10:00:00"):
        terminal.send({"order_time": order_time})
        main(["rollups", output, "--scored", terminal.log.location, *options])
    late_counts_df = (
        read_batches(spark, f"{output}/{LATE_COUNTS}")
        .groupBy("grain")
        .sum("dropped_cnt")
    )
    assert collect_sorted_rows(late_counts_df) == [
        ("1d", dropped),
        ("1h", dropped),
        ("1m", dropped),
    ]
    assert (
        sum(
            txn_cnt
            for (txn_cnt,) in collect_sorted_rows(
                get_rollup_tables(spark, output)["1m"].read(), "txn_cnt"
            )
        )
        == 2 - dropped
    )


def test_no_rows_are_dropped_without_lateness_threshold(spark, terminal, output, run):
    for time in ("10:00:10", "23:00:00", "10:00:30"):
        terminal.send({"order_time": f"2020-02-20 {time}"})
        wait_for(start_rollups(spark, terminal.log, output, run, lateness=None))
    assert read_rollup_counts(spark, output)["1m", "10:00"] == 2


def test_replay_in_parts_delivers_messages_exactly_once_in_order(
    spark, tmp_path, terminal
):
    terminal.send(*"abcdefg")
    target_log = FolderLog(str(tmp_path / "inbox"))
    delivered = [
        "".join(
            payload
            for (payload,) in collect_sorted_rows(target_log.read(spark), "payload")
        )
        for _ in deliver_in_parts(terminal.log.read(spark), target_log, parts=3)
    ]
    assert delivered == ["ab", "abcd", "abcdefg"]


@pytest.mark.parametrize(
    "deliver", [deliver_by_day, partial(deliver_in_parts, parts=2)]
)
def test_incremental_replay_delivers_only_new_messages(
    spark, tmp_path, terminal, deliver
):
    target_log = FolderLog(str(tmp_path / "inbox"))
    for payloads in ("abc", "de"):
        terminal.send(*payloads)
        list(deliver(terminal.log.read(spark), target_log))
    assert collect_sorted_rows(target_log.read(spark)) == collect_sorted_rows(
        terminal.log.read(spark)
    )
