"""Replay an archived log into a streaming job, to backfill in batches of a chosen size.

Each generator publishes one batch to the inbox and then yields, so that the caller can run the
job on it. Messages are forwarded unchanged, and each is published to the inbox exactly once, even
if a growing archive is replayed repeatedly.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, date, datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import DAY, to_local_date
from tillwatch.sources import storage
from tillwatch.sources.message_log import FolderLog


def _find_undelivered_messages(archive: DataFrame, inbox: FolderLog) -> DataFrame:
    spark = archive.sparkSession
    if not storage.exists(spark, inbox.location):
        return archive
    return storage.materialize(
        archive.join(inbox.read(spark), "seq", "left_anti"), "undelivered"
    )


def deliver_by_day(archive: DataFrame, inbox: FolderLog) -> Iterator[date]:
    """Publish one batch per UTC arrival date, in order, yielding each date."""
    pending_df = _find_undelivered_messages(archive, inbox)
    arrival_time = F.col("appended_at")
    for day, min_seq in sorted(
        pending_df.groupBy(to_local_date(arrival_time)).agg(F.min("seq")).collect()
    ):
        day_start = datetime.combine(day, time(), UTC)
        inbox.publish(
            pending_df.filter(
                (arrival_time >= day_start) & (arrival_time < day_start + DAY)
            ),
            f"{day}-from-{min_seq}",
        )
        yield day


def deliver_in_parts(archive: DataFrame, inbox: FolderLog, parts: int) -> Iterator[int]:
    """Publish ``parts`` batches covering equal-width ``seq`` ranges, in order, yielding 1-based batch numbers."""
    pending_df = _find_undelivered_messages(archive, inbox)
    min_seq, max_seq = pending_df.agg(F.min("seq"), F.max("seq")).first()
    start, length = (0, 0) if min_seq is None else (min_seq, max_seq + 1 - min_seq)
    bounds = [start + length * part // parts for part in range(parts + 1)]
    for batch_number, (low, high) in enumerate(pairwise(bounds), start=1):
        inbox.publish(
            pending_df.filter(F.col("seq").between(low, high - 1)),
            f"from-{low}-to-{high}",
        )
        yield batch_number
