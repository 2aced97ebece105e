"""Data skew handling: keep a hot key, such as a fleet client, from overloading a single task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.storage import materialize

HOT_KEY_ROWS_SETTING = "spark.tillwatch.hotKeyRows"
# A task processes this many rows in a few seconds, which is cheaper than redistributing them.
DEFAULT_HOT_KEY_ROWS = 1_000_000
# Up to this many hot keys are pushed down as a scan filter. Above that, a join is used.
MAX_LISTED_KEYS = 100
# The keys of a batch with up to this many rows are also pushed down as a filter.
MAX_LISTED_ROWS = 1000

Transform = Callable[[DataFrame], DataFrame]
KeyValues = dict[str, list[int] | None]


def reset_partitioning(df: DataFrame) -> DataFrame:
    """Discard the partitioning left by a join or aggregation. Use before or after a join that may be skewed.

    Spark splits a hot key only if both sides of the join come straight from a shuffle and no later
    step relies on the join's partitioning. Otherwise it skips the shuffle and sends the key to one task.
    """
    return df.hint("rebalance")


def semi_join_on_key(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``. Tolerates skew on either side and in the next step."""
    return reset_partitioning(
        df.join(reset_partitioning(other_df.select(key).distinct()), key, "left_semi")
    )


def collect_key_values(df: DataFrame, *keys: str) -> KeyValues:
    """Collect each integer key's distinct non-null values, or None for each if ``df`` exceeds ``MAX_LISTED_ROWS``."""
    head = df.select(*keys).take(MAX_LISTED_ROWS + 1)
    return {
        key: (
            sorted({row[key] for row in head} - {None})
            if len(head) <= MAX_LISTED_ROWS
            else None
        )
        for key in keys
    }


def filter_by_key_values(
    df: DataFrame, other_df: DataFrame, key: str, key_values: KeyValues
) -> DataFrame:
    """Like ``semi_join_on_key``, but use an IN filter where possible so the scan can skip files and pages.

    ``key_values`` is the result of ``collect_key_values`` on ``other_df``.
    """
    if key_values[key] is None:
        return semi_join_on_key(df, other_df, key)
    return df.filter(f"{key} IN ({', '.join(map(str, key_values[key])) or 'NULL'})")


def hot_key_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that one task should process, from ``spark.tillwatch.hotKeyRows``."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def transform_by_key_size(
    df: DataFrame, key: str, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to keys above the hot key threshold and ``ordinary`` to the rest.

    Both must give the same result: ``ordinary`` is the cheaper version that processes each key in one
    task, while ``hot`` distributes a key across tasks. Keys must not be null. ``df`` is read more than
    once, so it should be materialized.
    """
    hot_keys_df = (
        df.groupBy(key)
        .count()
        .filter(F.col("count") > hot_key_rows(df.sparkSession))
        .select(key)
    )
    hot_key_values = [row[key] for row in hot_keys_df.take(MAX_LISTED_KEYS + 1)]
    if not hot_key_values:
        return ordinary(df)
    if len(hot_key_values) <= MAX_LISTED_KEYS:
        is_hot = F.col(key).isin(hot_key_values)
        ordinary_df = df.filter(~is_hot)
        hot_df = df.filter(is_hot)
    else:
        hot_keys_df = materialize(hot_keys_df, "hot-keys")
        ordinary_df = df.join(hot_keys_df, key, "left_anti")
        hot_df = df.join(hot_keys_df, key, "left_semi")
    return ordinary(ordinary_df).unionByName(hot(hot_df))
