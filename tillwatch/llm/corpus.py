"""DataFrame helpers shared by the corpus operators: document keys, annotation joins and scratch tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.session import changed_settings
from tillwatch.sources import storage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file is repartitioned, as only one task can read its one row group."""
    docs_df = read_table(spark, data_dir, "documents")
    files = docs_df.inputFiles()
    size_bytes = (
        storage.size_in_bytes(spark, f"{data_dir}/documents.parquet")
        if len(files) == 1
        else 0
    )
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        docs_df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else docs_df
    )


def doc_key() -> Column:
    """Build a composite key that identifies a document despite null or duplicate ids. It is never null and sorts by id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select each document's key as ``doc`` and its UTF-8 bytes as ``text``."""
    return docs_df.select(
        doc_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs_df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing existing columns with the same names."""
    temp_col = _unique_column_name(docs_df, "_result")
    df = docs_df.withColumn(temp_col, struct_col)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_annotations(
    docs_df: DataFrame,
    annotations_df: DataFrame,
    result_fn: Callable[[Column], Column] = lambda annotation: annotation,
    key: Callable[[], Column] = doc_key,
) -> DataFrame:
    """Left-join the documents with ``annotations_df``, which must be unique on its join key ``doc``.

    ``result_fn`` receives a document's non-key annotation columns as a struct, or null if there is no match.
    """
    key_col = _unique_column_name(docs_df, "_doc")
    annotation_col = _unique_column_name(docs_df, "_facts")
    packed_df = annotations_df.select(
        F.col("doc").alias(key_col),
        F.struct(*annotations_df.drop("doc").columns).alias(annotation_col),
    )
    joined_df = docs_df.withColumn(key_col, key()).join(packed_df, key_col, "left")
    return with_struct_fields(joined_df, result_fn(F.col(annotation_col))).drop(
        key_col, annotation_col
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete their shuffle files on completion instead of at garbage collection."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise a DataFrame as a scratch table on shared storage, so that it survives executor loss."""
    with shuffle_cleanup(df.sparkSession):
        return storage.materialize(df, purpose)


def materialise_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialise the result of ``build_fn`` and delete the intermediate scratch tables it created."""
    output_path = f"{storage.create_scratch_folder(spark, purpose)}/rows"
    with storage.scratch_scope(), shuffle_cleanup(spark):
        return storage.overwrite_table(build_fn(), output_path)


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Join a DataFrame with a per-key aggregate when the join key may be skewed.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle, which an aggregate's
    output does not. Materialising the aggregate fixes that, and gives Spark its actual size for the broadcast decision.
    """
    return df.join(materialise(aggregate_df, "summary"), list(join_keys))


def find_duplicates_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key occurs more than once, with the number of occurrences in ``count``.

    Unlike a window partitioned by the key, this uses partial aggregation and a join that Spark can split on skew.
    """
    return join_skewed_aggregate(
        df, df.groupBy(*keys).count().filter(F.col("count") > 1), *keys
    )


def sample_texts(
    df: DataFrame, label_counts: Mapping[str, int], limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` distinct ``text`` values per ``label``, with their seeded random rank in ``place``.

    ``label_counts`` holds the approximate number of distinct texts per label. Rows are prefiltered to about twice the
    limit to avoid shuffling all of a label's rows into a single task.
    """
    fractions = F.map_from_arrays(
        F.lit(list(label_counts)),
        F.lit([2 * limit / max(count, 1) for count in label_counts.values()]),
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / 2**53
    sampled_df = (
        df.filter(uniform_hash < fractions.cast("map<string, double>")[F.col("label")])
        .select("label", "text")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy(uniform_hash))
    return sampled_df.withColumn("place", rank).filter(F.col("place") <= limit)
