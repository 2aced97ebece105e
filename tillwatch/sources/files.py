"""Readers for CSV and GeoJSON files from upstream systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from tillwatch.sources import storage
from tillwatch.sources.literals import create_literal_df

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Maps the short headers used by some exports to canonical column names.
HEADER_ALIASES = {"date": "txn_date", "target": "fraud_target"}


def _cast_to_declared_type(field: StructField) -> Column:
    raw_value = F.col(field.name)
    # Some exporters write integer columns that contain nulls as floats.
    value = (
        F.regexp_replace(raw_value, r"\.0\z", "")
        if isinstance(field.dataType, IntegralType)
        else raw_value
    )
    return value.try_cast(field.dataType).alias(field.name)


def read_csv(
    spark: SparkSession, location: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read a UTF-8 CSV file, or a folder of files with the same header, matching columns by name.

    Columns may be in any order, and values that cannot be cast to their declared type become null. With
    ``multiline``, quoted values may span lines, but files cannot be split across tasks.
    """
    raw_df = spark.read.csv(
        location, header=True, multiLine=multiline, escape='"', enforceSchema=False
    )
    if not raw_df.columns:
        return create_literal_df(spark, [], schema)
    headers = [name.lstrip(BYTE_ORDER_MARK).strip('" ') for name in raw_df.columns]
    raw_df = raw_df.toDF(*[HEADER_ALIASES.get(name, name) for name in headers])
    missing_columns = [name for name in schema.names if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"{location} lacks the columns {', '.join(missing_columns)}")
    return raw_df.select(*map(_cast_to_declared_type, schema))


def read_geojson_features(spark: SparkSession, location: str) -> DataFrame:
    """Read a GeoJSON file as one row per feature, with its index ``feature_no`` and JSON string ``feature``."""
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"No GeoJSON file at {location}")
    collection_df = spark.read.schema("features array<string>").json(
        location, multiLine=True, mode="FAILFAST"
    )
    features_df = collection_df.select(
        F.posexplode("features").alias("feature_no", "feature")
    )
    return features_df.withColumn("feature_no", F.col("feature_no").cast("bigint"))
