"""Column-level data completeness profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, and row, non-null and blank counts, in a single scan."""

    def build_profile(position: int, name: str, data_type: str) -> Column:
        is_blank = F.trim(name) == "" if data_type == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_cnt"),
            F.count(name).alias("non_null_cnt"),
            F.count_if(is_blank).alias("blank_cnt"),
        )

    profiles = [
        build_profile(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
