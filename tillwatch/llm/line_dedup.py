"""Line-level deduplication: remove boilerplate shared by many documents, such as navigation, footers and licences."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    join_annotations,
    doc_key,
    join_skewed_aggregate,
    materialise,
    materialise_with_cleanup,
    text_or_empty,
)

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. All-ASCII text uses Spark's ``lower``, which gives the same result many times faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _find_lines_to_drop(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    exploded = docs.select(doc_key().alias("doc"), "text").select(
        "doc", F.posexplode(_split_lines()).alias("place", "line")
    )
    stripped = exploded.withColumn("line", F.btrim("line", F.lit(string.whitespace)))
    normalised = stripped.filter(F.length("line") >= min_chars).withColumn(
        "line", _lower_ascii(F.col("line"))
    )
    # Two differently seeded hashes give 128 bits, making collisions negligible even across a trillion lines.
    hash_cols = {"high": F.xxhash64("line"), "low": F.xxhash64(F.lit(1), "line")}
    line_hashes = materialise(
        normalised.withColumns(hash_cols).drop("line"), "line-hashes"
    )

    line_docs = line_hashes.select(*hash_cols, "doc").distinct()
    doc_counts = line_docs.groupBy(*hash_cols).agg(
        F.count("*").alias("documents"), F.max("doc").alias("keeper")
    )
    common_lines = join_skewed_aggregate(
        line_hashes, doc_counts.filter(F.col("documents") >= min_documents), *hash_cols
    )
    return (
        common_lines.filter(F.col("doc") != F.col("keeper"))
        .groupBy("doc")
        .agg(F.collect_set("place").alias("places"))
    )


def _remove_lines_at(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Transforming a one-element array evaluates the split once rather than once per line.
    return F.when(positions.isNull(), text_or_empty()).otherwise(
        F.transform(F.array(_split_lines()), join_remaining_lines)[0]
    )


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (zero-based positions) and ``kept_text``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least ``min_chars`` code
    points that occurs in at least ``min_documents`` documents is dropped from all but the one with the highest id.
    Finding these lines shuffles only hashes and positions; the texts are shuffled at most once, for reassembly.

    A null or empty text counts as one empty line, and a text with all its lines dropped becomes empty. Duplicate
    rows count as one document and get the same result. Null ids sort lowest.
    """
    lines_to_drop = materialise_with_cleanup(
        docs.sparkSession,
        lambda: _find_lines_to_drop(docs, min_chars, min_documents),
        "dropped-lines",
    )
    return join_annotations(
        docs,
        lines_to_drop,
        lambda annotation: F.struct(
            F.size(_split_lines()).cast("long").alias("n_lines"),
            F.coalesce(F.sort_array(annotation["places"]), F.array()).alias(
                "dropped_lines"
            ),
            _remove_lines_at(annotation["places"]).alias("kept_text"),
        ),
    )
