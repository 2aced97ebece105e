"""Queries that run each operator on a data directory's ``documents`` table and return a per-document report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.compression_bands import (
    apply_compression_bands,
    fit_quality_thresholds,
)
from tillwatch.llm.corpus import read_documents, read_table, text_or_empty
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.language_id import fit_language_model, identify_languages
from tillwatch.llm.line_dedup import drop_common_lines
from tillwatch.llm.mixing import plan_mix
from tillwatch.llm.paragraph_dedup import remove_repeated_passages
from tillwatch.llm.quality_classifier import fit_quality_model, score_quality
from tillwatch.llm.simhash import find_near_duplicate_groups
from tillwatch.llm.suffix_dedup import remove_repeated_bytes
from tillwatch.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from tillwatch.sources.storage import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"


def _removal_counts() -> list[Column]:
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    n_removed = n_bytes - F.octet_length("kept_bytes")
    n_spans = F.size("removed_spans").cast("long")
    return [
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        n_spans.alias("n_spans"),
    ]


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).select(
        F.col("doc.id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of common lines dropped from each document and a digest of the remaining text."""
    return drop_common_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the unlabelled documents and return each one's score and ``kept`` flag."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and compression statistics, and whether it passes thresholds fitted to the corpus."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_columns = (
        "base_failed",
        "kept",
        "reject_reason",
        "compression_ratio",
        "odd_chunk_share",
    )
    docs = read_documents(spark, data_dir)
    return apply_compression_bands(docs, fit_quality_thresholds(docs)).select(
        "doc_id", *count_columns, *result_columns
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages found in a lower-id document, and return the remaining text and byte counts."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        *_removal_counts(),
        (F.size("removed_spans") > 0).alias("has_duplicate"),
        F.col("kept_bytes").cast("string").alias("kept_text"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's byte counts and a digest of the remaining bytes."""
    cleaned = remove_repeated_bytes(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", *_removal_counts(), F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def write_and_summarise_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, read them back, and return each document's offset, token count and checksum.

    Without ``output_dir``, the files are written to a scratch folder that is removed when the application ends.
    """
    folder = output_dir or create_scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    tokenised_docs = read_token_files(docs.sparkSession, folder)
    return tokenised_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to Arrow files and return each document's offset, token count and checksum."""
    return write_and_summarise_tokens(
        read_documents(spark, data_dir), output_dir, tokenizer_dir
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the ``benchmark`` table and the benchmark items they match."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are held out of training; null ids are never held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    return plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS).per_row()
