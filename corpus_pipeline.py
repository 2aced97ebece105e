"""Corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and tokenization.

Every stage except the last returns exactly the five ``documents`` columns, with their values unchanged. All columns
are nullable, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_documents,
    read_table,
    materialise,
    materialise_with_cleanup,
)
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.language_id import fit_language_model, identify_languages
from tillwatch.llm.mixing import apply_mix, plan_mix
from tillwatch.llm.queries import SOURCE_WEIGHTS, write_and_summarise_tokens
from tillwatch.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop those that match no language or have no letters.

    Unlabelled documents are classified like any other. If no document is labelled, all rows are dropped.
    """
    return (
        identify_languages(docs, fit_language_model(docs))
        .filter(~F.col("rejected"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Repeated rows and empty texts count as duplicates."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights. Texts with no words are dropped."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS)).select(*DOCUMENT_COLUMNS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return their locations. Empty text is one EOS token."""
    return write_and_summarise_tokens(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, with each stage reading the previous stage's Parquet output.

    Token files are written to ``output_dir``, or by default to a temporary directory removed on application exit.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, (final_name, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialise_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return materialise(final_stage(spark, docs, sf_dir, output_dir), final_name)
