"""Nearest-centroid language identification over character n-gram TF-IDF vectors, with several centroids per language."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import with_struct_fields, sample_texts
from tillwatch.llm.kernels import chunks, map_texts, run_starts

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 15
NUM_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3
TEXTS_PER_CENTROID = 25
KMEANS_ITERATIONS = 8

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")
_ASCII_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalpha() else 0x20 for byte in range(256)
)
# The common Latin letters fall in three ranges. Only texts with other characters need the slower Unicode regex.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\xd6\xd8-\xf6\xf8-ɏ]")
_NON_WORD_PATTERN = regex.compile(r"[^ \p{L}\p{M}]+")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``idf`` has one weight and ``centroids`` one row per hashed n-gram; the other fields have one value per centroid.
    A text with n distinct n-grams typically has a cosine similarity of sqrt(n / (n + spread)) to its own language.
    """

    languages: tuple[str, ...]
    spreads: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Hash the character bigrams and trigrams of the lowercased words, with a single space around each word."""
    letters = text.translate(_ASCII_LETTERS_ONLY).decode(errors="replace").lower()
    if not _LETTER.search(letters):
        return np.empty(0, np.int32)
    if not letters.isascii() and _NON_LATIN_PATTERN.search(letters):
        letters = _NON_WORD_PATTERN.sub(" ", letters)
    code_points = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
    keep_mask = code_points != 0x20
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    code_points = code_points[keep_mask]
    hashes = code_points * _HASH_MULTIPLIER
    feature_indices = []
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        feature_indices.append(hashes >> (32 - FEATURE_BITS))
    return np.concatenate(feature_indices).view(np.int32)


def _unit_vector(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_ngrams = np.sort(_hash_ngrams(text))
    starts = run_starts(sorted_ngrams)
    ngrams = sorted_ngrams[starts]
    counts = np.append(starts[1:], len(sorted_ngrams)) - starts
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(ngrams)
    return ngrams, weights / np.sqrt(weights @ weights)


def _compute_idf(examples: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                for text in batch["text"][chunk].to_pylist():
                    # NumPy increments a repeated index only once, so each n-gram counts once per text.
                    doc_freqs[_hash_ngrams(text).astype(np.intp)] += 1
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"ngram": seen, "texts": doc_freqs[seen]})

    partial_counts = examples.select(F.col("text").cast("binary")).mapInArrow(
        count_doc_freqs, "ngram long, texts long"
    )
    totals = (
        partial_counts.groupBy("ngram").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.bincount(
        totals["ngram"].to_numpy(), totals["texts"].to_numpy(), NUM_FEATURES
    )
    # Floor the document frequency at 1% of the texts, so that a few typos cannot dominate a text's vector.
    return (
        1 + np.log((1 + n_texts) / (1 + np.maximum(doc_freqs, n_texts / 100)))
    ).astype(np.float32)


def _fit_spherical_kmeans(sample: pa.Table, max_centroids: int) -> pa.Table:
    """Fit spherical k-means to the sampled vectors of one language."""
    sample = sample.sort_by("place").combine_chunks()
    ngram_lists = sample["ngrams"].chunk(0)
    ngrams = ngram_lists.flatten().to_numpy().astype(np.intp)
    weights = sample["weights"].chunk(0).flatten().to_numpy()
    lengths = ngram_lists.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    text_indices = np.repeat(np.arange(len(sample)), lengths)
    k = max(1, min(max_centroids, len(sample) // TEXTS_PER_CENTROID))

    def compute_dot_products(vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(vector[ngrams] * weights, starts)

    assignments = np.arange(len(sample)) % k
    for _ in range(KMEANS_ITERATIONS):
        sums = np.bincount(
            assignments[text_indices] * NUM_FEATURES + ngrams, weights, k * NUM_FEATURES
        ).reshape(k, NUM_FEATURES)
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments = np.argmax(
            [compute_dot_products(centroid) for centroid in centroids], axis=0
        )

    # Leave-one-out: compare each text with the sum of the others, as including it inflates small-sample similarity.
    total = sums.sum(axis=0)
    leave_one_out_dots = compute_dot_products(total) - 1
    cosines = leave_one_out_dots / np.sqrt(
        np.maximum(total @ total - 2 * leave_one_out_dots - 1, 1)
    )
    spread = np.median(lengths * (np.clip(cosines, 1e-6, 1) ** -2 - 1))
    language = sample["label"][0].as_py()
    return pa.Table.from_pylist(
        [
            {"language": language, "spread": spread, "centroid": centroid}
            for centroid in centroids
        ]
    )


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 1500,
    seed: int = 42,
) -> LanguageModel:
    """Fit a model on the rows with non-null ``text`` and ``lang``. All other columns are ignored.

    Document frequencies use all of these rows. Each language's centroids are fitted in a separate task, on a seeded
    sample of at most ``texts_per_language`` distinct texts. Languages whose texts have no letters are skipped.
    Each centroid takes 128 kB; to bound the model size, more than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """
    examples = labelled.select(
        F.col("lang").cast("string").alias("label"), "text"
    ).dropna()
    label_counts = (
        examples.groupBy("label")
        .agg(F.approx_count_distinct("text"), F.count("*"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    distinct_counts = {language: n_distinct for language, n_distinct, _ in label_counts}
    idf = _compute_idf(examples, sum(n_rows for _, _, n_rows in label_counts))

    def vectorise(texts: list[bytes]) -> list[tuple]:
        return [_unit_vector(text, idf) for text in texts]

    def fit_centroids(language_sample: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(language_sample, centroids_per_language)

    sample = sample_texts(examples, distinct_counts, texts_per_language, seed)
    sample = with_struct_fields(
        sample, map_texts(vectorise, "ngrams array<int>, weights array<float>")
    ).drop("text")
    by_language = sample.filter(F.size("ngrams") > 0).groupBy("label")
    fitted = by_language.applyInArrow(
        fit_centroids, "language string, spread double, centroid array<float>"
    ).toArrow()
    fitted = fitted.sort_by("language")
    centroids = np.array(list(fitted["centroid"].to_numpy()), np.float32).reshape(
        -1, NUM_FEATURES
    )
    return LanguageModel(
        tuple(fitted["language"].to_pylist()),
        fitted["spread"].to_numpy(),
        centroids.T.copy(),
        idf,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.55
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, using only the text and without a shuffle.

    ``lang_pred`` is the language of the nearest centroid, with ties going to the first by name. ``score`` is the
    cosine similarity to that centroid, from 0 to 1. A text is rejected as an unknown language if its score is below
    ``min_similarity_ratio`` times the typical score for its length. Rejected texts still get a ``lang_pred``.

    Texts that are null or have no letters are labelled ``und``, scored 0 and rejected, as is every text if the model
    has no languages. Ids and duplicate rows do not affect the result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.spreads, model.centroids, model.idf)
    )

    def classify(texts: list[bytes]) -> Iterator[tuple]:
        languages, spreads, centroids, idf = broadcast_model.value
        for text in texts:
            ngrams, weights = _unit_vector(text, idf)
            if not languages or not len(ngrams):
                yield UNDETERMINED, 0.0, True
                continue
            cosines = weights @ centroids.take(ngrams, axis=0)
            best = cosines.argmax()
            score = min(float(cosines[best]), 1.0)
            typical_score = (len(ngrams) / (len(ngrams) + spreads[best])) ** 0.5
            yield languages[best], score, bool(
                score < min_similarity_ratio * typical_score
            )

    return with_struct_fields(
        docs, map_texts(classify, "lang_pred string, score double, rejected boolean")
    )
