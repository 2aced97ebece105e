"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labellers vote on every document, expectation-maximisation estimates their accuracies, and the resulting
soft labels train a linear scorer over hashed features. The scorer smooths the labellers' hard thresholds and learns
other features that correlate with low quality in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import with_struct_fields, sample_texts
from tillwatch.llm.kernels import HASH_MULTIPLIER, map_texts
from tillwatch.llm.weak_labels import (
    ABSTAIN,
    LABELLER_THRESHOLDS,
    LabelModel,
    WordFeatures,
    fit_label_model,
    apply_labellers,
)

FEATURE_BITS = 13
NUM_FEATURES = 2**FEATURE_BITS
TRAINING_STEPS = 120
_EXAMPLE_SCHEMA = "votes array<tinyint>, features array<smallint>, shares array<float>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model, plus the linear scorer's hashed-feature ``weights`` and ``bias``."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeller."""
        return dict(zip(LABELLER_THRESHOLDS, self.labels.accuracies().tolist()))


def _hash_word_features(words: WordFeatures) -> np.ndarray:
    """Compute four hashed features per word: word identity, prefix shape, suffix shape and repetition pattern.

    A text's value for a feature is the fraction of its words that have it.
    """
    repetition = (words.words_since_use, words.in_repeated_phrase)
    pairs = [(words.first, words.second), (words.last_but_one, words.last), repetition]
    shapes = [
        (64 * kind + 8 * left + right).astype(np.uint64)
        for kind, (left, right) in enumerate(pairs)
    ]
    return (
        (np.stack([words.hashes, *shapes]) * HASH_MULTIPLIER)
        >> np.uint64(64 - FEATURE_BITS)
    ).view(np.int64)


def _build_examples(texts: list[bytes]) -> Iterator[tuple]:
    words = WordFeatures(texts)
    for votes, features in zip(
        apply_labellers(words),
        np.split(_hash_word_features(words).T, np.cumsum(words.counts)[:-1]),
    ):
        feature_ids, counts = np.unique(features, return_counts=True)
        yield votes, feature_ids.astype(np.int16), (
            counts / max(len(features), 1)
        ).astype(np.float32)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _fit_scorer(sample: pa.Table, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels with Nesterov's accelerated gradient. The step limit keeps weights small."""
    features = _flatten_to_numpy(sample["features"]).astype(np.intp)
    values = _flatten_to_numpy(sample["shares"]).astype(np.float64)
    lengths = pc.list_value_length(sample["features"]).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    # With centred features, the curvature is at most a quarter of their variance, which sets the learning rate.
    means = np.bincount(features, values, NUM_FEATURES) / len(sample)
    variance = values @ values / len(sample) - means @ means
    learning_rates = np.append(np.full(NUM_FEATURES, 4 / max(variance, 0.05)), 4.0)
    params = lookahead = np.zeros(NUM_FEATURES + 1)
    for step in range(TRAINING_STEPS):
        margins = (
            np.add.reduceat(lookahead[features] * values, offsets)
            - lookahead[:-1] @ means
            + lookahead[-1]
        )
        errors = (_sigmoid(margins) - targets) / len(sample)
        gradient = (
            np.bincount(features, np.repeat(errors, lengths) * values, NUM_FEATURES)
            - errors.sum() * means
        )
        prev_params = params
        params = lookahead - learning_rates * np.append(gradient, errors.sum())
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1] - params[:-1] @ means)


def fit_quality_model(
    docs: DataFrame, training_texts: int = 4000, seed: int = 42
) -> QualityModel:
    """Fit the label model and scorer using only the ``text`` column.

    The label model uses the votes on all documents, aggregated into at most 3^8 vote patterns. The scorer is fitted
    on a seeded sample of at most ``training_texts`` distinct texts, each read in full and reduced to at most
    ``NUM_FEATURES`` values. Texts without words are ignored; if there are no others, the scorer always predicts 0.5.
    """
    votes = map_texts(
        lambda texts: zip(apply_labellers(WordFeatures(texts))), "votes array<tinyint>"
    )["votes"]
    by_pattern = docs.select(
        votes.alias("votes"), F.xxhash64("text").alias("text_hash")
    ).groupBy("votes")
    pattern_counts = by_pattern.agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text_hash").alias("texts")
    )
    patterns = sorted(pattern_counts.filter(F.array_min("votes") < ABSTAIN).collect())
    vote_matrix = np.array([pattern["votes"] for pattern in patterns], np.intp).reshape(
        -1, len(LABELLER_THRESHOLDS)
    )
    label_model = fit_label_model(
        vote_matrix, np.array([pattern["rows"] for pattern in patterns], np.int64)
    )

    texts = docs.select(F.lit("any").alias("label"), "text")
    sampled_texts = sample_texts(
        texts,
        {"any": sum(pattern["texts"] for pattern in patterns)},
        training_texts,
        seed,
    )
    examples = with_struct_fields(
        sampled_texts, map_texts(_build_examples, _EXAMPLE_SCHEMA)
    )
    sample = (
        examples.drop("text").filter(F.size("features") > 0).toArrow().sort_by("place")
    )
    if not len(sample):
        return QualityModel(label_model, np.zeros(NUM_FEATURES), 0.0)
    targets = label_model.posterior(
        _flatten_to_numpy(sample["votes"]).reshape(len(sample), -1)
    )
    return QualityModel(label_model, *_fit_scorer(sample, targets))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the predicted probability of good quality, and the ``kept`` flag, without a shuffle.

    The threshold is inclusive. Null texts and texts without words score 0. Ids and duplicate rows do not affect scores.
    """
    weights, bias = model.weights, model.bias

    def score_batch(texts: list[bytes]) -> Iterator[tuple]:
        words = WordFeatures(texts)
        margins = (
            words.total(weights[_hash_word_features(words)].sum(axis=0))
            / np.maximum(words.counts, 1)
            + bias
        )
        scores = np.where(words.counts > 0, _sigmoid(margins), 0.0)
        return zip(scores.tolist(), (scores >= threshold).tolist())

    return with_struct_fields(
        docs, map_texts(score_batch, "quality_score double, kept boolean")
    )
