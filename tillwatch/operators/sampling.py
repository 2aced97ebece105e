"""Stratified splits, undersampling and class weights.

Rows are ordered by a seeded hash of their id, so assignment is independent of file layout and task
retries. Exact counts need no sort, which would put a whole class in one task: a few histogram
passes find each hash cutoff, and rows are then assigned by comparison with that constant.
Ids must be unique, and the input should be a materialized table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import safe_divide
from tillwatch.operators.enrichment import LABEL

SEED = 42
NEGATIVES_PER_POSITIVE = 10

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
HOLDOUT = "holdout"

# Each histogram pass resolves up to 12 more bits of a cutoff, so it returns at most 4,096 rows per cutoff.
_HISTOGRAM_SHIFTS = (52, 40, 28, 16, 4, 0)


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the negative (legitimate) and positive (fraud) classes."""

    innocents: int
    frauds: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> ClassCounts:
        """Count the rows of each class."""
        return cls(
            *labelled_df.agg(
                F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)
            ).first()
        )

    def share(self, fraction: float) -> ClassCounts:
        """Scale each class count by ``fraction``, rounding to the nearest row."""
        return ClassCounts(
            round(self.innocents * fraction), round(self.frauds * fraction)
        )

    def by_label(self) -> dict[int, int]:
        return {0: self.innocents, 1: self.frauds}


@dataclass
class _HashCutoffSearch:
    """Search state for a class's n-th smallest hash, which is at position ``rank`` between ``low`` and ``high``."""

    label: int
    rank: int
    low: int = -(2**63)
    high: int = 2**63 - 1
    found: bool = False

    def narrow(self, histogram: Mapping[tuple[int, int], int], shift: int) -> None:
        """Narrow the range to the target row's bucket. If it is the bucket's last row, ``high`` is the cutoff."""
        for bucket in range(self.low >> shift, (self.high >> shift) + 1):
            count = histogram.get((self.label, bucket), 0)
            if count >= self.rank:
                self.low, self.high = bucket << shift, ((bucket + 1) << shift) - 1
                self.found = count == self.rank
                return
            self.rank -= count
        self.found = True


def shuffle_key(seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of each id. The hash is one-to-one on 64-bit ids, so it has no collisions."""
    return F.xxhash64(F.lit(seed), F.col("id"))


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def _build_stratified_conditions(
    labelled_df: DataFrame, target_counts: Sequence[ClassCounts], seed: int
) -> list[Column]:
    """Build one predicate per target that selects exactly that many rows of each class, in hash order."""
    key, label = shuffle_key(seed), F.col(LABEL)
    searches = {
        label_rank: _HashCutoffSearch(*label_rank)
        for target in target_counts
        for label_rank in target.by_label().items()
        if label_rank[1] > 0
    }
    for shift in _HISTOGRAM_SHIFTS:
        pending = [search for search in searches.values() if not search.found]
        if not pending:
            break
        in_search_range = reduce(
            or_,
            [
                (label == search.label) & key.between(search.low, search.high)
                for search in pending
            ],
        )
        buckets = (
            labelled_df.filter(in_search_range)
            .groupBy(label, F.shiftright(key, shift))
            .count()
            .collect()
        )
        histogram = {(row_label, bucket): count for row_label, bucket, count in buckets}
        for search in pending:
            search.narrow(histogram, shift)

    def build_condition(target: ClassCounts) -> Column:
        target_searches = [
            searches[label_rank]
            for label_rank in target.by_label().items()
            if label_rank in searches
        ]
        return reduce(
            or_,
            [
                (label == search.label) & (key <= search.high)
                for search in target_searches
            ],
            F.lit(False),
        )

    return [build_condition(target) for target in target_counts]


def with_three_way_split(
    labelled_df: DataFrame,
    validation_fraction: float = 0.2,
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split`` (train, validation or test), exact to the nearest row in each class."""
    counts = ClassCounts.of(labelled_df)
    is_test, is_test_or_validation = _build_stratified_conditions(
        labelled_df,
        [
            counts.share(test_fraction),
            counts.share(test_fraction + validation_fraction),
        ],
        seed,
    )
    return labelled_df.withColumn(
        "split",
        F.when(is_test, TEST).when(is_test_or_validation, VALIDATION).otherwise(TRAIN),
    )


def with_holdout_and_sample(
    df: DataFrame,
    holdout_fraction: float = 0.2,
    negatives_per_positive: int = NEGATIVES_PER_POSITIVE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` (train or holdout) and ``sampled``, which marks the rows to fit a model on.

    The sample has all training positives and exactly ``negatives_per_positive`` times as many training
    negatives, or all of them if there are fewer. The holdout keeps the original class balance. A row
    with a null label has a null split.
    """
    counts = ClassCounts.of(df)
    holdout_counts = counts.share(holdout_fraction)
    target_negatives = holdout_counts.innocents + negatives_per_positive * (
        counts.frauds - holdout_counts.frauds
    )
    is_holdout, is_holdout_or_sampled = _build_stratified_conditions(
        df,
        [
            holdout_counts,
            ClassCounts(min(target_negatives, counts.innocents), counts.frauds),
        ],
        seed,
    )
    is_labelled = F.col(LABEL).isNotNull()
    return df.withColumns(
        {
            "split": F.when(is_holdout, HOLDOUT).when(is_labelled, TRAIN),
            "sampled": is_labelled & is_holdout_or_sampled & ~is_holdout,
        }
    )


def downsample_negatives(
    labelled_df: DataFrame,
    negatives_per_positive: int = NEGATIVES_PER_POSITIVE,
    seed: int = SEED,
) -> DataFrame:
    """Keep all positives and sample negatives to a ratio of approximately ``negatives_per_positive``."""
    counts = ClassCounts.of(labelled_df)
    sampling_rate = negatives_per_positive * counts.frauds / max(counts.innocents, 1)
    return labelled_df.filter(
        (F.col(LABEL) == 1) | (hash_to_unit_interval(shuffle_key(seed)) < sampling_rate)
    )


def class_weight(weighting: str | float, counts: ClassCounts) -> Column:
    """Return each row's training weight.

    A numeric ``weighting`` is the positive class weight; negatives have weight 1. ``ratio`` uses the
    negative-to-positive ratio. ``balanced`` also balances the classes, but keeps the mean weight at 1.
    """
    is_fraud = F.col(LABEL) == 1
    if weighting == "balanced":
        class_count = F.when(is_fraud, counts.frauds).otherwise(counts.innocents)
        return safe_divide(F.lit((counts.frauds + counts.innocents) / 2), class_count)
    fraud_weight = (
        safe_divide(F.lit(counts.innocents), F.lit(counts.frauds))
        if weighting == "ratio"
        else float(weighting)
    )
    return F.when(is_fraud, fraud_weight).otherwise(1.0)


def summarize_label_balance(df: DataFrame) -> DataFrame:
    """Return one row with the unlabelled, positive and negative counts, the fraud rate and the imbalance ratio."""
    positives = F.count_if(F.col(LABEL) == 1)
    negatives = F.count_if(F.col(LABEL) == 0)
    return df.agg(
        F.count_if(F.col(LABEL).isNull()).alias("unlabelled_cnt"),
        positives.alias("fraud_cnt"),
        negatives.alias("innocent_cnt"),
        safe_divide(positives, positives + negatives).alias("fraud_rate"),
        safe_divide(negatives, positives).alias("innocents_per_fraud"),
    )
