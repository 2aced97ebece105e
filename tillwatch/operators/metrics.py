"""Classification metrics at given decision thresholds.

Inputs have a ``score`` and an ``is_fraud`` label of 0 or 1. A row is flagged if its score is at or
above the threshold. ``keys`` are optional grouping columns that identify each classifier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import decimal_divide, divide_or_zero
from tillwatch.operators.enrichment import LABEL

# The thresholds listed in reports, and the data type used to report a threshold or target.
STANDARD_THRESHOLDS = (
    0.5,
    0.55,
    0.6,
    0.65,
    0.7,
    0.75,
    0.8,
    0.85,
    0.9,
    0.95,
    0.96,
    0.97,
    0.98,
    0.99,
    0.995,
    0.999,
)
THRESHOLD_TYPE = "decimal(4,3)"

POINT_COLUMNS = ("threshold", "tp", "fp", "fn", "precision", "recall", "f1")


def is_probability(score: Column) -> Column:
    """Return true for scores in [0, 1], and false or null for anything else, including NaN."""
    return score.between(0.0, 1.0)


def _rate_fractions() -> dict[str, tuple[Column, Column]]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` from ``tp``, ``fp`` and ``fn``."""
    return counts.withColumns(
        {
            name: divide_or_zero(*fraction)
            for name, fraction in _rate_fractions().items()
        }
    )


def rounded_rate(metric: str) -> Column:
    """Return precision, recall or F1 rounded half-even to four places, so rankings ignore smaller differences."""
    return F.coalesce(
        F.bround(decimal_divide(*_rate_fractions()[metric]), 4), F.lit(0)
    ).cast("decimal(5,4)")


def compute_confusion_matrix(
    predictions: DataFrame, thresholds: Sequence[float], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at each ``threshold`` in a single pass."""
    is_positive = F.col(LABEL) == 1
    is_negative = F.col(LABEL) == 0

    def build_matrix(threshold: float) -> Column:
        is_flagged = F.col("score") >= threshold
        tp = F.count_if(is_flagged & is_positive)
        fp = F.count_if(is_flagged & is_negative)
        return F.struct(
            F.lit(threshold).alias("threshold"),
            (F.count_if(is_negative) - fp).alias("tn"),
            fp.alias("fp"),
            (F.count_if(is_positive) - tp).alias("fn"),
            tp.alias("tp"),
        )

    matrices = predictions.groupBy(*keys).agg(
        F.array(*map(build_matrix, thresholds)).alias("matrices")
    )
    return with_rates(matrices.select(*keys, F.inline("matrices")))


def lowest_threshold_at_precision(min_precision: float) -> Column:
    """Aggregate ``compute_confusion_matrix`` rows to the lowest threshold meeting ``min_precision`` with ``tp > 0``, or null."""
    qualifies = (F.col("tp") > 0) & (F.col("precision") >= min_precision)
    return F.min_by(F.struct(*POINT_COLUMNS), F.when(qualifies, F.col("threshold")))


def build_classification_report(confusion_matrix: DataFrame) -> DataFrame:
    """Expand each ``compute_confusion_matrix`` row into four: classes ``0`` and ``1``, and macro and weighted averages."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives

    def compute_class_metrics(
        correct: Column, predicted: Column, actual: Column
    ) -> list[Column]:
        return [
            divide_or_zero(correct, predicted),
            divide_or_zero(correct, actual),
            divide_or_zero(2 * correct, predicted + actual),
        ]

    def build_row(name: str, values: list[Column], support: Column) -> Column:
        metric_cols = [
            value.alias(metric)
            for metric, value in zip(("precision", "recall", "f1"), values, strict=True)
        ]
        return F.struct(
            F.lit(name).alias("line"), *metric_cols, support.alias("support")
        )

    negative_metrics = compute_class_metrics(tn, tn + fn, negatives)
    positive_metrics = compute_class_metrics(tp, tp + fp, positives)
    metric_pairs = list(zip(negative_metrics, positive_metrics, strict=True))
    report_rows = F.array(
        build_row("0", negative_metrics, negatives),
        build_row("1", positive_metrics, positives),
        build_row("macro", [(neg + pos) / 2 for neg, pos in metric_pairs], total),
        build_row(
            "weighted",
            [
                divide_or_zero(neg * negatives + pos * positives, total)
                for neg, pos in metric_pairs
            ],
            total,
        ),
    )
    return confusion_matrix.select(
        "threshold",
        F.inline(report_rows),
        divide_or_zero(tp + tn, total).alias("accuracy"),
    )
