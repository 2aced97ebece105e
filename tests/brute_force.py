"""Brute-force reference implementations of ranking metrics, for DataFrames with ``score`` and ``is_fraud``."""

from __future__ import annotations

import numpy as np
import pandas as pd


def _split_scores_by_class(
    df: pd.DataFrame, score_col: str
) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        df.loc[df["is_fraud"] == label, score_col].to_numpy() for label in (1, 0)
    )


def roc_auc(df: pd.DataFrame, score_col: str = "score") -> float:
    positives, negatives = _split_scores_by_class(df, score_col)
    return np.mean(
        [
            (score > negatives).mean() + (score == negatives).mean() / 2
            for score in positives
        ]
    )


def average_precision(df: pd.DataFrame) -> float:
    positives, _ = _split_scores_by_class(df, "score")
    return compute_threshold_curve(df, thresholds=positives)["precision"].mean()


def compute_threshold_curve(
    df: pd.DataFrame, score_col: str = "score", thresholds=None
) -> pd.DataFrame:
    """Compute counts and metrics at each threshold, defaulting to every distinct score in ascending order."""
    positives, negatives = _split_scores_by_class(df, score_col)
    thresholds = np.unique(df[score_col]) if thresholds is None else thresholds
    tp, fp = (
        np.array([(scores >= threshold).sum() for threshold in thresholds])
        for scores in (positives, negatives)
    )
    return pd.DataFrame(
        {
            "threshold": thresholds,
            "tp": tp,
            "fp": fp,
            "precision": tp / np.maximum(tp + fp, 1),
            "recall": tp / len(positives),
            "f1": 2 * tp / (tp + fp + len(positives)),
        }
    )


def find_best_operating_point(
    curve: pd.DataFrame, metric: str, condition: str = "tp >= 0"
) -> pd.Series | None:
    """Return the point that maximizes ``metric`` subject to ``condition``, breaking ties by lowest threshold."""
    candidates = curve.query(condition)
    return None if candidates.empty else candidates.loc[candidates[metric].idxmax()]
