"""Quality filtering by compression ratio. The Zstandard ratio of prose depends mostly on its length.

A much lower ratio indicates repetitive text, and a much higher one indicates encoded data or noise. Noise compresses
similarly in every corpus, so the upper bounds are fixed. The ratio of normal text varies by corpus, so the default
lower bounds are lenient, and ``fit_quality_thresholds`` raises them to fit a given corpus.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import with_struct_fields
from tillwatch.llm.kernels import WordBatch, map_texts

# Each band is (min length in bytes, min ratio, max ratio), where ratio is compressed size / raw size at level 3.
BANDS = (
    (0, 0.0, math.inf),
    (128, 0.45, 1.05),
    (256, 0.40, 0.92),
    (512, 0.34, 0.80),
    (1024, 0.29, 0.75),
    (2048, 0.25, 0.70),
    (4096, 0.21, 0.66),
    (16384, 0.16, 0.60),
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_LENGTH_BINS_PER_DOUBLING = 4
_SMOOTHING_WINDOW_BINS = 5
# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "compression_ratio double, odd_chunk_share double, reject_reason string, kept boolean"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. ``bands`` start at 0 bytes, ascend by length, and are specific to ``level``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3

    def band(self, num_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum compression ratio allowed for a text of ``num_bytes`` bytes."""
        return self.bands[
            bisect_right(self.bands, num_bytes, key=lambda band: band[0]) - 1
        ][1:]

    def compressor(self) -> zstandard.ZstdCompressor:
        """Create the compressor that the bands are calibrated for."""
        return zstandard.ZstdCompressor(level=self.level, write_content_size=False)


def _length_bin_start(length_bin: int) -> int:
    return math.ceil(2 ** (length_bin / _LENGTH_BINS_PER_DOUBLING))


def _ratio_quartiles(docs_df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Compute the distinct text count (``texts``) and ratio ``quartiles`` per ``length_class`` (at most 124 bins)."""

    def compute_ratios(texts: list[bytes]) -> Iterator[tuple]:
        compressor = thresholds.compressor()
        for text in texts:
            ratio, (low, high) = len(compressor.compress(text)) / max(
                len(text), 1
            ), thresholds.band(len(text))
            yield (round(ratio, 3) if low <= ratio <= high else None,)

    length_bin = F.floor(_LENGTH_BINS_PER_DOUBLING * F.log2(F.octet_length("text")))
    ratios_df = docs_df.select(
        length_bin,
        map_texts(compute_ratios, "ratio double")["ratio"],
        F.xxhash64("text"),
    )
    distinct_df = (
        ratios_df.toDF("length_class", "ratio", "text_hash").dropna().distinct()
    )
    histogram_df = distinct_df.groupBy("length_class", "ratio").count()
    quartiles = F.percentile("ratio", [0.25, 0.5, 0.75], F.col("count"))
    return histogram_df.groupBy("length_class").agg(
        F.sum("count").alias("texts"), quartiles.alias("quartiles")
    )


def _rolling_median(values: np.ndarray, pad_mode: str) -> np.ndarray:
    padded = np.pad(values, _SMOOTHING_WINDOW_BINS // 2, pad_mode)
    return np.median(
        np.lib.stride_tricks.sliding_window_view(padded, _SMOOTHING_WINDOW_BINS), axis=1
    )


def fit_quality_thresholds(
    docs_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    num_stddevs: float = 3.5,
    margin: float = 0.05,
    min_texts: int = 30,
) -> QualityThresholds:
    """Raise the lower ratio bounds to fit this corpus, using four bins per doubling of text length.

    A bin's bound is its median ratio minus the larger of ``num_stddevs`` standard deviations (estimated from the IQR)
    and ``margin`` times the median. All texts are measured, and exact duplicates count once. Medians and standard
    deviations are smoothed with a rolling median across bins, so that many near-duplicates cannot dictate a bound.

    Bins with fewer than ``min_texts`` distinct texts keep the given bounds, and empty input returns ``thresholds``
    unchanged. Null and empty texts are ignored, as are texts outside the given bands, however many there are. Writing
    systems differ in bytes per character, so fit and filter each one separately.
    """
    bin_stats = sorted(
        _ratio_quartiles(docs_df, thresholds)
        .filter(F.col("texts") >= min_texts)
        .collect()
    )
    if not bin_stats:
        return thresholds
    q1, medians, q3 = np.array([row["quartiles"] for row in bin_stats]).T
    medians = _rolling_median(medians, "edge")
    stddevs = _rolling_median((q3 - q1) / _STANDARD_NORMAL_IQR, "reflect")
    # Force the medians to be non-increasing, since longer texts compress at least as well as shorter ones.
    lower_bounds = np.minimum.accumulate(medians) - np.maximum(
        num_stddevs * stddevs, margin * medians
    )

    bounds_by_start = {0: 0.0} | {
        _length_bin_start(row["length_class"] + 1): 0.0 for row in bin_stats
    }
    bounds_by_start |= {
        _length_bin_start(row["length_class"]): fitted_low
        for row, fitted_low in zip(bin_stats, lower_bounds.tolist())
    }
    bands, fitted_low = [], 0.0
    for start in sorted({*bounds_by_start, *[band[0] for band in thresholds.bands]}):
        fitted_low, (low, high) = bounds_by_start.get(
            start, fitted_low
        ), thresholds.band(start)
        bands.append((start, max(low, fitted_low), high))
    return replace(thresholds, bands=tuple(bands))


def _check_compression(
    text: bytes, thresholds: QualityThresholds, compressor: zstandard.ZstdCompressor
) -> tuple:
    if not text:
        return None, 0.0, None
    ratio = len(compressor.compress(text)) / len(text)
    chunk_size = thresholds.chunk_bytes
    # Align the last chunk to the end of the text so that chunks have equal length and cover every byte.
    offsets = (
        [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
        if len(text) > chunk_size
        else []
    )
    chunk_ratios = [
        len(compressor.compress(text[offset : offset + chunk_size])) / chunk_size
        for offset in offsets
    ]
    (low, high), (chunk_low, chunk_high) = thresholds.band(len(text)), thresholds.band(
        chunk_size
    )
    n_below = sum(r < chunk_low for r in chunk_ratios)
    n_above = sum(r > chunk_high for r in chunk_ratios)
    outlier_fraction = (n_below + n_above) / max(len(offsets), 1)
    if not low <= ratio <= high:
        return (
            ratio,
            outlier_fraction,
            "repetitive" if ratio < low else "incompressible",
        )
    if outlier_fraction > thresholds.max_odd_chunk_share:
        return (
            ratio,
            outlier_fraction,
            "repetitive_chunks" if n_below >= n_above else "incompressible_chunks",
        )
    return ratio, outlier_fraction, None


def _evaluate_texts(
    texts: list[bytes], thresholds: QualityThresholds
) -> Iterator[tuple]:
    compressor = thresholds.compressor()
    words = WordBatch(texts, lower=False)
    repeat_counts = words.total(words.in_repeated_window(REPEAT_WINDOW)).astype(
        np.int64
    )
    for text, n_words, n_repeat_words in zip(
        texts, words.counts.tolist(), repeat_counts.tolist()
    ):
        word_chars = len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts = (
            n_words,
            word_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
        )

        too_short = n_words < thresholds.min_words
        base_failed = (
            too_short or 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        )
        ratio, outlier_fraction, reason = _check_compression(
            text, thresholds, compressor
        )
        if base_failed:
            reason = "too_short" if too_short else "repeated_words"
        yield *counts, base_failed, ratio, outlier_fraction, reason, reason is None


def apply_compression_bands(
    docs_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add word statistics, compression metrics, a ``kept`` flag and a ``reject_reason``, without a shuffle.

    ``base_failed`` flags texts with too few words or too many words in repeated trigrams. Any other text is kept if
    its ``compression_ratio`` is within the band for its length and the fraction of out-of-band fixed-size chunks
    (``odd_chunk_share``) is within the threshold. The chunk check catches bad sections that the overall ratio hides.

    Thresholds are inclusive. Null or empty text has zero counts and a null ratio, and is rejected as too short. Each
    row is evaluated on its own text, so ids and duplicate rows do not affect the result.
    """
    return with_struct_fields(
        docs_df,
        map_texts(lambda texts: _evaluate_texts(texts, thresholds), _RESULT_SCHEMA),
    )
