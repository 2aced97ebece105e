"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one codeword. The index of
that codeword is therefore a 12-bit locality-sensitive hash: a word and all its single-bit flips decode to
at most six indices.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
MAX_DISTANCE = 4


def bit_flip_masks(bits: Iterable[int], max_flips: int) -> np.ndarray:
    """Return every mask that sets at most ``max_flips`` of the given bit positions."""
    bit_values = [1 << bit for bit in bits]
    masks = [
        sum(subset)
        for n_flips in range(max_flips + 1)
        for subset in combinations(bit_values, n_flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


_CHECK_BITS_BY_INDEX = _compute_syndromes(np.arange(2**INDEX_BITS) << CHECK_BITS)
_ERROR_PATTERNS = bit_flip_masks(range(WORD_BITS), 3)
_ERROR_BY_SYNDROME = _ERROR_PATTERNS[np.argsort(_compute_syndromes(_ERROR_PATTERNS))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    syndromes = _CHECK_BITS_BY_INDEX[words >> CHECK_BITS] ^ (
        words & (2**CHECK_BITS - 1)
    )
    return (words ^ _ERROR_BY_SYNDROME[syndromes]) >> CHECK_BITS


def probe_radius(max_distance: int) -> int:
    """Return the bit flips needed on each side for two fingerprints within ``max_distance`` to share a probe."""
    return math.ceil(max_distance / 2)


def _extract_bits(values: np.ndarray, segment: range) -> np.ndarray:
    return (values >> segment.start) & (2 ** len(segment) - 1)


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel key and fingerprint arrays in which fingerprints within ``max_distance`` bits share a key.

    There are more segments than differing bits, so by the pigeonhole principle one segment matches exactly. A key
    combines that segment's bits with the codeword indices of the others, after flipping up to ``probe_radius`` of
    their bits. Two matching fingerprints both probe the word halfway between them, so both emit its key. At
    distance 2, a fingerprint has at most 33 keys of about 45 bits.
    """
    n_segments = max(3, max_distance + 1)
    segments = [
        range(low, high)
        for low, high in pairwise(
            64 * index // n_segments for index in range(n_segments + 1)
        )
    ]
    all_keys, key_fingerprints = [], []
    for index, exact_segment in enumerate(segments):
        flip_masks = bit_flip_masks(
            (bit for bit in range(64) if bit not in exact_segment),
            probe_radius(max_distance),
        )
        probes = fingerprints[:, None] ^ flip_masks
        keys = _extract_bits(probes, exact_segment) * n_segments + index
        for segment in segments:
            if segment is not exact_segment:
                keys = (keys << INDEX_BITS) | decode(_extract_bits(probes, segment))
        keys.sort(axis=1)
        distinct_mask = np.ones(keys.shape, bool)
        distinct_mask[:, 1:] = keys[:, 1:] != keys[:, :-1]
        all_keys.append(keys[distinct_mask])
        key_fingerprints.append(np.repeat(fingerprints, distinct_mask.sum(axis=1)))
    return np.concatenate(all_keys), np.concatenate(key_fingerprints)
