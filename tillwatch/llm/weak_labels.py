"""Heuristic text quality labellers, and a label model that estimates their accuracy without ground truth."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.kernels import WordBatch

BAD, GOOD, ABSTAIN = 0, 1, 2

# Each labeller measures a ratio that is low in normal prose. It votes GOOD at or below the first threshold,
# BAD at or above the second, and abstains in between. Most low-quality text triggers several labellers.
LABELLER_THRESHOLDS = {
    "symbols": (0.01, 0.05),
    "characters_foreign_to_prose": (0.04, 0.10),
    "capitals": (0.12, 0.40),
    "odd_words": (0.10, 0.35),
    "doubled_words": (0.05, 0.25),
    "recently_used_words": (0.15, 0.30),
    "words_in_repeated_phrases": (0.15, 0.50),
    "unfinished_lines": (0.20, 0.80),
}
REPEAT_LOOKBACK_WORDS = 4

# Character classes. Non-ASCII bytes are treated as lowercase letters.
SMALL, CAPITAL, DIGIT, STOP, SHOUT, SYMBOL, SPACE = range(7)
_CHARS_BY_CLASS = {
    SMALL: string.ascii_lowercase + "".join(map(chr, range(0x80, 0x100))),
    CAPITAL: string.ascii_uppercase,
    DIGIT: string.digits,
    STOP: ".,;:?'\"()-",
    SHOUT: "!",
    SPACE: string.whitespace,
}
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (
            char_class
            for char_class in _CHARS_BY_CLASS
            if chr(byte) in _CHARS_BY_CLASS[char_class]
        ),
        SYMBOL,
    )
    for byte in range(256)
)


class WordFeatures(WordBatch):
    """Per-word features for the labellers and scorer: leading and trailing character classes, and repetition."""

    def __init__(self, texts: list[bytes]) -> None:
        super().__init__(texts, lower=True)
        self.kinds = np.frombuffer(
            self.data.tobytes().translate(_CHAR_CLASS_BY_BYTE), np.uint8
        )
        self.first, self.last = self.kinds[self.starts], self.kinds[self.ends - 1]
        self.second, self.last_but_one = (
            self.kinds[self.starts + 1],
            self.kinds[self.ends - 2],
        )
        self.in_repeated_phrase = self.in_repeated_window(3)
        self.words_since_use = np.zeros(len(self.starts), np.uint8)
        for lag in range(REPEAT_LOOKBACK_WORDS, 0, -1):
            is_repeat = (self.hashes[lag:] == self.hashes[:-lag]) & (
                self.owners[lag:] == self.owners[:-lag]
            )
            self.words_since_use[lag:][is_repeat] = lag

    def bytes_of(self, char_class: int) -> np.ndarray:
        """Count the bytes of the given character class in each text."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.kinds == char_class), self.text_starts)
        )


def apply_labellers(words: WordFeatures) -> np.ndarray:
    """Return one row of votes per text, in ``LABELLER_THRESHOLDS`` order. All abstain on a text with no words."""
    n_word_bytes = np.maximum(words.total(words.ends - words.starts), 1)
    n_words = np.maximum(words.counts, 1)
    has_normal_ending = (words.last <= CAPITAL) | (
        np.isin(words.last, (STOP, SHOUT)) & (words.last_but_one <= CAPITAL)
    )
    ends_line = np.zeros(len(words.starts), bool)
    ends_line[words.line_edges()[1:] - 1] = True
    ratios = {
        "symbols": words.bytes_of(SYMBOL) / n_word_bytes,
        "characters_foreign_to_prose": sum(map(words.bytes_of, (DIGIT, SHOUT, SYMBOL)))
        / n_word_bytes,
        "capitals": words.bytes_of(CAPITAL) / n_word_bytes,
        "odd_words": words.total(
            (words.first > CAPITAL) | (words.second == CAPITAL) | ~has_normal_ending
        )
        / n_words,
        "doubled_words": words.total(words.words_since_use == 1) / n_words,
        "recently_used_words": words.total(words.words_since_use > 0) / n_words,
        "words_in_repeated_phrases": words.total(words.in_repeated_phrase) / n_words,
        "unfinished_lines": words.total(ends_line & (words.last != STOP))
        / np.maximum(words.total(ends_line), 1),
    }
    votes = [
        np.select(
            [words.counts == 0, ratios[name] <= good_max, ratios[name] >= bad_min],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )
        for name, (good_max, bad_min) in LABELLER_THRESHOLDS.items()
    ]
    return np.column_stack(votes).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: ``prior[c]`` is P(class c) and ``confusion[c, j, v]`` is P(labeller j votes v | class c)."""

    prior: np.ndarray
    confusion: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of ``GOOD`` for each row of votes."""
        joint = self.prior[:, None] * self.confusion[
            :, np.arange(votes.shape[1]), votes
        ].prod(axis=2)
        return joint[GOOD] / joint.sum(axis=0)

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.prior[:, None, None] * self.confusion
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint[:, :, :ABSTAIN].sum(
            axis=(0, 2)
        )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Fit by expectation-maximisation (Dawid and Skene, 1979) on distinct vote patterns and their counts.

    Initialisation assumes that a text with two or more bad votes is bad. A weak prior that labellers are more often
    right than wrong prevents label switching, and keeps the model defined when a class has no texts.
    """
    one_hot_votes = np.eye(3)[patterns]
    pseudo_counts = np.array([[1.0, 0.5, 0.5], [0.05, 1.0, 0.5]])[:, None, :]
    p_good = np.array([1.0, 0.7, 0.05])[np.minimum((patterns == BAD).sum(axis=1), 2)]
    for _ in range(max_iter):
        weights = counts * np.stack([1 - p_good, p_good])
        vote_counts = np.einsum("cp,pjv->cjv", weights, one_hot_votes) + pseudo_counts
        model = LabelModel(
            (weights.sum(axis=1) + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-6):
            break
    return model
