"""Tokenize texts with the ``tokenizers`` library, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHED_PIECES = 450_000
_PIECES_PER_STRING = 256
_STRINGS_PER_CALL = 64


def _supports_presplitting(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose split pattern agrees with ``_is_token_boundary``."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            all("!" <= char <= "~" for char in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _is_token_boundary(
    prev_byte: np.ndarray, byte: np.ndarray, next_byte: np.ndarray
) -> np.ndarray:
    """Flag bytes that always start a token: a space before a letter, or a space or newline after visible ASCII."""
    after_visible = prev_byte - np.uint8(0x21) < 94
    before_letter = (next_byte | 0x20) - np.uint8(0x61) < 26
    return ((byte == 0x20) & (after_visible | before_letter)) | (
        (byte == 0x0A) & after_visible
    )


def _concat_with_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and their offsets: the start of each text, then the end of the last."""
    packed = pa.concat_arrays([texts])
    offsets = np.append(0, np.cumsum(pc.binary_length(packed).to_numpy()))
    return np.frombuffer(packed.buffers()[2], np.uint8, offsets[-1]), offsets


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer encodes each word independently, so texts are split into pieces at guaranteed token
    boundaries. Only uncached pieces go to the library, and the rest are resolved by array lookup. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(
        self, definition: str, max_known_pieces: int = MAX_CACHED_PIECES
    ) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._by_pieces = _supports_presplitting(json.loads(definition))
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = pa.array([], pa.string())
        self._max_known = max_known_pieces
        self._ids = np.empty(0, np.uint32)
        self._id_starts = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text's ids."""
        if not self._by_pieces:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.concatenate(
                [np.array(text_ids, np.uint32) for text_ids in ids]
            ), np.cumsum(list(map(len, ids)))
        data, text_offsets = _concat_with_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = _is_token_boundary(data[:-2], data[1:-1], data[2:])
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._look_up(_split_at_offsets(data, piece_offsets))

        cache_starts = self._id_starts[cache_indices]
        token_counts = self._id_starts[cache_indices + 1] - cache_starts
        token_offsets = np.append(0, np.cumsum(token_counts))
        ids = self._ids[
            np.repeat(cache_starts - token_offsets[:-1], token_counts)
            + np.arange(token_offsets[-1])
        ]
        return ids, token_offsets[np.searchsorted(piece_offsets, text_offsets[1:])]

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, adding any new pieces to the cache."""
        if len(self._known) > self._max_known:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            n_retained = self._max_known * 3 // 4
            self._known, self._id_starts = (
                self._known[:n_retained],
                self._id_starts[: n_retained + 1],
            )
            self._ids = self._ids[: self._id_starts[-1]]
        n_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        if len(dict_array.dictionary) > n_cached:
            self._learn(dict_array.dictionary[n_cached:])
        self._known = dict_array.dictionary
        return dict_array.indices.to_numpy()[n_cached:]

    def _learn(self, pieces: pa.Array) -> None:
        """Encode and cache new pieces, concatenating them where safe and splitting the ids by token byte length."""
        data, offsets = _concat_with_offsets(pieces)
        boundaries = offsets[1:-1]
        can_merge = _is_token_boundary(
            data[boundaries - 1],
            data[boundaries],
            data[np.minimum(boundaries + 1, offsets[2:] - 1)],
        )
        can_merge[::_PIECES_PER_STRING] = False
        strings = _split_at_offsets(
            data, np.concatenate([[0], boundaries[~can_merge], offsets[-1:]])
        ).to_pylist()
        batches = (
            strings[start : start + _STRINGS_PER_CALL]
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        encodings = (
            enc
            for batch in batches
            for enc in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        ids = np.concatenate([np.array(enc.ids, np.uint32) for enc in encodings])
        byte_ends = np.cumsum(self._token_bytes[ids])
        if not len(ids) or byte_ends[-1] != len(data):
            raise ValueError("The tokenizer's vocabulary lacks some bytes")
        self._id_starts = np.append(
            self._id_starts,
            len(self._ids) + np.searchsorted(byte_ends, offsets[1:], "right"),
        )
        self._ids = np.append(self._ids, ids)
