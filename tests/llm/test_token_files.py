"""Tests for tokenizing text and round-tripping tokens through Arrow files."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import id_order
from tests.llm.corpora import read_documents, create_documents_df
from tests.support import collect_sorted_rows
from tillwatch.llm import queries
from tillwatch.llm.token_files import (
    TokenSequences,
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from tillwatch.llm.tokenizing import Encoder

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\x85 \x1c\x00aZ9.'é日🙂",
    "  ",
    " a",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_regardless_of_cache_state(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, max_known_pieces=200)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def assert_ids_match(texts):
        ids, end_offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected

    assert_ids_match()


def test_documents_round_trip_in_id_order(spark, corpus, encode):
    rows = collect_sorted_rows(
        queries.token_files(spark, corpus), "start", "doc_id", "n_tokens", "ids_crc32"
    )
    encoded_docs = [
        (doc.doc_id, np.array([*encode(doc.text), 0], "<u4"))
        for doc in read_documents(corpus)
    ]
    assert Counter(row[1:] for row in rows) == Counter(
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in encoded_docs
    )
    assert [row[1] for row in rows] == sorted(
        (doc_id for doc_id, _ in encoded_docs), key=id_order
    )
    assert [row[0] for row in rows] == list(
        accumulate((row[2] for row in rows), initial=0)
    )[:-1]


def test_sequences_have_fixed_length_and_masks_and_are_read_zero_copy(
    spark, tmp_path, encode
):
    texts = [f"Text! number {number} " * number for number in range(60)]
    output_dir = str(tmp_path / "token files")
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    write_token_files(
        create_documents_df(spark, texts),
        output_dir,
        tokenizer_path,
        sequence_length=7,
        tokens_per_file=2500,
    )
    (Path(output_dir) / "tokens-of-a-lost-task.arrow").write_bytes(
        b"made up, and never listed"
    )
    assert len(list(Path(output_dir).glob("*.documents.arrow"))) > 1
    assert read_token_files(spark, output_dir).count() == len(texts)

    sequences = TokenSequences(output_dir)
    baseline_bytes = pa.total_allocated_bytes()
    rows = [sequences[index] for index in range(len(sequences))]
    ids = np.array([row["input_ids"].to_numpy(zero_copy_only=True) for row in rows])
    assert pa.total_allocated_bytes() <= baseline_bytes
    assert ids.shape == (len(sequences), 7) and ids.dtype == np.uint16
    attention_mask, document_mask = (
        np.array([row[mask].to_pylist() for row in rows])
        for mask in ("attention_mask", "document_mask")
    )
    documents = np.split(
        ids[attention_mask], np.flatnonzero(document_mask[attention_mask])[1:]
    )
    assert [doc.tolist() for doc in documents] == [[*encode(text), 0] for text in texts]
    assert sequences[-1] == rows[-1]


def test_end_id_above_uint16_range_widens_token_dtype(spark, tmp_path, encode):
    write_token_files(
        create_documents_df(spark, ["wide"]),
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER),
        end_id=70_000,
    )
    expected = np.array([*encode("wide"), 70_000], "<u4").tobytes()
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path)), "ids") == [
        (expected,)
    ]
