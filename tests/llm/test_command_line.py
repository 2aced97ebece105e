"""Tests for the corpus report CLI."""

from __future__ import annotations

import pandas as pd

from tillwatch.llm.__main__ import main
from tillwatch.llm.token_files import TokenSequences


def test_writes_report_and_token_files_to_given_paths(spark, tiny_dir, tmp_path):
    main(
        [
            "token_files",
            tiny_dir,
            str(tmp_path / "report"),
            "--output-dir",
            str(tmp_path / "tokens"),
        ]
    )
    n_tokens = sum(
        sequence["attention_mask"].true_count
        for sequence in TokenSequences(str(tmp_path / "tokens"))
    )
    assert n_tokens == pd.read_parquet(tmp_path / "report")["n_tokens"].sum() > 0
