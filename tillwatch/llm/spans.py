"""Utilities for removing byte ranges from documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import join_annotations
from tillwatch.llm.kernels import map_texts

_RESULT_SCHEMA = (
    "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
)


def _remove_spans(
    texts: list[bytes], all_starts: list[list | None], all_ends: list[list | None]
) -> Iterator[tuple]:
    for text, starts, ends in zip(texts, all_starts, all_ends):
        if not starts:
            yield [], text
            continue
        # Merge intervals: with starts and ends sorted independently, a gap occurs exactly where ends[i] < starts[i + 1].
        starts, ends = np.sort(starts), np.sort(ends)
        gaps = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, gaps)].tolist(),
            ends[np.append(gaps, True)].tolist(),
        )
        yield list(zip(starts, ends)), b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
        )


def remove_byte_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, given byte ranges as ``doc``, ``start`` and exclusive ``end``.

    Overlapping, adjacent and duplicate ranges are merged, and the resulting spans are sorted by offset.
    """
    ranges_by_doc = ranges.groupBy("doc").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    return join_annotations(
        docs,
        ranges_by_doc,
        lambda spans: map_texts(
            _remove_spans, _RESULT_SCHEMA, spans["starts"], spans["ends"]
        ),
    )
