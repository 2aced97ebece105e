"""Helpers for running vectorised kernels over a task's texts in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwatch.llm.corpus import DOC_KEY_TYPE, text_or_empty

CHUNK_BYTES = 2**19
# 2^64 divided by the golden ratio: an odd multiplier that mixes the low bits into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that divide an array into chunks of about ``chunk_bytes`` bytes. A text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    boundaries = [
        *run_starts((np.cumsum(sizes) - sizes) // chunk_bytes).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_texts(
    kernel: Callable[..., Iterable[tuple]], schema_ddl: str, *extra_cols: Column
) -> Column:
    """Apply ``kernel`` to each row's text and return a struct column with the schema ``schema_ddl``.

    ``kernel`` takes a list of UTF-8 texts, plus one list per column in ``extra_cols``, and returns a tuple per text.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*[column[chunk].to_pylist() for column in columns])
            for chunk in chunks(columns[0])
        )
        return pa.concat_arrays([pa.array(list(rows), arrow_type) for rows in results])

    # Marked nondeterministic so the optimizer does not evaluate the UDF once for a filter and again for the output.
    return F.arrow_udf(apply_kernel, schema).asNondeterministic()(
        text_or_empty().cast("binary"), *extra_cols
    )


def flat_map_texts(
    df: DataFrame,
    kernel: Callable[..., Iterable[Sequence]],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map rows of ``doc``, ``text`` and any extra columns to rows of ``doc`` and the ``schema_ddl`` columns.

    ``kernel`` takes one list per column except ``doc``. It yields batches of columns, where the first column
    holds the index of the input text for each output row.
    """
    arrow_fields = list(to_arrow_type(StructType.fromDDL(schema_ddl)))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_keys, *inputs = batch.columns
            for chunk in chunks(inputs[0], chunk_bytes):
                for text_indices, *columns in kernel(
                    *[column[chunk].to_pylist() for column in inputs]
                ):
                    outputs = {
                        field.name: pa.array(values, field.type)
                        for field, values in zip(arrow_fields, columns)
                    }
                    yield pa.record_batch(
                        {
                            "doc": doc_keys[chunk].take(
                                pa.array(text_indices, pa.int64())
                            ),
                            **outputs,
                        }
                    )

    return df.mapInArrow(apply_kernel, f"doc {DOC_KEY_TYPE}, {schema_ddl}")


class WordBatch:
    """A batch of texts tokenised into words on ASCII whitespace."""

    def __init__(self, texts: Sequence[bytes], lower: bool) -> None:
        joined = b"\n".join([*texts, b""])
        self.data = np.frombuffer(joined, np.uint8)
        self.starts, self.ends = true_runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )
        self.text_starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        words = (joined.lower() if lower else joined).split()
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def line_edges(self) -> np.ndarray:
        """Return the index of the first word of each non-blank line, followed by the total word count."""
        return np.unique(
            np.append(
                0, np.searchsorted(self.starts, np.flatnonzero(self.data == 0x0A))
            )
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.hashes)) + width <= np.cumsum(self.counts)[self.owners]
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word. Only the hashes at ``window_starts`` are valid."""
        n_words = len(self.hashes)
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        hashes = np.zeros(n_words, np.uint64)
        for offset in range(width):
            hashes = hashes * HASH_MULTIPLIER + padded[offset : offset + n_words]
        return hashes

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a window of ``width`` words that occurs more than once in its text."""
        starts = self.window_starts(width)
        per_text_hashes = self.window_hashes(width) + self.owners.astype(np.uint64)
        codes = pa.array(per_text_hashes[starts]).dictionary_encode().indices.to_numpy()
        repeated_starts = starts[np.bincount(codes)[codes] > 1]
        covered = np.zeros(len(per_text_hashes), bool)
        for offset in range(width):
            covered[repeated_starts + offset] = True
        return covered


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start.nonzero()[0]


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes.

    The choice depends only on the window's contents, so identical windows select the same minimizer wherever they
    occur, and adjacent windows usually select the same position (Schleimer, Wilkerson and Aiken, SIGMOD 2003).
    """
    packed = hashes & np.uint64(2**64 - 2**32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width += step
    return (packed & np.uint64(2**32 - 1)).view(np.int64)
