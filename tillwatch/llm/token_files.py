"""Store token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map for random access.

The IPC file format is Arrow's stream format plus a footer with the offset of each batch. A token folder contains:

* ``<name>.arrow``: batches of ``SEQUENCES_PER_BATCH`` sequences, with three fixed-size-list columns: ``input_ids``,
  ``attention_mask`` (false for padding in a file's last sequence) and ``document_mask`` (true at document starts).
* ``<name>.documents.arrow``: the ``doc_id`` of each document in that file, in order. No document spans two files.
* ``manifest``: a Parquet table with one row per file. It is written last and readers ignore unlisted files, so
  orphaned output from failed or duplicate task attempts is harmless, and committing requires no file renames.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.corpus import doc_key, text_or_empty
from tillwatch.llm.kernels import chunks
from tillwatch.llm.tokenizing import Encoder
from tillwatch.sources import storage

SEQUENCES_PER_BATCH = 256
_TEXT_BYTES_PER_BATCH = 3 * 2**20
_DOCUMENTS_PER_BATCH = 1000
_FILE_STATS_SCHEMA = "name string, n_tokens long, n_sequences long, n_documents long"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _write_arrow(uri: str, table: pa.Table, rows_per_batch: int | None = None) -> None:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table, rows_per_batch)


def _open_arrow(uri: str) -> pa.ipc.RecordBatchFileReader:
    file_system, path = FileSystem.from_uri(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    return pa.ipc.open_file(
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    )


def _write_file(
    uri: str, parts: list[tuple[pa.Array, np.ndarray, np.ndarray]], seq_len: int
) -> dict[str, int]:
    """Write ``(doc_ids, tokens, token_counts)`` chunks to a token file and its document index, and return its stats."""
    doc_ids, tokens, token_counts = zip(*parts)
    token_counts = np.concatenate(token_counts)
    n_tokens = int(token_counts.sum())
    input_ids = np.concatenate(
        [*tokens, np.zeros(-n_tokens % seq_len, tokens[0].dtype)]
    )
    attention_mask, document_mask = np.zeros((2, len(input_ids)), bool)
    attention_mask[:n_tokens] = document_mask[
        np.cumsum(token_counts) - token_counts
    ] = True
    columns = {
        "input_ids": input_ids,
        "attention_mask": attention_mask,
        "document_mask": document_mask,
    }
    table = pa.table(
        {
            name: pa.FixedSizeListArray.from_arrays(pa.array(columns[name]), seq_len)
            for name in columns
        }
    )
    _write_arrow(f"{uri}.arrow", table, SEQUENCES_PER_BATCH)
    _write_arrow(
        f"{uri}.documents.arrow", pa.table({"doc_id": pa.concat_arrays(doc_ids)})
    )
    return {
        "n_tokens": n_tokens,
        "n_sequences": len(table),
        "n_documents": len(token_counts),
    }


def _read_file(uri: str, start: int) -> Iterator[pa.RecordBatch]:
    doc_ids = _open_arrow(f"{uri}.documents.arrow").get_batch(0)["doc_id"]
    input_ids, attention_mask, document_mask = (
        column.combine_chunks().flatten()
        for column in _open_arrow(f"{uri}.arrow").read_all().columns
    )
    doc_offsets = np.append(
        np.flatnonzero(document_mask.to_numpy(zero_copy_only=False)),
        attention_mask.true_count,
    )
    for i in range(0, len(doc_ids), _DOCUMENTS_PER_BATCH):
        offsets = doc_offsets[i : i + _DOCUMENTS_PER_BATCH + 1]
        tokens = np.split(
            input_ids.to_numpy()[offsets[0] : offsets[-1]].astype("<u4"),
            offsets[1:-1] - offsets[0],
        )
        metadata = {
            "doc_id": doc_ids.slice(i, len(tokens)),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch(
            {**metadata, "ids": [doc_tokens.tobytes() for doc_tokens in tokens]}
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    sequence_length: int = 2048,
    tokens_per_file: int = 2**24,
) -> None:
    """Tokenize each text, append ``end_id``, and pack the token ids into a new folder in ascending ``doc_id`` order.

    Executors write the files, so the folder must be accessible to all of them through a URI scheme that Arrow
    supports. Only the driver reads the tokenizer file. Token ids are stored as uint16 if they all fit, otherwise as
    uint32. Texts are shuffled once, range-partitioned by id, and each task buffers about ``tokens_per_file`` tokens.

    A null or empty text produces only ``end_id``. Duplicate rows are kept and written consecutively. Null ids sort
    first, and different texts with the same id are ordered by hash. Empty input produces an empty manifest.
    """
    if end_id < 0 or min(sequence_length, tokens_per_file) < 1:
        raise ValueError(
            "The end id cannot be negative, and sequences and files need at least one token"
        )
    spark = docs.sparkSession
    storage.make_folder(spark, folder)
    uri = storage.qualify_uri(spark, folder)
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        encoder, parts = tokenizer_bc.value["encoder"], []
        id_dtype = np.uint16 if max(encoder.n_ids - 1, end_id) < 2**16 else np.uint32
        for batch in batches:
            for chunk in chunks(
                batch["text"], min(_TEXT_BYTES_PER_BATCH, tokens_per_file)
            ):
                ids, ends = encoder.encode(batch["text"][chunk])
                # Copy the ids: a slice would keep the whole batch, including its texts, in memory.
                doc_ids = pa.concat_arrays([batch["id"][chunk]])
                parts.append(
                    (
                        doc_ids,
                        np.insert(ids.astype(id_dtype), ends, end_id),
                        np.diff(ends, prepend=0) + 1,
                    )
                )
                if sum(len(tokens) for _, tokens, _ in parts) >= tokens_per_file:
                    yield parts
                    parts = []
        if parts:
            yield parts

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, parts in enumerate(encode_batches(batches)):
            name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:06d}-{uuid.uuid4().hex}"
            yield pa.RecordBatch.from_pylist(
                [{"name": name, **_write_file(f"{uri}/{name}", parts, sequence_length)}]
            )

    keyed_df = docs.select(doc_key().alias("doc"), "text").select("doc.*", "text")
    sorted_df = keyed_df.repartitionByRange("id", "text_hash").sortWithinPartitions(
        "id", "text_hash"
    )
    files_df = sorted_df.select(
        "id", F.make_valid_utf8(text_or_empty()).alias("text")
    ).mapInArrow(write_partition, _FILE_STATS_SCHEMA)
    # An unpartitioned window is fine here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("name")) - F.col("n_tokens")
    files_df.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds its tokens, including the
    end id, as little-endian unsigned 32-bit integers.
    """
    uri = storage.qualify_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(f"{uri}/{entry['name']}", entry["start"])

    manifest_df = spark.read.schema(f"{_FILE_STATS_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return files_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenSequences:
    """Random access to the sequences of a token folder, given by URI or absolute path, without Spark.

    ``sequences[i]`` maps each of the three columns to an Arrow array. On a local or mounted disk these are views
    of the memory-mapped file, and ``sequences[i]["input_ids"].to_numpy()`` is also zero-copy.
    """

    def __init__(self, folder: str) -> None:
        file_system, path = FileSystem.from_uri(f"{folder}/manifest")
        manifest = pq.read_table(path, filesystem=file_system).sort_by("name")
        self._files = [
            f"{folder}/{name}.arrow" for name in manifest["name"].to_pylist()
        ]
        self._firsts = np.append(0, np.cumsum(manifest["n_sequences"].to_numpy()))

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        index = range(len(self))[index]
        file_index = np.searchsorted(self._firsts, index, "right") - 1
        batch_index, row_index = divmod(
            index - int(self._firsts[file_index]), SEQUENCES_PER_BATCH
        )
        batch = _open_arrow(self._files[file_index]).get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.schema.names}
