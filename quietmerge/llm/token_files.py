"""Tokenize a corpus into flat binary files that a trainer can memory-map, and read them back.

A folder holds shards in ascending ``doc_id`` order. Each shard consists of three files:

- ``NAME.bin``: the token ids of all its documents, as little-endian uint16, or uint32 if the
  vocabulary requires it.
- ``NAME.idx``: the start offset of each document and the end offset of the last one, as
  little-endian uint64.
- ``NAME.docs``: the document ids, as Parquet.

The Parquet table ``shards`` is the manifest. It lists each shard with its ``base``, the number of
tokens in all preceding shards. The manifest is written last and every task attempt uses unique file
names, so a failed or retried task leaves at most orphan files.

Tasks open the folder with PyArrow, so it must be on storage accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quietmerge.llm.corpus import text_or_empty
from quietmerge.llm.text_encoder import text_encoder
from quietmerge.llm.workers import prepare_workers

SHARD_LIST = "shards"

# Approximate number of tokens per record batch when reading.
TOKENS_PER_BATCH = 1 << 22

_SHARD_SCHEMA = "shard int, name string, dtype string, n_docs long, n_tokens long"


class Shard:
    """A shard reader that uses memory mapping on local file systems and range reads elsewhere."""

    def __init__(self, folder: str, name: str, dtype: str):
        filesystem, path = _resolve_path(folder, name)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        open_file = pa.memory_map if is_local else filesystem.open_input_file
        self.doc_ids = (
            pq.ParquetFile(open_file(f"{path}.docs")).read()["doc_id"].combine_chunks()
        )
        self.offsets = np.frombuffer(
            open_file(f"{path}.idx").read_buffer(), "<u8"
        ).astype(np.int64)
        self._ids = open_file(f"{path}.bin")
        self._dtype = np.dtype(dtype)

    def ids(self, first: int, stop: int) -> np.ndarray:
        """Return the token ids of the documents in the index range ``[first, stop)``."""
        start_byte, end_byte = (
            self.offsets[[first, stop]] * self._dtype.itemsize
        ).tolist()
        self._ids.seek(start_byte)
        return np.frombuffer(self._ids.read_buffer(end_byte - start_byte), self._dtype)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | Path, end_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write one shard per shuffle partition.

    A null or empty text produces only ``end_id``. Duplicate rows are kept, rows with the same
    ``doc_id`` are written consecutively in a deterministic order, and null ids sort first. Other
    columns are ignored, and an empty table produces no shards. Fails if the folder already has a
    shard manifest.

    Args:
        docs: The corpus.
        folder: The output folder.
        tokenizer: The path to a ``tokenizers`` JSON file. No special tokens are added.
        end_id: The end-of-document token id.
    """
    prepare_workers(docs.sparkSession)
    definition = Path(tokenizer).read_text(encoding="utf-8")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_write_shard, folder, definition, end_id), _SHARD_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per task.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offset = F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
    shards.withColumn("base", base_offset).write.parquet(f"{folder}/{SHARD_LIST}")


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's shard manifest, including each shard's size and base offset."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{folder}/{SHARD_LIST}"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per written document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens in all preceding documents. ``ids`` is a binary column of
    little-endian uint32 token ids, regardless of their width on disk.
    """
    prepare_workers(spark)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = list_shards(spark, folder).repartition(shuffle_partitions)
    return shards.mapInArrow(
        partial(_read_shards, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    return filesystem, f"{path}/{name}"


def _write_shard(
    folder: str, definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = text_encoder(definition, end_id)
    partition_id = TaskContext.get().partitionId()
    name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_path(folder, name)
    filesystem.create_dir(path.rpartition("/")[0])

    doc_ids, lengths = [], [0]
    with filesystem.open_output_stream(f"{path}.bin", buffer_size=1 << 20) as output:
        for batch in chain([first_batch], batches):
            doc_ids += batch["doc_id"].to_pylist()
            for text in batch["text"]:
                lengths.append(
                    output.write(encoder.encode(text.as_py())) // encoder.dtype.itemsize
                )
    with filesystem.open_output_stream(f"{path}.idx") as output:
        output.write(np.cumsum(lengths, dtype="<u8").tobytes())
    with filesystem.open_output_stream(f"{path}.docs") as output:
        pq.write_table(pa.table({"doc_id": pa.array(doc_ids, pa.int64())}), output)

    yield pa.record_batch(
        {
            "shard": pa.array([partition_id], pa.int32()),
            "name": [name],
            "dtype": [encoder.dtype.str],
            "n_docs": [len(doc_ids)],
            "n_tokens": [sum(lengths)],
        }
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = Shard(folder, entry["name"], entry["dtype"])
        _, batch_starts = np.unique(
            shard.offsets[:-1] // TOKENS_PER_BATCH, return_index=True
        )
        for first, stop in pairwise([*batch_starts.tolist(), entry["n_docs"]]):
            offsets = shard.offsets[first : stop + 1]
            doc_tokens = np.split(
                shard.ids(first, stop).astype("<u4"), offsets[1:-1] - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[first:stop],
                    "start": entry["base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.array([ids.tobytes() for ids in doc_tokens], pa.binary()),
                }
            )
