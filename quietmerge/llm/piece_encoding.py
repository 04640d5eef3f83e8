"""Encode documents as SentencePiece token ids, and decode token ids back to text.

Each distinct word in the corpus is segmented once by ``lattice``. The most frequent words, up to a
fixed limit, are then broadcast and looked up map-side. The remaining words are joined back to their
documents. That join has no hot keys because the frequent words are excluded from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quietmerge.llm.corpus import ROW_COLUMN, unpack_row, text_or_empty, with_packed_row
from quietmerge.llm.lattice import segment_words
from quietmerge.llm.piece_model import MAX_POSITIONS, PieceModel
from quietmerge.llm.piece_words import WordSplitter, WordBatch
from quietmerge.llm.workers import prepare_workers
from quietmerge.session import default_setting
from quietmerge.sources.files import Folder
from quietmerge.sources.scratch import (
    materialize,
    materialize_in,
    create_scratch_folder,
    scratch_scope,
)

# These two limits cap the broadcast size, which is typically 20 MB uncompressed.
MAX_FREQUENT_WORDS = 500_000
MAX_FREQUENT_BYTES = 32

# Small enough for a task to hash-aggregate its lattice edges, which avoids a sort.
WORDS_PER_TASK = 50_000
HASH_AGG_FALLBACK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"

_END_OF_WORD = -1
_IDS_TYPE = pa.list_(pa.int32())


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    verify: bool = False,
    max_frequent: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Tokenize each row's full ``text``, adding the token ``ids`` and their count, ``n_tokens``.

    The ids match the SentencePiece library's output, without BOS or EOS tokens. Words of 256 or
    more characters are encoded by the library itself, since evaluating their lattice would take
    quadratic time.

    Null or empty text produces no ids. Every row gets its own result, regardless of its ``doc_id``
    or of duplicates, and ties between merges go to the leftmost one. The two columns overwrite
    input columns with the same names, and empty input returns no rows.

    Args:
        docs: The documents to encode.
        model: The SentencePiece model.
        verify: Also decode the ids, and record in ``round_trip`` whether they match the text.
        max_frequent: Maximum number of words to broadcast. Does not affect the result.
    """
    spark = docs.sparkSession
    splitter = WordSplitter(model.pieces)
    prepare_workers(spark)
    packed_df = with_packed_row(docs, key=F.unhex(F.md5(text_or_empty())))
    text = F.coalesce(F.col(ROW_COLUMN)["text"].cast("string"), F.lit("")).alias("text")

    rare_ids_folder = create_scratch_folder(spark, "step")
    with scratch_scope():
        lexicon_df = _build_lexicon(docs, splitter, model)
        frequent_parquet = _serialize_frequent_words(lexicon_df, max_frequent)
        assembler_bc = spark.sparkContext.broadcast(
            _TokenIdAssembler(splitter, frequent_parquet, model)
        )
        rare_ids_df = materialize_in(
            rare_ids_folder,
            _lookup_rare_word_ids(
                packed_df.select("key", text), lexicon_df, assembler_bc
            ),
        )
    decode_table = _build_decode_table(model) if verify else None

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def assemble_ids(texts: pa.Array, rare_ids: pa.Array) -> pa.Array:
        ids = assembler_bc.value.encode(texts, rare_ids)
        round_trip = (
            pc.equal(_decode(decode_table, ids), texts)
            if verify
            else pa.nulls(len(ids), "bool")
        )
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    # Both sides are materialized, so Spark can split partitions skewed by heavily duplicated text.
    encoded_df = packed_df.join(rare_ids_df, "key", "left").withColumn(
        "encoding", assemble_ids(text, "rare_ids")
    )
    ids = F.col("encoding.ids")
    verify_cols = {"round_trip": F.col("encoding.round_trip")}
    n_tokens = F.size(ids).cast("long")
    return unpack_row(
        encoded_df, ids=ids, n_tokens=n_tokens, **(verify_cols if verify else {})
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids. Lossless unless the original text contained ``SPACE_MARK``.

    Null and empty arrays decode to an empty string. Null elements and control ids are skipped.
    Invalid UTF-8 bytes and out-of-vocabulary ids decode to replacement characters.
    """
    prepare_workers(SparkSession.active())
    decode_table = _build_decode_table(model)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(decode_table, id_lists)

    return decode(ids.cast("array<int>"))


def _build_decode_table(model: PieceModel) -> pa.Array:
    """Build the id-to-bytes lookup table, with a final entry for out-of-vocabulary ids."""
    return pa.array(
        [*model.spellings, "\N{REPLACEMENT CHARACTER}".encode()], pa.binary()
    )


def _decode(decode_table: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = pc.min_element_wise(
        id_lists.flatten().view("uint32"), len(decode_table) - 1, skip_nulls=False
    )
    offsets = np.concatenate(
        [[0], id_lists.value_lengths().fill_null(0).to_numpy().cumsum()]
    )
    token_bytes = pa.ListArray.from_arrays(
        offsets, decode_table.take(ids).fill_null(b"")
    )
    texts = (
        raw.removeprefix(b" ") for raw in pc.binary_join(token_bytes, b"").to_pylist()
    )
    return pa.array([raw.decode(errors="replace") for raw in texts], pa.string())


def _build_lexicon(
    docs: DataFrame, splitter: WordSplitter, model: PieceModel
) -> DataFrame:
    """Return each distinct ``word`` that fits the lattice, with its ``count`` and token ``ids``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (splitter.cut(batch[0]) for batch in batches):
            counts = pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )
            yield counts.filter(_fits_lattice(words))

    batch_counts_df = docs.select(text_or_empty()).mapInArrow(
        count_words, "word string, count long"
    )
    word_counts_df = materialize(
        batch_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(word_counts_df.count() // WORDS_PER_TASK, parallelism)
    with default_setting(
        docs.sparkSession, HASH_AGG_FALLBACK_SETTING, str(2 * WORDS_PER_TASK)
    ):
        return materialize(
            segment_words(word_counts_df.repartition(n_partitions, "word"), model)
        )


def _serialize_frequent_words(lexicon_df: DataFrame, max_words: int) -> bytes:
    """Serialize up to ``max_words`` words that occur more than once as Parquet bytes.

    Words are selected in whole frequency buckets, most frequent first.
    """
    frequency_bucket = F.floor(8 * F.log2("count"))
    eligible_df = lexicon_df.where(
        (F.col("count") > 1) & (F.octet_length("word") <= MAX_FREQUENT_BYTES)
    )
    total_words, cutoff_bucket = 0, 0
    for bucket, bucket_size in sorted(
        eligible_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (total_words := total_words + bucket_size) > max_words:
            cutoff_bucket = bucket
            break
    frequent_df = (
        eligible_df.where(frequency_bucket > cutoff_bucket)
        .select("word", "ids")
        .repartition(1)
    )
    folder = Folder(
        lexicon_df.sparkSession,
        f"{create_scratch_folder(lexicon_df.sparkSession, 'model')}/words",
    )
    frequent_df.sortWithinPartitions("word").write.parquet(
        folder.path, compression="zstd"
    )
    return folder.read_bytes(*folder.names())


def _lookup_rare_word_ids(
    texts_df: DataFrame,
    lexicon_df: DataFrame,
    assembler_bc: Broadcast[_TokenIdAssembler],
) -> DataFrame:
    """Return each distinct text's rare-word ids in order, with ``_END_OF_WORD`` after each word."""

    @F.arrow_udf("array<string>")
    def extract_rare_words(batch: pa.Array) -> pa.Array:
        return assembler_bc.value.rare_words(batch)

    ordered_ids = F.sort_array(F.collect_set(F.struct("index", "ids")))["ids"]
    flat_ids = F.flatten(
        F.transform(ordered_ids, lambda ids: F.array_append(ids, _END_OF_WORD))
    )
    return (
        texts_df.select(
            "key", F.posexplode(extract_rare_words("text")).alias("index", "word")
        )
        .join(lexicon_df, "word")
        .groupBy("key")
        .agg(flat_ids.cast(f"array<{assembler_bc.value.id_type}>").alias("rare_ids"))
    )


class _TokenIdAssembler:
    """Assembles each text's token ids from the ids of its words."""

    def __init__(
        self, splitter: WordSplitter, frequent_parquet: bytes, model: PieceModel
    ):
        self.id_type = "smallint" if len(model.spellings) <= 1 << 15 else "int"
        self._cutter = splitter
        self._serialized_model = model.serialized
        self._frequent_file = frequent_parquet

    def rare_words(self, texts: pa.Array) -> pa.Array:
        """Return, in order, the words of each text whose ids must be passed to ``encode``."""
        words = self._cutter.cut(texts)
        rare_positions = self._rare_places(words, self._frequent_rows(words))
        offsets = np.searchsorted(rare_positions, words.offsets)
        return pa.ListArray.from_arrays(
            offsets, words.distinct.take(words.codes[rare_positions])
        )

    def encode(self, texts: pa.Array, rare_ids: pa.Array) -> pa.Array:
        """Return the token ids of each text, given the ids of its ``rare_words``."""
        words = self._cutter.cut(texts)
        row_indices = self._frequent_rows(words)
        rare_positions = self._rare_places(words, row_indices)
        overlong_indices = np.flatnonzero(~_fits_lattice(words))
        # Build one lookup table from the ids of frequent, overlong and rare words, in that order.
        overlong_ids = self._library_ids(words.distinct.take(overlong_indices))
        parts = (
            self._frequent["ids"].combine_chunks(),
            overlong_ids,
            _split_at_word_ends(rare_ids),
        )
        lookup_table = pa.concat_arrays([part.cast(_IDS_TYPE) for part in parts])
        row_indices[overlong_indices] = len(self._frequent) + np.arange(
            len(overlong_indices)
        )
        row_indices = row_indices[words.codes]
        row_indices[rare_positions] = np.arange(
            len(self._frequent) + len(overlong_indices), len(lookup_table)
        )
        ids = lookup_table.take(row_indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    @cached_property
    def _frequent(self) -> pa.Table:
        parquet_file = pq.ParquetFile(pa.py_buffer(self._frequent_file))
        return parquet_file.read(use_threads=False).combine_chunks()

    def _frequent_rows(self, words: WordBatch) -> np.ndarray:
        """Return each distinct word's row index in the frequent-word table, or -1 if absent."""
        return np.array(
            pc.index_in(words.distinct, self._frequent["word"]).fill_null(-1)
        )

    def _rare_places(self, words: WordBatch, frequent_rows: np.ndarray) -> np.ndarray:
        return np.flatnonzero(((frequent_rows < 0) & _fits_lattice(words))[words.codes])

    def _library_ids(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], _IDS_TYPE)
        # An out-of-vocabulary prefix stops the model's leading space from merging with the word.
        processor = SentencePieceProcessor(model_proto=self._serialized_model)
        prefix = "\U0010ffff"
        n_prefix_tokens = len(processor.encode(prefix))
        return pa.array(
            [
                processor.encode(prefix + word.as_py())[n_prefix_tokens:]
                for word in words
            ],
            _IDS_TYPE,
        )


def _split_at_word_ends(delimited_ids: pa.Array) -> pa.Array:
    """Flatten the ids of all texts and split them on ``_END_OF_WORD`` into one list per word."""
    ids = delimited_ids.flatten().to_numpy()
    delimiter_positions = np.flatnonzero(ids == _END_OF_WORD)
    end_offsets = delimiter_positions - np.arange(len(delimiter_positions))
    return pa.ListArray.from_arrays(
        np.concatenate([[0], end_offsets]), np.delete(ids, delimiter_positions)
    )


def _fits_lattice(words: WordBatch) -> np.ndarray:
    return pc.utf8_length(words.distinct).to_numpy() < MAX_POSITIONS
