"""Deduplicate passages across a corpus by hashing lines or paragraphs.

Each unit (line or paragraph) is normalised and hashed. Units are grouped by digest across the
corpus, and every occurrence after the first is flagged as a duplicate. Adjacent or overlapping
duplicates are merged into spans and removed.

Crawled text often has one paragraph per line, so a passage pasted mid-paragraph shares no complete
line with its source. To catch these, each text is also split by content-defined chunking: a chunk
starts at the word with the minimum hash in each sliding window of ``wrap_words`` words. A passage
is chunked the same way regardless of its position, and chunks are hashed like any other unit.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)
from xxhash import xxh3_128_digest

from quietmerge.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_documents_with_id,
    unpack_row,
    with_packed_row,
)
from quietmerge.llm.hashing import mix64, sliding_minimum
from quietmerge.llm.workers import prepare_workers
from quietmerge.sources.scratch import materialize, materialize_steps

SEPARATORS = {
    "line": re.compile(r"\n(?:[ \t\r]*\n)*"),
    "paragraph": re.compile(r"\n(?:[ \t\r]*\n)+"),
}

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_UNIT_SCHEMA = StructType(
    [StructField(name, IntegerType()) for name in ("start", "stop")]
    + [StructField(name, LongType()) for name in _DIGEST_COLUMNS]
    + [StructField("is_whole", BooleanType())]
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_SPACE = ord(" ")


def drop_repeated_passages(
    docs: DataFrame,
    *,
    unit: Literal["line", "paragraph"] = "line",
    wrap_words: int | None = 15,
    min_words: int = 20,
    common_count: int = 4,
    rank: Column | None = None,
) -> DataFrame:
    """Remove passages from ``text`` that occur in an earlier document or earlier in the same text.

    Comparison ignores case, punctuation and whitespace. With the defaults, every duplicate of 50 or
    more words is detected regardless of position, and at most 15 words remain at either end.

    ``text`` is replaced with the deduplicated text. ``removed`` lists the removed spans as
    ``start`` and ``stop`` code point offsets into the original, and ``n_removed_chars`` is their
    total length. These overwrite input columns with the same name. Null text stays null, and rows
    without a ``doc_id`` are unchanged. Rows with the same id and text count as one document, and
    there is no limit on text length. Empty input returns no rows.

    Args:
        docs: The input corpus.
        unit: Whether to split on line breaks or on blank lines.
        wrap_words: The maximum chunk length in words. ``None`` hashes whole units only.
        min_words: The minimum span length to remove, since short phrases repeat by chance.
        common_count: Duplicates of a whole unit that occurs at least this often are removed
            regardless of length. Set to 2 to remove every occurrence after the first.
        rank: The document sort key, ascending with nulls first. Ties go to the lower ``doc_id``.
    """
    prepare_workers(docs.sparkSession)
    ranked_df = (
        select_documents_with_id(docs)
        if rank is None
        else select_documents_with_id(docs, rank=rank)
    )
    hash_units = partial(_hash_units, SEPARATORS[unit], wrap_words)
    duplicates_df = materialize_steps(
        docs.sparkSession,
        lambda: _find_duplicate_units(ranked_df, hash_units, common_count),
    )

    @F.arrow_udf("struct<text: string, removed: array<struct<start: int, stop: int>>>")
    def remove_spans_udf(texts: pa.Array, duplicate_units: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), duplicate_units.to_pylist(), strict=True)
        results = [_remove_spans(text, units or [], min_words) for text, units in pairs]
        return pa.array(
            results, pa.struct([("text", pa.string()), ("removed", _SPANS_TYPE)])
        )

    df = with_packed_row(docs, **document_key(), text=F.col("text").cast("string"))
    df = df.join(duplicates_df, DOCUMENT_KEY_COLUMNS, "left").withColumn(
        "cut", remove_spans_udf("text", "units")
    )
    removed_spans = F.col("cut.removed")
    n_removed = F.aggregate(
        removed_spans, F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return unpack_row(
        df,
        text=F.col("cut.text"),
        removed=removed_spans,
        n_removed_chars=n_removed.cast("long"),
    )


def _find_duplicate_units(
    ranked_df: DataFrame, hash_units: Callable, common_count: int
) -> DataFrame:
    """Return each document's ``units`` whose digest has an earlier occurrence, sorted by offset.

    Each is ``[start, stop, is_common]``, where ``is_common`` is 1 for a whole unit that occurs at
    least ``common_count`` times and 0 otherwise.
    """
    schema = StructType([*ranked_df.drop("text").schema, *_UNIT_SCHEMA])
    units_df = materialize(ranked_df.mapInArrow(hash_units, schema))
    sort_key = F.struct(
        *({"rank"} & set(ranked_df.columns)), *DOCUMENT_KEY_COLUMNS, "start"
    )
    first_seen_df = units_df.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(sort_key).alias("first"), F.count("*").alias("count")
    )
    # Materialize both join sides so Spark can split partitions skewed by a very frequent unit.
    duplicates_df = materialize(
        units_df.join(materialize(first_seen_df.where("count > 1")), _DIGEST_COLUMNS)
        .where(sort_key > F.col("first"))
        .select(*DOCUMENT_KEY_COLUMNS, *_UNIT_SCHEMA.names)
    )
    counts_df = (
        duplicates_df.where("is_whole").distinct().groupBy(*_DIGEST_COLUMNS).count()
    )
    common_units_df = materialize(counts_df.where(F.col("count") + 1 >= common_count))
    flagged_span = F.array("start", "stop", F.col("count").isNotNull().cast("int"))
    return (
        duplicates_df.join(common_units_df, _DIGEST_COLUMNS, "left")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(flagged_span)).alias("units"))
    )


def _hash_units(
    separator: re.Pattern, wrap_words: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        digests = []
        is_whole = []
        unit_counts = []
        for text in map(_NormalizedText, batch["text"].to_pylist()):
            segmentations = [
                text.units(separator),
                *([text.wrapped(wrap_words)] if wrap_words else []),
            ]
            # Use separate seeds so that a line is not flagged as a duplicate of its own chunk.
            for seed, units in enumerate(segmentations):
                spans.append(units)
                digests.append(text.digests(units, seed))
                is_whole.append(np.full(len(units), seed == 0))
            unit_counts.append(sum(map(len, segmentations)))
        doc_keys = batch.drop_columns("text").take(
            np.repeat(np.arange(len(batch)), unit_counts)
        )
        unit_columns = [
            *np.concatenate(spans).astype(np.int32).T,
            *np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T,
            np.concatenate(is_whole),
        ]
        yield pa.record_batch(
            [*doc_keys.columns, *unit_columns],
            [*doc_keys.column_names, *_UNIT_SCHEMA.names],
        )


class _NormalizedText:
    """Text reduced to lowercase letters and digits, with a mapping from the original offsets."""

    def __init__(self, text: str):
        self._text = text
        self._folded = _build_case_folding_table()[
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        ]
        is_letter = self._folded > _SPACE
        self._letters = self._folded[is_letter]
        self._letters_before = np.concatenate([[0], is_letter.cumsum()])

    def units(self, separator: re.Pattern) -> np.ndarray:
        """Return the span of each line or paragraph, including its trailing separator."""
        return self._spans([match.end() for match in separator.finditer(self._text)])

    def wrapped(self, width: int) -> np.ndarray:
        """Return the spans of content-defined chunks of at most ``width`` words."""
        is_space = self._folded == _SPACE
        word_starts = self._spans(np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1)[
            :, 0
        ]
        if len(word_starts) < width:
            return self._spans([])
        hashes = mix64(
            np.add.reduceat(mix64(self._letters), self._letters_before[word_starts])
        )
        minimizers = sliding_minimum(
            hashes << 32 | np.arange(len(word_starts), dtype=np.uint64), width
        )
        return self._spans(word_starts[minimizers.astype(np.uint32)])

    def digests(self, spans: np.ndarray, seed: int) -> bytes:
        """Return the concatenated 16-byte digests of each span's normalised text."""
        text_bytes = self._letters.tobytes()
        byte_ranges = (self._letters_before[spans] * self._letters.itemsize).tolist()
        return b"".join(
            [
                xxh3_128_digest(text_bytes[start:stop], seed)
                for start, stop in byte_ranges
            ]
        )

    def _spans(self, split_offsets: Iterable[int]) -> np.ndarray:
        """Split at ascending offsets and return the spans that are non-empty once normalised."""
        boundaries = np.concatenate([[0], split_offsets, [len(self._text)]]).astype(
            np.int64
        )
        letter_counts = self._letters_before[boundaries]
        return np.array([boundaries[:-1], boundaries[1:]]).T[
            letter_counts[1:] > letter_counts[:-1]
        ]


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a lookup that maps word characters to lowercase, whitespace to a space, others to 0."""

    def fold_case(character: str) -> int:
        if unicodedata.category(character)[0] in "LMN":
            return ord(character.lower()[0])
        return _SPACE if character.isspace() else 0

    return np.array(
        [fold_case(chr(code_point)) for code_point in range(sys.maxunicode + 1)], "<u4"
    )


def _merge_spans(sorted_spans: Iterable[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _remove_spans(
    text: str | None, duplicate_units: list[list[int]], min_words: int
) -> dict:
    spans = [
        [start, stop]
        for start, stop in _merge_spans(unit[:2] for unit in duplicate_units)
        if len(text[start:stop].split(maxsplit=min_words)) >= min_words
    ]
    spans += [[start, stop] for start, stop, is_common in duplicate_units if is_common]

    retained_parts = []
    removed_spans = []
    position = 0
    for start, stop in _merge_spans(sorted(spans)):
        # Preserve the trailing line break when the span starts mid-line.
        last_word_end = start + len(text[start:stop].rstrip())
        if start and text[start - 1] != "\n" and "\n" in text[last_word_end:stop]:
            stop = last_word_end
        retained_parts.append(text[position:start])
        removed_spans.append((start, stop))
        position = stop
    return {
        "text": text and "".join([*retained_parts, text[position:]]),
        "removed": removed_spans,
    }
