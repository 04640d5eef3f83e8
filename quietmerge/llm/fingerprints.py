"""Similarity digests built from a text's statistically improbable byte sequences.

Follows Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each sliding window of bytes
is ranked by how rare its entropy is in the corpus. Windows that outrank their neighbours often
enough are selected as features. Selection depends only on nearby bytes, so an edit does not affect
features elsewhere. Features are hashed into a sequence of small Bloom filters, and the similarity
of two texts is the overlap of their filters beyond what is expected by chance.

Only the fixed-size entropy histogram is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietmerge.llm.corpus import unpack_row, text_or_empty, with_packed_row
from quietmerge.llm.hashing import mix64, sliding_minimum
from quietmerge.llm.workers import prepare_workers

# Half the usual window size for files, since many documents are only a few hundred bytes long.
WINDOW_SIZE = 32
MIN_VOTES = WINDOW_SIZE // 4

# Entropy is quantized to levels 0 to ``ENTROPY_LEVELS - 1``. Windows below ``MIN_ENTROPY_LEVEL``,
# such as runs of dashes, may be rare but are uninformative.
ENTROPY_LEVELS = 1001
MIN_ENTROPY_LEVEL = 200

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Noise cutoff, as a fraction of the range from expected random overlap to maximum overlap.
NOISE_MARGIN = 0.2

# Number of windows processed per segment, regardless of text length.
SEGMENT_BYTES = 1 << 16

_FILTER_BYTES = FILTER_BITS // 8
_SCALE_BITS = 16
_POSITION_BITS = 20

# ``_ENTROPY_DELTAS[n]`` is the increase in scaled n log n when a byte's count goes from n to n + 1.
_COUNTS = np.arange(WINDOW_SIZE + 1)
_ENTROPY_TERMS = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_ENTROPY_DELTAS = np.diff(
    np.round(
        _ENTROPY_TERMS / _ENTROPY_TERMS[-1] * ((ENTROPY_LEVELS - 1) << _SCALE_BITS)
    )
).astype(np.int32)


@dataclass(frozen=True)
class EntropyRanking:
    """The rank of each entropy level, rarest first. Digests must share a ranking to be compared."""

    ranks: tuple[int, ...]

    def fingerprint(self, text: Column) -> Column:
        """Compute the Base64-encoded digest of the full text.

        Identical texts produce identical digests. Null or empty text produces an empty digest, and
        text shorter than one window is treated as a single feature.
        """
        prepare_workers(SparkSession.active())
        ranks = np.array(self.ranks, np.int32)

        @F.arrow_udf("string")
        def digest_udf(texts: pa.Array) -> pa.Array:
            return pa.array(_compute_digests(texts, ranks), pa.string())

        return digest_udf(F.coalesce(text, F.lit("")))


def fit_entropy_ranking(docs_df: DataFrame) -> EntropyRanking:
    """Rank the entropy levels by their frequency across all windows in the ``text`` column.

    Ties go to the higher level, which also defines the ranking for empty input.
    """
    prepare_workers(docs_df.sparkSession)
    partial_counts_df = docs_df.select(text_or_empty()).mapInArrow(
        _count_entropy_levels, "level long, windows long"
    )
    counts = dict(partial_counts_df.groupBy("level").sum("windows").collect())
    sorted_levels = sorted(
        range(ENTROPY_LEVELS),
        key=lambda x: (x < MIN_ENTROPY_LEVEL, counts.get(x, 0), -x),
    )
    return EntropyRanking(tuple(np.argsort(sorted_levels).tolist()))


def fingerprint_documents(
    docs_df: DataFrame, ranking: EntropyRanking | None = None
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's ``text``.

    Rows are processed independently regardless of ID, and empty input produces no rows. If
    ``ranking`` is omitted, it is fitted on ``docs_df``.
    """
    fingerprint = (ranking or fit_entropy_ranking(docs_df)).fingerprint(text_or_empty())
    return unpack_row(
        with_packed_row(docs_df, fingerprint=fingerprint),
        fingerprint=F.col("fingerprint"),
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Compute a symmetric similarity score from 0 to 1 for two fingerprints.

    Identical fingerprints score 1, even if empty. Null is treated as empty, which scores 0 against
    any non-empty fingerprint.
    """
    prepare_workers(SparkSession.active())

    @F.arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_compare_digests, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return similarity_udf(F.coalesce(first, F.lit("")), F.coalesce(second, F.lit("")))


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Compute the entropy level of each sliding window over ``data``.

    The entropy delta for a byte entering or leaving a window depends only on that byte's count in
    the window. Deltas are summed as integers, so a window's level does not drift with its
    position.
    """
    preceding_matches, following_matches = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_SIZE):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        preceding_matches[lag:] += matches
        following_matches[:-lag] += matches
    deltas = _ENTROPY_DELTAS.take(preceding_matches)
    deltas[WINDOW_SIZE:] -= _ENTROPY_DELTAS.take(following_matches[:-WINDOW_SIZE])
    return (
        ENTROPY_LEVELS
        - 1
        - (np.cumsum(deltas, dtype=np.int32)[WINDOW_SIZE - 1 :] >> _SCALE_BITS)
    )


def _concatenate_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, zero-padded at both ends, and the text boundary offsets."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    padding = bytes(2 * WINDOW_SIZE)
    data = np.frombuffer(b"".join([padding, *encoded, padding]), np.uint8)
    return data, np.cumsum([len(padding), *map(len, encoded)])


def _compute_entropy_levels(
    data: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return levels for windows starting in a range, or ``ENTROPY_LEVELS`` if not within one text."""
    levels = entropy_levels(data[start : stop + WINDOW_SIZE - 1])
    boundaries = offsets[
        slice(*np.searchsorted(offsets, [start + 1, stop + WINDOW_SIZE - 1]))
    ]
    crossing_indices = (boundaries[:, None] - np.arange(1, WINDOW_SIZE) - start).ravel()
    levels[
        crossing_indices[(crossing_indices >= 0) & (crossing_indices < len(levels))]
    ] = ENTROPY_LEVELS
    levels[: max(offsets[0] - start, 0)] = levels[offsets[-1] - start :] = (
        ENTROPY_LEVELS
    )
    return levels


def _segment_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise([*range(offsets[0], offsets[-1], SEGMENT_BYTES), int(offsets[-1])])


def _count_entropy_levels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ENTROPY_LEVELS + 1, np.int64)
    for batch in batches:
        data, offsets = _concatenate_texts(batch[0])
        for start, stop in _segment_ranges(offsets):
            counts += np.bincount(
                _compute_entropy_levels(data, offsets, start, stop),
                minlength=ENTROPY_LEVELS + 1,
            )
    levels = np.flatnonzero(counts[:ENTROPY_LEVELS])
    yield pa.record_batch({"level": levels, "windows": counts[levels]})


def _select_feature_positions(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return feature offsets. Each run of ``WINDOW_SIZE`` windows votes for its leftmost rarest."""
    ranks = np.append(ranks, np.int32(ENTROPY_LEVELS)) << _POSITION_BITS
    positions = [np.empty(0, np.int64)]
    for start, stop in _segment_ranges(offsets):
        levels = _compute_entropy_levels(
            data, offsets, start - WINDOW_SIZE, stop + WINDOW_SIZE
        )
        sort_keys = ranks.take(levels) | np.arange(len(levels), dtype=np.int32)
        min_positions = sliding_minimum(sort_keys, WINDOW_SIZE) & (
            (1 << _POSITION_BITS) - 1
        )
        is_feature = (
            np.bincount(min_positions, minlength=len(levels)) >= MIN_VOTES
        ) & (levels < ENTROPY_LEVELS)
        positions.append(start + np.flatnonzero(is_feature[WINDOW_SIZE:-WINDOW_SIZE]))
    return np.concatenate(positions)


def _extract_features(
    texts: pa.Array, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes in position order and the index of each feature's source text."""
    data, offsets = _concatenate_texts(texts)
    lengths = np.diff(offsets)
    short_text_offsets = offsets[:-1][(lengths > 0) & (lengths < WINDOW_SIZE)]
    positions = np.sort(
        np.append(_select_feature_positions(data, offsets, ranks), short_text_offsets)
    )
    text_indices = np.searchsorted(offsets, positions, side="right") - 1

    windows = sliding_window_view(data, WINDOW_SIZE)[positions]
    is_short = lengths[text_indices] < WINDOW_SIZE
    windows[is_short] *= np.arange(WINDOW_SIZE) < lengths[text_indices[is_short], None]
    hashes = np.ones(len(windows), np.uint64)
    for word in windows.view("<u8").T:
        hashes = mix64(hashes ^ word)
    return hashes, text_indices


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> Iterator[str]:
    hashes, text_indices = _extract_features(texts, ranks)
    feature_counts = np.bincount(text_indices, minlength=len(texts))
    digest_offsets = (
        np.append(0, np.cumsum(-(-feature_counts // FEATURES_PER_FILTER)))
        * _FILTER_BYTES
    )
    feature_indices = (
        np.arange(len(text_indices))
        - (np.cumsum(feature_counts) - feature_counts)[text_indices]
    )
    filter_offsets = (
        digest_offsets[text_indices]
        + feature_indices // FEATURES_PER_FILTER * _FILTER_BYTES
    )

    digest_bytes = np.zeros(digest_offsets[-1], np.uint8)
    for _ in range(BITS_PER_FEATURE):
        bit_indices = (hashes % FILTER_BITS).astype(np.int64)
        np.bitwise_or.at(
            digest_bytes,
            filter_offsets + (bit_indices >> 3),
            (1 << (bit_indices & 7)).astype(np.uint8),
        )
        hashes //= FILTER_BITS
    return (
        base64.b64encode(digest_bytes[start:end]).decode()
        for start, end in pairwise(digest_offsets)
    )


def _compare_digests(first: str, second: str) -> float:
    """Sum each Bloom filter's best match score in the other digest, normalized by total set bits."""
    if first == second or not first or not second:
        return float(first == second)
    left = _decode_bloom_filters(first)
    right = _decode_bloom_filters(second)
    matched_bits = sum(
        max(_bloom_filter_similarity(bloom, candidate) for candidate in candidates)
        for filters, candidates in ((left, right), (right, left))
        for bloom in filters
    )
    return min(1.0, matched_bits / sum(bloom.bit_count() for bloom in left + right))


def _decode_bloom_filters(digest: str) -> list[int]:
    digest_bytes = base64.b64decode(digest)
    filter_offsets = range(0, len(digest_bytes), _FILTER_BYTES)
    return [
        int.from_bytes(digest_bytes[start : start + _FILTER_BYTES])
        for start in filter_offsets
    ]


def _bloom_filter_similarity(first: int, second: int) -> float:
    """Count the bits set in both Bloom filters, rescaled so that random overlap scores 0."""
    bit_counts = first.bit_count(), second.bit_count()
    max_overlap = min(bit_counts)
    expected_overlap = bit_counts[0] * bit_counts[1] / FILTER_BITS
    cutoff = expected_overlap + NOISE_MARGIN * (max_overlap - expected_overlap)
    return max(
        0.0,
        max_overlap * ((first & second).bit_count() - cutoff) / (max_overlap - cutoff),
    )
