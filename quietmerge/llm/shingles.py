"""Convert documents to word shingle sets and prune them to the candidates for a similarity join.

Shingles and whole sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quietmerge.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    let,
    select_documents_with_id,
    text_or_empty,
    with_packed_row,
)
from quietmerge.llm.hashing import mix64
from quietmerge.llm.sieve import prefilter_by_keys
from quietmerge.llm.workers import prepare_workers
from quietmerge.sources.scratch import materialize

# Size of the hash range sampled for unique shingles, relative to the minimum needed to prune a set.
WITNESS_MARGIN = 1.5


def shingle_hashes(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words has one shingle, or none if it has no words.
    """
    words = text.encode().lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_size, len(words))):
        shingles = mix64(shingles) + word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of ``docs``, for a similarity join with a threshold of ``percent``."""

    docs: DataFrame
    width: int
    percent: int

    def census(self) -> DataFrame:
        """Return each row's ``DOCUMENT_KEY_COLUMNS``, ``set_id``, set ``size`` and ``witnesses``.

        ``witnesses`` is a sample of the set: all of its shingles within a fixed hash range.
        """
        summaries = with_packed_row(
            self.docs, **document_key(), set=self._described(text_or_empty())
        )
        return materialize(summaries.select(*DOCUMENT_KEY_COLUMNS, "set.*"))

    def points(self, summaries: DataFrame) -> DataFrame:
        """Return each distinct set that may have a match, as ``point``, ``size`` and ``shared``.

        A set with too many shingles found in no other set cannot reach the threshold. The sampled
        ``witnesses`` are enough to prune most sets in a corpus, and the shingles of the remaining
        sets are counted in full. ``shared`` holds those found in at least two, rarest first.
        """
        summaries = summaries.where(F.isnotnull("doc_id") & (F.col("size") > 0))
        unique_counts = (
            summaries.select("set_id", F.explode("witnesses").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
            .where("set_id = last")
            .groupBy("set_id")
            .count()
        )
        candidates = (
            summaries.groupBy("set_id", "size")
            .agg(F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first"))
            .join(unique_counts, "set_id", "left")
            .where(self._is_enough(F.col("size") - F.zeroifnull("count")))
            .select(F.col("set_id").alias("point"), "size", "first.*")
        )
        entries = self._with_shingles(materialize(candidates))
        entries = entries.select(
            "point", "size", F.explode("shingles").alias("shingle")
        )
        counts = materialize(entries.groupBy("shingle").count().where("count > 1"))
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        return (
            entries.join(counts, "shingle")
            .repartition("point")
            .groupBy("point", "size")
            .agg(rarest_first.alias("shared"))
            .where(self._is_enough(F.size("shared")))
        )

    def _is_enough(self, n_shared: Column) -> Column:
        return 100 * n_shared.cast("long") >= self.percent * F.col("size")

    def _with_shingles(self, candidates: DataFrame) -> DataFrame:
        texts = prefilter_by_keys(
            select_documents_with_id(self.docs), candidates, *DOCUMENT_KEY_COLUMNS
        ).join(candidates, DOCUMENT_KEY_COLUMNS)
        shingles = self._shingles(F.col("text")).alias("shingles")
        return materialize(
            texts.dropDuplicates(["point"]).select("point", "size", shingles)
        )

    def _witnessed_hashes(self) -> int:
        return int(WITNESS_MARGIN * (100 - self.percent) / 100 * 2**64)

    def _described(self, text: Column) -> Column:
        prepare_workers(self.docs.sparkSession)
        shingle_size = self.width
        hash_limit = np.uint64(self._witnessed_hashes())

        @F.arrow_udf("struct<set_id: long, size: long, witnesses: array<long>>")
        def summarize_sets(texts: pa.Array) -> pa.Array:
            sets = [shingle_hashes(text.as_py(), shingle_size) for text in texts]
            set_ids = np.array(
                [xxh3_64_intdigest(hashes.tobytes()) for hashes in sets], np.uint64
            )
            columns = (
                set_ids.view(np.int64),
                list(map(len, sets)),
                _to_arrow_lists(x[x < hash_limit] for x in sets),
            )
            return pa.StructArray.from_arrays(columns, ["set_id", "size", "witnesses"])

        return summarize_sets(text)

    def _shingles(self, text: Column) -> Column:
        shingle_size = self.width

        @F.arrow_udf("array<long>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            return _to_arrow_lists(
                shingle_hashes(text.as_py(), shingle_size) for text in texts
            )

        return hash_shingles(text)


class BuiltInShingleSets(ShingleSets):
    """The same shingle sets, computed with built-in functions only. The hash values differ."""

    def _described(self, text: Column) -> Column:
        hash_limit = self._witnessed_hashes() - 2**63
        return let(
            self._shingles(text),
            lambda shingles: F.struct(
                F.aggregate(shingles, F.lit(0).cast("long"), _xor).alias("set_id"),
                F.size(shingles).cast("long").alias("size"),
                F.filter(shingles, lambda shingle: shingle < hash_limit).alias(
                    "witnesses"
                ),
            ),
        )

    def _shingles(self, text: Column) -> Column:
        def hash_shingles(words: Column) -> Column:
            # xxhash64 ignores the nulls past the end of a short text.
            shingles = F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(words) - self.width, F.lit(0))),
                lambda start: F.xxhash64(
                    *(F.get(words, start + i) for i in range(self.width))
                ),
            )
            return F.when(F.size(words) > 0, F.array_distinct(shingles)).otherwise(
                F.array()
            )

        lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
        return let(
            F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0), hash_shingles
        )


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _to_arrow_lists(sets: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64()))
