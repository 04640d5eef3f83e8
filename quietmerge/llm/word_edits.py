"""Candidate filters for word-level edit similarity, using only built-in functions.

The filters have no false negatives. An edit changes only the few n-grams that overlap it, so if all
lines sort their n-grams in the same order, two similar lines share an n-gram in their prefixes
(prefix filtering). See Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in
Data Cleaning" (2006).

Input lines use the same format as for ``find_shared_ngrams``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.llm.packed_words import with_ngram_hashes
from quietmerge.llm.shared_runs import find_shared_ngrams

# Words per n-gram. A smaller size is used if the allowed edits could change every n-gram of a line.
NGRAM_SIZE = 4

# Ratios are stored as integer millionths so that rounding errors cannot shift a bound.
_SIMILARITY_SCALE = 10**6

_PARITY_COLUMNS = [f"parity{index}" for index in range(4)]

# Each of these columns packs two 32-bit counts.
_COUNT_COLUMNS = [f"tallies{index}" for index in range(8)]
_HALF_BITS = 32


def allowed_edits(n_words: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance of two similar lines, the longer having ``n_words``."""
    scaled_edits = n_words.cast("long") * _scaled_edit_ratio(min_similarity)
    return F.call_function("div", scaled_edits, F.lit(_SIMILARITY_SCALE)).cast("int")


def select_prefix_ngrams(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return a row per ``line_id`` and prefix n-gram (``run``). Similar lines share at least one.

    A line's prefix consists of its rarest n-grams. Those unique to the line sort first and produce
    no rows, so a line that shares only a few boilerplate phrases is dropped regardless of corpus
    size. N-grams that were copied together are collapsed into one, which loses no pairs and gives a
    passage a few rows instead of one per word.

    N-grams are ordered by ``run``, which increases with frequency. ``rarer`` is the line's previous
    shared n-gram, or the line id if there is none. A line's ``commonness`` increases with the
    frequency of its n-grams, and tends to be highest for the original in a cluster of variants.
    """
    edit_ratio = _scaled_edit_ratio(min_similarity)
    if not 0 <= edit_ratio < _SIMILARITY_SCALE:
        raise ValueError("min_similarity must be above 0 and at most 1")
    ngram_size = max(
        n for n in range(1, NGRAM_SIZE + 1) if n * edit_ratio < _SIMILARITY_SCALE
    )

    n_ngrams = F.col("n_words") + ngram_size - 1
    # A longer matching line may change more n-grams, but it has at least as many extra n-grams.
    min_overlap = n_ngrams - allowed_edits(
        F.col("n_words") * ngram_size, min_similarity
    )
    mean_magnitude = (F.col("magnitudes") / n_ngrams).cast("float")
    prev_ngram = F.coalesce(F.get("runs", F.col("rank") - 1), "line_id")

    def select_prefix(shared_ngrams: DataFrame) -> DataFrame:
        # A non-outer explode would evaluate the array a second time to check that it is non-empty.
        return (
            shared_ngrams.select("*", F.posexplode_outer("runs").alias("rank", "run"))
            .where(F.col("rank") + min_overlap <= F.size("runs"))
            .select(
                "line_id",
                "run",
                prev_ngram.alias("rarer"),
                mean_magnitude.alias("commonness"),
            )
            .where("rarer != run")
        )

    return find_shared_ngrams(
        lines, ngram_size, at_least=min_overlap, pooled=True, then=select_prefix
    )


def sketches(lines: DataFrame) -> DataFrame:
    """Return each ``line_id`` with a ``sketch`` of its words.

    A sketch holds the word count, a parity bit for each of 256 hash buckets, and a count for each
    of 16 coarser buckets. The counts distinguish lines that repeat a few words many times.
    """
    parities = [
        F.expr(
            f"bit_xor(IF(shiftright(word, 6) & 3 = {index}, shiftleft(1L, word & 63), 0L))"
        )
        for index in range(len(_PARITY_COLUMNS))
    ]
    counts = [
        F.expr(f"sum(IF(shiftright(word, 9) & 7 = {index}, unit, 0L))")
        for index in range(len(_COUNT_COLUMNS))
    ]
    fields = zip(
        [F.count("*"), *parities, *counts],
        ["n_words", *_PARITY_COLUMNS, *_COUNT_COLUMNS],
    )
    return (
        with_ngram_hashes(lines, 1)
        .select("line_id", F.shiftright("run", 32).cast("int").alias("word"))
        .withColumn(
            "unit", F.expr(f"shiftleft(1L, (shiftright(word, 8) & 1) * {_HALF_BITS})")
        )
        .groupBy("line_id")
        .agg(F.struct(*(value.alias(name) for value, name in fields)).alias("sketch"))
    )


def may_be_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two sketches could belong to similar lines.

    A substitution changes at most two buckets by one each. An insertion changes one bucket and the
    length.
    """
    max_edits = allowed_edits(
        F.greatest(left["n_words"], right["n_words"]), min_similarity
    )
    length_diff = F.abs(left["n_words"] - right["n_words"])
    parity_diff = sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in _PARITY_COLUMNS
    )
    # A higher-order array function would disable whole-stage codegen for the entire join.
    count_diff = sum(
        F.abs(a - b) for a, b in zip(_unpack_counts(left), _unpack_counts(right))
    )
    return (
        (length_diff <= max_edits)
        & (parity_diff + length_diff <= 2 * max_edits)
        & (count_diff + length_diff <= 2 * max_edits)
    )


def _unpack_counts(sketch: Column) -> Iterator[Column]:
    for name in _COUNT_COLUMNS:
        yield F.shiftright(sketch[name], _HALF_BITS)
        yield sketch[name].bitwiseAND((1 << _HALF_BITS) - 1)


def _scaled_edit_ratio(min_similarity: float) -> int:
    return _SIMILARITY_SCALE - round(min_similarity * _SIMILARITY_SCALE)
