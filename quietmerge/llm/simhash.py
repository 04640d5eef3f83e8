"""SimHash signatures and pigeonhole bucketing, which guarantees close signatures share a bucket.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku, Jain
and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). Built-in functions only.
"""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMHASH_BITS = 64

# A signature is split into one block per bit that may differ, plus at most this many extra blocks.
MAX_MATCHING_BLOCKS = 6

# Bucket keys are sized so that at most one in this many signatures has a random collision.
SPARSENESS = 8

# Each sum packs two counters into 32-bit lanes. Half of any string's byte length fits below the
# flag bit.
_HALF_BITS = SIMHASH_BITS // 2
_LANES = 1 | 1 << _HALF_BITS
_FLAG_BIT = _HALF_BITS - 2


def with_simhash(rows: DataFrame, words: Column, keys: list[str]) -> DataFrame:
    """Return the ``keys`` and ``simhash`` of each row that has words. The keys must be unique.

    Each distinct word is weighted by its length, so frequent short words cannot make unrelated
    lines look similar. Weights are summed in generated code, two bit positions per sum. Rows that
    are already partitioned by one of the keys are not shuffled.
    """
    features = rows.select(
        *keys, F.explode(F.array_distinct(words)).alias("word")
    ).select(
        *keys,
        F.xxhash64("word").alias("hash"),
        F.octet_length("word").cast("long").alias("weight"),
    )
    weight_sums = [
        F.expr(f"sum((shiftright(hash, {bit}) & {_LANES}L) * weight) AS votes{bit}")
        for bit in range(_HALF_BITS)
    ]
    # With this bias, a counter sets the flag bit if and only if it holds a majority. Evaluating
    # both lanes at once keeps the generated method small enough for the JVM to compile it.
    bias = ((1 << _FLAG_BIT) - 1 - F.shiftright(F.sum("weight"), 1)) * _LANES
    majority_bits = [
        f"shiftleft(shiftright(votes{bit} + head_start, {_FLAG_BIT}) & {_LANES}L, {bit})"
        for bit in range(_HALF_BITS)
    ]
    return (
        features.groupBy(*keys)
        .agg(bias.alias("head_start"), *weight_sums)
        .select(*keys, F.expr(" | ".join(majority_bits)).alias("simhash"))
    )


def bucket_masks(max_distance: int, n_signatures: int) -> list[int]:
    """Return bit masks such that signatures within ``max_distance`` bits match on at least one.

    At most ``max_distance`` blocks can differ, so each combination of the remaining blocks is a
    mask. A larger ``n_signatures`` gives more and smaller blocks, and therefore wider masks. This
    keeps random collisions rare at any scale, without changing which pairs are within the distance.
    """
    for n_matching in range(1, MAX_MATCHING_BLOCKS + 1):
        n_blocks = max_distance + n_matching
        if 2 ** (SIMHASH_BITS * n_matching / n_blocks) >= SPARSENESS * n_signatures:
            break
    boundaries = [SIMHASH_BITS * index // n_blocks for index in range(n_blocks + 1)]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]
    return [sum(subset) for subset in combinations(block_masks, n_matching)]


def buckets(simhash: Column, masks: list[int]) -> Column:
    """Return the signature's bucket key per mask. Collisions across masks only add candidates."""
    signed_masks = (mask - (mask >> SIMHASH_BITS - 1 << SIMHASH_BITS) for mask in masks)
    return F.array(
        *(simhash.bitwiseAND(F.lit(mask).cast("long")) for mask in signed_masks)
    )
