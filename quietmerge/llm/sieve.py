"""Prefilter a join input with a Bloom filter to avoid shuffling most unmatched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bitmap size in 64-bit words, which bounds the size of the broadcast.
BITMAP_WORDS = 1 << 20

_WORD, _BITS = "_qm_word", "_qm_bits"


def prefilter_by_keys(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Keep the ``rows`` whose ``keys`` may occur in ``lookup``. An exact join must follow.

    The keys are hashed into a fixed-size bitmap, which drops most unmatched rows for up to tens of
    millions of keys. Beyond that, the only effect is a higher false positive rate.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias(_WORD)).agg(F.bit_or(mask).alias(_BITS))
    is_set = (word_index == F.col(_WORD)) & (F.col(_BITS).bitwiseAND(mask) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")
