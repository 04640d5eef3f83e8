"""Pack each line's word ids into a single binary value using only built-in Spark functions.

Parquet reads and writes arrays element by element but copies binary values in bulk. Packing also
makes each word n-gram a simple substring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quietmerge.session import fixed_settings

WORD_BYTES = 4


def pack_words(lines_df: DataFrame) -> DataFrame:
    """Encode the integers in ``words`` as big-endian bytes, unless they are already packed."""
    if isinstance(lines_df.schema["words"].dataType, BinaryType):
        return lines_df
    # ANSI mode disallows integer-to-binary casts. A cast retains the mode it was created under.
    with fixed_settings(lines_df.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        encoded_words = (
            F.col("words")
            .cast("array<int>")
            .cast("array<binary>")
            .cast("array<string>")
        )
        return lines_df.withColumn(
            "words", F.concat_ws("", encoded_words).cast("binary")
        )


def with_ngram_hashes(lines_df: DataFrame, width: int) -> DataFrame:
    """Explode lines into n-grams of ``width`` words, replacing ``words`` with the hash ``run``.

    Lines are zero-padded at both ends so that every word appears in ``width`` n-grams.
    """
    padding = F.lit(bytes((width - 1) * WORD_BYTES))
    max_offset = F.length("words") - F.length(padding)
    start_offsets = F.explode(F.sequence(F.lit(1), max_offset, F.lit(WORD_BYTES)))
    return (
        pack_words(lines_df)
        .withColumn("words", F.concat(padding, "words", padding))
        .withColumn("start", start_offsets)
        .withColumn(
            "run", F.xxhash64(F.substring("words", F.col("start"), width * WORD_BYTES))
        )
        .drop("words", "start")
    )
