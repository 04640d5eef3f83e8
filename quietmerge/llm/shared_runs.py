"""Find word n-grams that occur more than once, using only built-in functions.

A corpus has as many n-grams as words. To avoid shuffling one row per n-gram, the n-grams are
bucketed into cells, and each cell is collected into one sorted array of longs. This happens twice:
by n-gram to count occurrences, and by line to list the shared n-grams. Hash collisions merge
n-grams, which can cause false positives but never false negatives.

The input is a materialized table of ``line_id``, ``words`` and ``n_words``, with each word encoded
as a number. The words may be packed by ``pack_words``. The ids must come from
``monotonically_increasing_id``. In column names, a ``run`` is an n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.llm.corpus import with_columns_computed_once
from quietmerge.llm.packed_words import with_ngram_hashes
from quietmerge.operators.skew import hot_key_filter
from quietmerge.session import fixed_settings
from quietmerge.sources.scratch import materialize, materialize_steps

# N-grams take more space than their source text, so they are counted in multiple passes. Each pass
# frees its shuffle files before the next begins.
COUNTING_PASSES = 2

# Collected arrays cannot spill to disk. Each task is therefore limited to this many input bytes, or
# roughly this many n-grams in a few cells, and the task count scales with the corpus.
BYTES_PER_TASK = 16 << 20
NGRAMS_PER_TASK = 2_000_000
CELLS_PER_TASK = 4

# Hash arrays are fastest to write as plain-encoded repeated values.
ARRAY_TABLE_SETTINGS = {
    "spark.sql.parquet.writeLegacyFormat": "true",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(BYTES_PER_TASK),
}

# Number of low bits of a line id that hold the row number. The partition id is stored above them.
_ROW_BITS = 33

# Maximum number of hash bits in a shared n-gram's id. The magnitude is stored above them.
_NGRAM_ID_BITS = 58

# Counts are bucketed by power of two up to this exponent. Two sentinel magnitudes cover the rest:
# one for larger counts, and one for hot n-grams that are too frequent to count in a single task.
_MAX_POWER = 16
_MANY, _COUNTLESS = 30, 31


def find_shared_ngrams(
    lines: DataFrame,
    ngram_size: int,
    at_least: Column,
    *,
    pooled: bool = False,
    then: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return each ``line_id`` with its ``n_words`` and, as ``runs``, its non-unique n-grams.

    ``runs`` holds one n-gram id per occurrence, in ascending order. Ids sort by magnitude, which is
    roughly log2 of the n-gram's count, and ``magnitudes`` is the sum for the line. Lines are padded
    at both ends, so that a line of any length can keep an n-gram intact after edits.

    Args:
        lines: All distinct lines.
        ngram_size: The number of words per n-gram.
        at_least: The minimum number of shared n-grams for a line to be returned, as an expression
            over ``n_words``. Must be 1 or more.
        pooled: Assign one id to all n-grams of the same magnitude that first occur in the same two
            lines, such as those of a copied passage. Equal n-grams still have equal ids.
        then: A transformation applied to the result before it is materialized.
    """
    spark = lines.sparkSession
    cells = _NgramCells.of(lines, ngram_size)
    with fixed_settings(spark, cells.settings()):
        return materialize_steps(spark, lambda: then(cells.by_line(at_least, pooled)))


@dataclass(frozen=True)
class _NgramCells:
    """The n-grams of ``lines``, partitioned across ``tasks``.

    Within cells, line ids are compacted by dropping their unused bits. A compact id is
    ``line_bits`` wide, and its low ``row_bits`` hold the row number.
    """

    lines: DataFrame
    width: int
    n_runs: int
    tasks: int
    row_bits: int
    line_bits: int

    @staticmethod
    def of(lines: DataFrame, ngram_size: int) -> _NgramCells:
        """Compute the n-gram count, task count and id bit widths for ``lines``."""
        aggregates = F.sum(F.col("n_words") + ngram_size - 1), F.bit_or("line_id")
        n_ngrams, used_bits = lines.agg(*map(F.zeroifnull, aggregates)).first()
        partition_bits, row_bits = (
            mask.bit_length() for mask in divmod(used_bits, 1 << _ROW_BITS)
        )
        shuffle_partitions = int(
            lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_tasks = max(shuffle_partitions, n_ngrams // NGRAMS_PER_TASK)
        return _NgramCells(
            lines, ngram_size, n_ngrams, n_tasks, row_bits, partition_bits + row_bits
        )

    def settings(self) -> dict[str, str]:
        """Return Spark settings that keep cells small and avoid sort-based aggregation."""
        n_cells = self.tasks * CELLS_PER_TASK
        return {
            "spark.sql.shuffle.partitions": str(self.tasks),
            "spark.sql.files.maxPartitionBytes": str(BYTES_PER_TASK),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BYTES_PER_TASK),
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
                2 * n_cells + 1
            ),
            # Without whole-stage codegen, exploding an array copies it into every output row.
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.hugeMethodLimit": "65535",
        }

    def by_line(self, at_least: Column, pooled: bool) -> DataFrame:
        """Group shared n-grams by line to build the result of ``find_shared_ngrams``.

        The low bits of a line id select its cell, and each entry packs the remaining bits above an
        n-gram id. One header entry per line holds the word count instead, so it sorts first.
        """
        cell_bits = (self.tasks * CELLS_PER_TASK).bit_length()
        prefix_bits = max(self.line_bits - cell_bits, 0)
        ngram_bits = 63 - prefix_bits
        occurrences = reduce(DataFrame.union, self._occurrences(pooled))
        rows = occurrences.select(
            "line", F.shiftright("run", prefix_bits).alias("run")
        ).union(self.lines.select(self._line(), F.col("n_words").cast("long")))
        entry = F.shiftleft(F.shiftright("line", cell_bits), ngram_bits) + F.col("run")
        entries = _collect_cell_entries(
            rows, _low_bits(F.col("line"), cell_bits), entry
        )

        start = F.col("start")
        line_prefix = F.shiftright("first", ngram_bits)
        headers = entries.where(~_has_same_high_bits(ngram_bits, -1))
        headers = with_columns_computed_once(
            headers, n_words=_low_bits(F.col("first"), ngram_bits).cast("int")
        )
        following = F.slice("entries", start + 2, F.col("n_words") + self.width - 1)
        headers = with_columns_computed_once(
            headers.where(_has_same_high_bits(ngram_bits, at_least)), entries=following
        )
        line_entries = F.filter(
            "entries", lambda x: F.shiftright(x, ngram_bits) == line_prefix
        )
        ngrams = F.transform(
            line_entries, lambda x: F.shiftleft(_low_bits(x, ngram_bits), prefix_bits)
        )
        compact_id = F.shiftleft(line_prefix, cell_bits) + F.col("cell")
        line_id = _resize_low_bits(compact_id, self.row_bits, _ROW_BITS)
        line_ngrams = headers.select(
            line_id.alias("line_id"), "n_words", ngrams.alias("runs")
        )
        zero = F.lit(0).cast("long")
        total = F.aggregate(
            "runs", zero, lambda acc, x: acc + F.shiftright(x, _NGRAM_ID_BITS)
        )
        return line_ngrams.withColumn("magnitudes", total)

    def _occurrences(self, pooled: bool) -> Iterator[DataFrame]:
        """Yield DataFrames of ``line`` and ``run`` that cover every shared n-gram occurrence."""
        ngrams = with_ngram_hashes(self.lines, self.width).select(self._line(), "run")
        is_hot = hot_key_filter(ngrams, ["run"], self.n_runs // COUNTING_PASSES)
        if is_hot is not None:
            hot_ngram_id = _make_ngram_id(F.lit(_COUNTLESS), F.col("run"))
            yield materialize(ngrams.where(is_hot).select("line", hot_ngram_id))
        cell = F.pmod(
            F.shiftright("run", 32).cast("int"), F.lit(self.tasks * CELLS_PER_TASK)
        )
        entry = F.shiftleft(F.xxhash64("run"), self.line_bits) + F.col("line")
        # Make the hash look nondeterministic so Catalyst does not inline it into the filter below.
        ngrams = ngrams.withColumn(
            "run", F.when(F.spark_partition_id() >= 0, F.col("run"))
        )
        for pass_index in range(COUNTING_PASSES):
            batch = ngrams.where(F.pmod("run", F.lit(COUNTING_PASSES)) == pass_index)
            entries = _collect_cell_entries(
                batch if is_hot is None else batch.where(~is_hot), cell, entry
            )
            repeats = _find_repeated_entries(entries, self.line_bits, pooled)
            yield repeats if pass_index == COUNTING_PASSES - 1 else materialize(repeats)

    def _line(self) -> Column:
        return _resize_low_bits(F.col("line_id"), _ROW_BITS, self.row_bits).alias(
            "line"
        )


def _collect_cell_entries(rows: DataFrame, cell: Column, entry: Column) -> DataFrame:
    """Collect sorted ``entries`` per ``cell`` and explode them as ``first`` at index ``start``."""
    return (
        rows.select(cell.alias("cell"), entry.alias("entry"))
        .groupBy("cell")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select("*", F.posexplode("entries").alias("start", "first"))
    )


def _has_same_high_bits(bits: int, offset: Column | int) -> Column:
    """Check whether ``first`` equals the entry at ``offset`` from it, ignoring the low ``bits``."""
    other = F.get("entries", F.col("start") + offset)
    return F.shiftright(other, bits).eqNullSafe(F.shiftright("first", bits))


def _find_repeated_entries(
    entries: DataFrame, line_bits: int, pooled: bool
) -> DataFrame:
    """Return ``line`` and ``run`` for each entry that shares its n-gram with an adjacent entry.

    Each entry packs an n-gram hash above a line id. An exponential search from an n-gram's first
    entry gives an upper bound on its count.
    """

    def line_at(offset: Column | int) -> Column:
        return _low_bits(F.get("entries", F.col("start") + offset), line_bits)

    powers = range(1, _MAX_POWER + 1)
    probes = (
        F.when(~_has_same_high_bits(line_bits, 1 << power), power) for power in powers
    )
    max_count = F.least(
        F.expr("shiftleft(1, magnitude)"), F.size("entries") - F.col("start")
    )
    if pooled:
        # If the first line repeats the n-gram, the first two entries identify no second line.
        later_line = line_at(
            F.expr(f"shiftleft(1, least(magnitude - 1, {_MAX_POWER}))")
        )
        ngram_hash = F.xxhash64(
            line_at(0), F.coalesce(F.nullif(line_at(1), line_at(0)), later_line)
        )
    else:
        ngram_hash = F.xxhash64("cell", F.shiftright("first", line_bits))
    return (
        entries.where(
            _has_same_high_bits(line_bits, 1) & ~_has_same_high_bits(line_bits, -1)
        )
        .withColumn("magnitude", F.coalesce(*probes, F.lit(_MANY)))
        .withColumn("step", F.explode(F.sequence(F.lit(0), max_count - 1)))
        .where(_has_same_high_bits(line_bits, F.col("step")))
        .select(
            line_at(F.col("step")).alias("line"),
            _make_ngram_id(F.col("magnitude"), ngram_hash),
        )
    )


def _make_ngram_id(magnitude: Column, ngram_hash: Column) -> Column:
    ngram_id = F.shiftleft(magnitude.cast("long"), _NGRAM_ID_BITS) + _low_bits(
        ngram_hash, _NGRAM_ID_BITS
    )
    return ngram_id.alias("run")


def _resize_low_bits(value: Column, bits: int, new_bits: int) -> Column:
    """Resize the low bit field of ``value`` from ``bits`` to ``new_bits``."""
    return F.shiftleft(F.shiftright(value, bits), new_bits) + _low_bits(value, bits)


def _low_bits(value: Column, bits: int) -> Column:
    return value.bitwiseAND((1 << bits) - 1)
