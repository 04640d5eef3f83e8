"""Detect hot keys that are too large for one task, and run skew-aware joins.

Spark partially aggregates a ``groupBy`` automatically, but a window or a join sends all rows of a
key to one task. Operators that use windows or joins first take a small sample to detect hot keys.
Sampling only affects how work is distributed, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quietmerge.functions.names import all_of, column, columns, quoted
from quietmerge.sources.scratch import materialize

# A key with fewer rows than this fits easily in one task, regardless of its share of the table.
MIN_CHUNK_ROWS_SETTING = "spark.quietmerge.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 20_000

# These two limit the sample size, and therefore all hot key data that is collected or broadcast.
MAX_CHUNKS = 20_000
SAMPLES_PER_CHUNK = 32

SAMPLE_SEED = 1


@dataclass(frozen=True)
class KeyCounts:
    """Key statistics computed by ``count_keys``.

    Attributes:
        keys: The materialized distinct keys.
        total: The total row count.
        hot: A filter matching keys with at least one chunk of rows, or ``None`` if there are none.
    """

    keys: DataFrame
    total: int
    hot: Column | None


def sample_for_chunking(
    rows: DataFrame, row_count: int | None = None
) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_CHUNK`` rows per chunk, the target workload for one task.

    Returns ``None`` if the input fits in a single chunk.
    """
    conf = rows.sparkSession.conf
    total = rows.count() if row_count is None else row_count
    num_chunks = min(2 * int(conf.get("spark.sql.shuffle.partitions")), MAX_CHUNKS)
    min_rows = int(conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS)))
    chunk_size = max(total / num_chunks, min_rows)
    if total <= chunk_size:
        return None
    return rows.sample(
        fraction=min(1.0, SAMPLES_PER_CHUNK / chunk_size), seed=SAMPLE_SEED
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type. A collision only causes a cold key to be treated as hot."""
    return F.expr(_key_hash_sql(keys))


def has_key_hash(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a filter for rows whose ``key_hash`` is in ``hashes``, which must not be empty."""
    return F.expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def hot_key_filter(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Column | None:
    """Return a filter for keys estimated to fill at least one chunk, or ``None`` if none do."""
    sample = sample_for_chunking(rows.select(*columns(keys)), row_count)
    if sample is None:
        return None
    counts = sample.groupBy(key_hash(keys).alias("hash")).count()
    hot_keys = counts.where(F.col("count") >= SAMPLES_PER_CHUNK).collect()
    return has_key_hash(keys, (row["hash"] for row in hot_keys)) if hot_keys else None


def count_keys(rows: DataFrame, keys: Sequence[str]) -> KeyCounts:
    """Count the rows per key in a single pass.

    For jobs that already need the distinct keys, this avoids a separate count and sample.
    """
    count_col = F.col("_qm_rows")
    observation = Observation()
    counts = rows.groupBy(*columns(keys)).agg(F.count("*").alias("_qm_rows"))
    metrics = F.sum(count_col).alias("total"), F.max(count_col).alias("largest")
    counts = materialize(counts.observe(observation, *metrics))
    total, max_count = (observation.get[name] or 0 for name in ("total", "largest"))

    conf, is_hot = rows.sparkSession.conf, None
    num_chunks = min(2 * int(conf.get("spark.sql.shuffle.partitions")), MAX_CHUNKS)
    min_rows = int(conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS)))
    chunk_size = max(total / num_chunks, min_rows, 1)
    if max_count >= chunk_size:
        hashes = counts.where(count_col >= chunk_size).select(key_hash(keys)).collect()
        is_hot = has_key_hash(keys, (row[0] for row in hashes))
    return KeyCounts(counts.drop("_qm_rows"), total, is_hot)


def reduce_hot_keys(
    rows: DataFrame, keys: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reducer`` to keys that reach the minimum chunk size, leaving other rows unchanged.

    Unlike a ``groupBy``, a repartition has no map-side aggregation, so heavily duplicated keys must
    be aggregated first. ``reducer`` must not change the job's result, because it only applies to
    the ``MAX_CHUNKS`` most frequent keys in a sample. Sampling reads only the key columns.
    """
    min_rows = int(
        rows.sparkSession.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS))
    )
    fraction = SAMPLES_PER_CHUNK / max(min_rows, SAMPLES_PER_CHUNK)
    sample = rows.select(*columns(keys)).sample(fraction=fraction, seed=SAMPLE_SEED)
    counts = sample.groupBy(key_hash(keys).alias("hash")).count()
    hot_keys = counts.where(F.col("count") >= SAMPLES_PER_CHUNK).orderBy(
        F.desc("count")
    )
    hashes = [row["hash"] for row in hot_keys.take(MAX_CHUNKS)]
    if not hashes:
        return rows
    is_hot = has_key_hash(keys, hashes)
    return rows.where(~is_hot).unionByName(reducer(rows.where(is_hot)))


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner or left join on identically named keys, optionally with null-safe equality."""
    if not null_safe:
        return left.join(right, list(keys), how)
    aliases = {key: f"_qm_right_{index}" for index, key in enumerate(keys)}
    condition = all_of(
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with at most one row per key.

    Rows with hot keys are never shuffled. Their matching lookup rows are broadcast instead, which
    is limited to one row for each of at most ``MAX_CHUNKS`` keys. The remaining rows use a regular
    join, for which Spark picks the strategy by size.

    Args:
        rows: The many side of the many-to-one join.
        table: The lookup table, unique on ``keys``.
        keys: Join keys, named identically on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_safe: Whether null keys match each other.
        row_count: The number of ``rows``, if known, to avoid counting them.
    """
    is_hot = hot_key_filter(rows, keys, row_count)
    if is_hot is None:
        return join_on_keys(rows, table, keys, how, null_safe)
    # Cast the lookup keys, since equal values need the same type to produce the same hash.
    cast_keys = {key: column(key).try_cast(rows.schema[key].dataType) for key in keys}
    is_lossless = all_of(
        column(key).eqNullSafe(value) for key, value in cast_keys.items()
    )
    hot_lookup = table.where(is_lossless).withColumns(cast_keys).where(is_hot)
    cold_joined = join_on_keys(rows.where(~is_hot), table, keys, how, null_safe)
    hot_joined = join_on_keys(
        rows.where(is_hot), F.broadcast(hot_lookup), keys, how, null_safe
    )
    return cold_joined.unionByName(hot_joined)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"
