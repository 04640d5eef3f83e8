"""Sample a corpus to match target source weights, allowing documents with multiple sources.

Spark aggregates document sizes by membership pattern (a document's set of sources), ``quotas``
allocates each pattern's tokens to its sources, and Spark then samples documents to fill each quota.

A pattern's documents are ordered by a seeded hash (``draw``). Its quotas cover consecutive token
ranges in that order, wrapping around for as many epochs as needed, and each document is assigned to
the range that contains its midpoint. Every quota is therefore met to within one document, and no
document is repeated until all documents of its pattern have been used. A quota boundary is an epoch
(``lap``) and a hash cutoff. Once the boundaries are known, each row can be evaluated independently,
so the text is never shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quietmerge.llm.corpus import (
    ROW_COLUMN,
    with_columns_computed_once,
    unpack_row,
    text_or_empty,
    with_packed_row,
    word_count,
)
from quietmerge.llm.quotas import Source, compute_capped_targets, allocate_tokens
from quietmerge.sources.scratch import collect_bounded, materialize, create_literal_df

# Caps the data that is collected and broadcast. A corpus with more patterns raises ``LimitError``.
MAX_PATTERNS = 50_000

DRAW_BITS = 62

# Each quota's hash cutoff is found by radix selection: the first 8 bits, then 16, then all bits.
PREFIX_BITS = (0, 8, 16, DRAW_BITS)

Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    Attributes:
        rows: Every input row with its ``size``, the number of sampled ``copies``, their total size
            (``taken``), and the number of copies attributed to each source (``credits``).
        sources: Every ``source`` with its ``source_size``, ``target`` and allocated tokens
            (``routed``). The allocation is below target only when overlapping sources compete for
            too few tokens.
    """

    rows: DataFrame
    sources: DataFrame
    _decided: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one unchanged input row per sampled copy."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return unpack_row(
            self._decided.select("copies", ROW_COLUMN).select(ROW_COLUMN, copies)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    sources: Column | None = None,
    size: Column | None = None,
    budget: float | None = None,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixResult:
    """Compute how many copies of each document to sample to match the source weights.

    Null is a valid source, and rows with a null or empty source list belong to it. Rows whose size
    is 0 or null, such as those without text, are never sampled. Duplicate rows are each counted and
    get the same number of copies. Rows without a ``doc_id`` are hashed by text alone. Output
    columns overwrite input columns with the same name, and empty input returns an empty mix. The
    result is deterministic for the given rows and seed.

    Args:
        docs: The input corpus.
        weights: A mapping from source to weight, or a function that builds one from the observed
            sources, sorted by code point with null last. Sources without a weight are excluded.
        sources: An array of the sources each row belongs to. Defaults to its ``source``.
        size: The token count of each row. Defaults to the word count of ``text``.
        budget: The total token budget. Defaults to the size of the corpus.
        max_repeats: The maximum number of copies of a document.
        seed: Determines which documents are sampled when only part of a pattern is needed.
    """
    spark = docs.sparkSession
    hashed_df = with_packed_row(
        docs,
        pattern=_source_pattern(F.array("source") if sources is None else sources),
        size=F.greatest(
            (word_count(text_or_empty()) if size is None else size).cast("long"),
            F.lit(0),
        ),
        draw=F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - DRAW_BITS
        ),
    )
    sampling_keys_df = materialize(hashed_df.drop(ROW_COLUMN))
    pattern_sizes = sampling_keys_df.groupBy("pattern").agg(F.sum("size"))
    pattern_sizes = dict(
        sorted(collect_bounded(pattern_sizes, MAX_PATTERNS, "membership patterns"))
    )
    patterns = {key: tuple(json.loads(key)) for key in pattern_sizes}

    source_sizes: Counter[Source] = Counter()
    for key, pattern in patterns.items():
        source_sizes.update(dict.fromkeys(pattern, pattern_sizes[key]))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    budget = sum(pattern_sizes.values()) if budget is None else budget
    targets = compute_capped_targets(source_sizes, weights, budget, max_repeats)
    allocations = allocate_tokens(
        {patterns[key]: total for key, total in pattern_sizes.items()},
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    quota_rows = []
    for key, pattern in patterns.items():
        end_offset = 0
        for source in filter(lambda source: allocations[source][pattern], pattern):
            end_offset += allocations[source][pattern]
            quota_rows.append((key, source, *divmod(end_offset, pattern_sizes[key])))
    quotas_df = create_literal_df(
        spark, quota_rows, "pattern string, source string, lap long, rest long"
    )
    assigned_df = _assign_copies(
        hashed_df, _locate_quota_boundaries(quotas_df, sampling_keys_df)
    )

    output_columns = {
        name: F.col(name) for name in ("size", "copies", "taken", "credits")
    }
    summary = [
        (name, source_sizes[name], targets[name], allocations[name].total())
        for name in targets
    ]
    return MixResult(
        unpack_row(assigned_df, **output_columns),
        create_literal_df(
            spark,
            summary,
            "source string, source_size long, target double, routed long",
        ),
        assigned_df,
    )


def _source_pattern(sources: Column) -> Column:
    """Serialise a row's distinct sources as a sorted JSON array."""
    sorted_sources = F.sort_array(F.array_distinct(sources.cast("array<string>")))
    return F.to_json(
        F.when(F.size(sorted_sources) > 0, sorted_sources).otherwise(
            F.array(F.lit(None))
        )
    )


def _locate_quota_boundaries(
    quotas_df: DataFrame, sampling_keys_df: DataFrame
) -> DataFrame:
    """Return each pattern's sorted boundaries (``ends``) as an epoch and exclusive hash cutoff."""
    size = F.col("size")
    tokens_before = F.col("before")
    target_offset = F.col("rest")
    prefix_window = Window.partitionBy(*quotas_df.columns).orderBy("prefix")

    def hash_prefix(bits: int) -> Column:
        return F.shiftright("draw", DRAW_BITS - bits).alias("prefix")

    buckets_df = quotas_df.withColumns(
        dict.fromkeys(["prefix", "before"], F.lit(0).cast("long"))
    )
    for current_bits, next_bits in pairwise(PREFIX_BITS):
        buckets_df = (
            sampling_keys_df.select("*", hash_prefix(current_bits))
            .join(F.broadcast(buckets_df.drop("size")), ["pattern", "prefix"])
            .groupBy(*quotas_df.columns, tokens_before, hash_prefix(next_bits))
            .agg(F.sum(size).alias("size"))
            .withColumn(
                "before", tokens_before + F.sum(size).over(prefix_window) - size
            )
            .where(
                (tokens_before <= target_offset)
                & (target_offset < tokens_before + size)
            )
        )
    cutoff = (
        F.col("prefix") + (2 * tokens_before + size < 2 * target_offset).cast("long")
    ).alias("cut")
    boundaries = F.sort_array(
        F.collect_list(F.struct("lap", target_offset, cutoff, "source"))
    )
    return buckets_df.groupBy("pattern").agg(boundaries.alias("ends"))


def _assign_copies(hashed_df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    def count_copies_before(boundary: Column) -> Column:
        """Return the row's cumulative number of copies up to ``boundary``."""
        return F.coalesce(
            boundary["lap"] + (F.col("draw") < boundary["cut"]).cast("long"), F.lit(0)
        )

    def attribute_copies(boundary: Column, index: Column) -> Column:
        copies = count_copies_before(boundary) - count_copies_before(
            F.get("ends", index - 1)
        )
        return F.struct(boundary["source"].alias("source"), copies.alias("copies"))

    source_copies = F.filter(
        F.transform("ends", attribute_copies), lambda entry: entry["copies"] > 0
    )
    copies = F.aggregate(
        "credits", F.lit(0).cast("long"), lambda acc, entry: acc + entry["copies"]
    )
    return (
        with_columns_computed_once(hashed_df, size=F.col("size"), draw=F.col("draw"))
        .join(F.broadcast(materialize(boundaries_df)), "pattern", "left")
        .withColumn(
            "credits", F.coalesce(F.when(F.col("size") > 0, source_copies), F.array())
        )
        .withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
