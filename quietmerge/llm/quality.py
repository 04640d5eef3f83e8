"""Quality filtering by heuristics and similarity to trusted text, using only built-in functions.

The model is the importance weight of Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023): two multinomials over hashed unigrams and bigrams, one fitted on trusted text
and one on the whole raw corpus. A document's score is its log-likelihood ratio per n-gram.

Fitting is one aggregation into a fixed number of buckets. Scoring requires no shuffle.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.llm.corpus import (
    WORD_PATTERN,
    with_columns_computed_once,
    let,
    unpack_row,
    text_or_empty,
    with_packed_row,
)

# Punctuation runs are separate tokens because they often indicate low-quality text.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of each hash bucket's probability in trusted text to that in raw text."""

    log_ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams in nats, or 0 if it has none."""
        lookup_table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")

        def add_log_ratio(acc: Column, ngram: Column) -> Column:
            return acc + F.get(lookup_table, _hash_bucket(ngram, len(self.log_ratios)))

        return let(
            _ngram_hashes(text),
            lambda ngrams: F.aggregate(ngrams, F.lit(0.0), add_log_ratio)
            / F.greatest(F.size(ngrams), F.lit(1)),
        )


def fit_quality_model(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    *,
    buckets: int = 1 << 15,
    prior: float = 4.0,
) -> QualityModel:
    """Fit a model on the n-gram counts of ``text`` in both inputs. Rows are not deduplicated.

    Args:
        trusted_df: Examples of the text to keep. If empty, every score is 0.
        raw_df: The unfiltered corpus.
        buckets: Number of hash buckets, which also bounds the data collected to the driver.
        prior: A pseudo-count that smooths the ratio of sparse buckets towards 1.
    """
    trusted_counts = _bucket_counts(trusted_df, buckets)
    raw_counts = _bucket_counts(raw_df, buckets)
    scale = sum(trusted_counts) / max(sum(raw_counts), 1)
    ratios = (
        (trusted_count + prior) / (scale * raw_count + prior)
        for trusted_count, raw_count in zip(trusted_counts, raw_counts, strict=True)
    )
    return QualityModel(tuple(round(math.log(ratio), 4) for ratio in ratios))


def sample_trusted_documents(
    docs: DataFrame, approved_df: DataFrame, max_documents: int = 50_000
) -> DataFrame:
    """Return the ``docs`` whose ``doc_id`` is in ``approved_df``, or a deterministic sample of them.

    At most ``max_documents`` ids are broadcast, which avoids shuffling the corpus.
    """
    ids_df = approved_df.select("doc_id").dropna().distinct()
    sampled_ids_df = ids_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    return docs.join(F.broadcast(sampled_ids_df), "doc_id", "left_semi")


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_score: float = -0.2,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Compute quality metrics and filter flags from each row's ``text``, regardless of id or length.

    Adds these columns, overwriting input columns with the same names:

    - ``n_words`` and ``word_chars``: the word count and the number of code points in those words.
    - ``n_symbols``: the number of characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by 8-grams that repeat within the text.
    - ``base_failed``: whether there are too few words or too high a share of repeated words.
    - ``kept``: whether the base rules pass and the model's ``score`` is at least ``min_score``.

    Null or empty text has all counts 0 and fails. Duplicate rows get identical results, the score
    threshold is inclusive, and empty input returns no rows.

    Text typical of the corpus scores about 0, so the default threshold rejects only text that is
    clearly less similar to the trusted text than the corpus as a whole.
    """
    text, words = F.col("text"), F.col("words")
    packed_df = with_packed_row(
        docs,
        text=text_or_empty(),
        words=F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics_df = with_columns_computed_once(
        packed_df, **counts, score=model.score(text)
    )

    counts, score = {name: F.col(name).cast("long") for name in counts}, F.col("score")
    n_words = counts["n_words"]
    n_repeat_words = counts["n_repeat_words"]
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return unpack_row(
        metrics_df,
        **counts,
        base_failed=failed,
        kept=~failed & (score >= min_score),
        score=score,
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    ngrams_df = with_columns_computed_once(
        docs.select("text"), ngrams=_ngram_hashes(text_or_empty())
    )
    ngrams_df = ngrams_df.select(F.explode("ngrams").alias("ngram"))
    counts = dict(
        ngrams_df.groupBy(_hash_bucket(F.col("ngram"), buckets)).count().collect()
    )
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _hash_bucket(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, F.lit(buckets)).cast("int")


def _ngram_hashes(text: Column) -> Column:
    unigrams = _hash_items(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0))
    return let(
        unigrams, lambda hashes: F.concat(hashes, _combine_window_hashes(hashes, 1))
    )


def _hash_items(items: Column) -> Column:
    return F.transform(items, lambda item: F.xxhash64(item))


def _combine_window_hashes(hashes: Column, width: int) -> Column:
    """Combine the hashes of all ``width``-item sliding windows into those for twice the width."""
    n_windows = F.greatest(F.size(hashes) - width, F.lit(0))
    halves = F.slice(hashes, 1, n_windows), F.slice(hashes, width + 1, n_windows)
    return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(_find_repeated_window_starts(hashes), _count_covered_words)
        )

    return let(_window_hashes(words, REPEAT_WINDOW), count_from_hashes)


def _window_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash per sliding window of ``width`` words, which must be a power of two."""
    if width == 1:
        return _hash_items(words)
    return let(
        _window_hashes(words, width // 2),
        lambda hashes: _combine_window_hashes(hashes, width // 2),
    )


def _find_repeated_window_starts(hashes: Column) -> Column:
    """Return the start positions of windows that occur more than once, in ascending order."""

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, index: (
                window["hash"] == F.get(sorted_windows, index - 1)["hash"]
            )
            | (window["hash"] == F.get(sorted_windows, index + 1)["hash"]),
        )

    indexed_windows = F.transform(
        hashes, lambda value, start: F.struct(value.alias("hash"), start.alias("start"))
    )
    return F.sort_array(let(F.sort_array(indexed_windows), find_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be in ascending order."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
