"""Tests for source mixing: token targets, min-cost flow allocation and document sampling."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quietmerge.errors import LimitError
from quietmerge.llm import mixing, queries
from quietmerge.llm.mixing import mix_sources
from quietmerge.llm.quotas import compute_capped_targets, allocate_tokens
from tests.llm.corpora import by_id
from tests.support import assert_rows, make_df

TAG_COMBINATIONS = [("a",), ("a", "b"), ("b", None), (None,)]
TAGGED_SCHEMA = "doc_id long, text string, tags array<string>, tokens long"


def mix_by_tags(docs, weights, **options):
    return mix_sources(
        docs, weights, sources=F.col("tags"), size=F.col("tokens"), **options
    )


def test_excess_from_capped_sources_is_redistributed_iteratively():
    sizes = {"tiny": 10, "small": 100, "large": 890, "unwanted": 50}

    targets = compute_capped_targets(
        sizes, {"tiny": 3, "small": 1, "large": 1}, 1000, max_repeats=3
    )

    assert targets == {"tiny": 30, "small": 300, "large": 670, "unwanted": 0}


@settings(max_examples=60, deadline=None)
@given(st.tuples(*[st.integers(0, 2)] * 4), st.tuples(*[st.integers(0, 4)] * 3))
def test_allocation_is_min_cost_max_flow(pattern_sizes, source_quotas):
    sizes = dict(zip(TAG_COMBINATIONS, pattern_sizes, strict=True))
    quotas = dict(zip(["a", "b", None], source_quotas, strict=True))

    def score_flows(flows: list[Counter]) -> tuple[int, float]:
        allocated = sum(flows, Counter())
        if any(count > 2 * sizes[pattern] for pattern, count in allocated.items()):
            return -1, 0
        return allocated.total(), -sum(
            n * (n + 1) / sizes[pattern] for pattern, n in allocated.items()
        )

    def enumerate_allocations(source) -> list[Counter]:
        patterns = [pattern for pattern in TAG_COMBINATIONS if source in pattern]
        amounts = product(range(quotas[source] + 1), repeat=len(patterns))
        return [
            Counter(dict(zip(patterns, x))) for x in amounts if sum(x) <= quotas[source]
        ]

    flows = allocate_tokens(sizes, quotas, max_repeats=2)

    assert all(flows[source] in enumerate_allocations(source) for source in quotas)
    assert score_flows(flows.values()) == max(
        map(score_flows, product(*map(enumerate_allocations, quotas)))
    )


def test_multi_source_documents_are_allocated_to_minimize_repeats():
    tags = [["web"]] * 40 + [["web", "science", "web"]] * 20 + [["science"]] * 10
    docs = make_df(
        TAGGED_SCHEMA,
        *((index, "", doc_tags, 10) for index, doc_tags in enumerate(tags)),
    )

    mix = mix_by_tags(docs, {"web": 1, "science": 3}, budget=800)

    rows = sorted(mix.rows.collect())
    assert_rows(mix.sources, ("web", 600, 200.0, 200), ("science", 300, 600.0, 600))
    assert Counter(row.copies for row in rows[:40]) == {0: 20, 1: 20}
    assert [row.credits for row in rows[40:]] == [[("science", 2)]] * 30
    assert mix.documents().count() == 80


def test_splits_pattern_across_sources_and_treats_empty_tags_as_null():
    rows = [(index, "", ["a", "b"], 1) for index in range(100)]
    docs = make_df(
        TAGGED_SCHEMA,
        *rows,
        (100, "", None, 5),
        (101, "", [], None),
        (102, "", [None], 5),
    )

    mix = mix_by_tags(docs, {"a": 3, "b": 12, None: 1}, budget=160)

    credits_df = mix.rows.select("size", F.inline("credits"))
    source_totals_df = credits_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies"))
    )
    assert_rows(source_totals_df, ("a", 30), ("b", 120), (None, 10))
    assert Counter(by_id(mix.rows, "copies")[:100]) == {1: 50, 2: 50}


def test_sampling_depends_on_seed_not_partitioning(monkeypatch):
    docs = make_df(
        TAGGED_SCHEMA, *((index, "", ["a"], 1 + index % 9) for index in range(300))
    )

    def sample_copy_counts(df, seed):
        return by_id(mix_by_tags(df, {"a": 1}, budget=500, seed=seed).rows, "copies")

    baseline = sample_copy_counts(docs, seed=1)
    monkeypatch.setattr(mixing, "PREFIX_BITS", (0, 2, mixing.DRAW_BITS))
    assert (
        baseline
        == sample_copy_counts(docs.repartition(5), seed=1)
        != sample_copy_counts(docs, seed=2)
    )


def test_too_many_patterns_raises_limit_error(monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)

    with pytest.raises(LimitError):
        mix_by_tags(make_df(TAGGED_SCHEMA, (1, "", ["a"], 1), (2, "", ["b"], 1)), {})


def test_query_meets_targets_within_half_of_largest_document(spark, tables):
    by_source = queries.source_mix(spark, tables).groupBy(
        "source", "source_size", "target"
    )

    totals = by_source.agg(
        F.sum("size"), F.sum("taken"), F.max("size"), F.max("copies")
    ).collect()

    assert sum(row.target for row in totals) == pytest.approx(
        sum(row.source_size for row in totals)
    )
    for (
        _,
        source_size,
        target,
        total_size,
        sampled_size,
        max_size,
        max_copies,
    ) in totals:
        assert (
            total_size == source_size
            and max_copies <= 3
            and abs(sampled_size - target) <= max_size / 2 + 1
        )
