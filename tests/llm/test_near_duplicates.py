"""Tests that the similarity join finds the same pairs and connected components as brute force."""

from __future__ import annotations

from itertools import combinations
from pathlib import Path
from random import Random

import pytest

from quietmerge.llm import queries, queries_sql, region_join
from quietmerge.llm.near_duplicates import group_near_duplicates, similar_pairs
from tests.llm.corpora import (
    by_id,
    make_corpus,
    replace_words,
    make_text,
    smallest_reachable,
    words,
)
from tests.support import assert_rows, connect_duckdb


def brute_force_similar_pairs(
    texts: list[str], width: int, percent: int
) -> list[tuple[int, int, float]]:
    tokenized = [text.split() for text in texts]
    shingle_sets = [
        {tuple(x[i : i + width]) for i in range(max(len(x) - width + 1, 1))}
        for x in tokenized
    ]
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(a & b) >= percent * len(a | b)
    ]


def make_edge_case_texts() -> list[str]:
    """Build a near-threshold cluster, successive edits, a long chain, templated texts and singletons."""
    rng = Random(6)
    texts = [
        replace_words(make_text(120, "crowd"), index % 4, index) for index in range(120)
    ]
    variants = [make_text(70, ("family", index)) for index in range(4)]
    for index in range(130):
        variants.append(
            replace_words(rng.choice(variants), rng.randint(1, 2), ("drift", index))
        )
    chain_words = words(400, "ribbon")
    texts += variants + [
        " ".join(chain_words[start : start + 64]) for start in range(0, 300, 5)
    ]
    texts += [
        f"{make_text(50, 'template')} {make_text(index % 14, index)}"
        for index in range(60)
    ]
    texts = list(
        dict.fromkeys(texts + [make_text(count, count) for count in range(1, 30)])
    )
    rng.shuffle(texts)
    return texts


def test_known_shingle_sets_and_inclusive_threshold():
    texts = [
        "a b c d e f g h i",
        "A B\tC\nd  e f g h",
        "a b c d e f g",
        "Ä x",
        "ä x",
        "ä X ",
        "x ä",
        "y y y y y y y",
        "y y y y y",
        "y y y y",
    ]

    result = group_near_duplicates(make_corpus(texts))

    assert by_id(result, "n_shingles") == [5, 4, 3, 1, 1, 1, 1, 1, 1, 1]
    assert by_id(result, "component_id") == [0, 0, 2, 3, 4, 4, 6, 7, 7, 9]
    assert_rows(
        similar_pairs(make_corpus(texts)), (0, 1, 0.8), (4, 5, 1.0), (7, 8, 1.0)
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 90), (8, 60)])
def test_components_match_brute_force(width, percent):
    texts = make_edge_case_texts() + [make_text(120, "crowd")] * 150
    edges = [pair[:2] for pair in brute_force_similar_pairs(texts, width, percent)]

    result = group_near_duplicates(make_corpus(texts), width=width, percent=percent)

    expected = smallest_reachable(range(len(texts)), edges)
    assert by_id(result, "component_id") == list(expected.values())


def test_built_in_implementation_matches_brute_force(monkeypatch):
    monkeypatch.setattr(region_join, "TILE_SETS", 30)
    texts = [
        *make_edge_case_texts(),
        "Ä x",
        "ä x",
        "ä\tX ",
        "x ä",
        "y " * 7,
        "y " * 5,
        "y " * 4,
    ]
    ascii_lowercased = [text.encode().lower().decode() for text in texts]
    edges = [pair[:2] for pair in brute_force_similar_pairs(ascii_lowercased, 5, 80)]

    result = group_near_duplicates(make_corpus([*texts, "", " ", None]), built_in=True)

    expected = smallest_reachable(range(len(texts) + 3), edges)
    assert by_id(result, "component_id") == list(expected.values())
    assert by_id(result, "n_shingles")[-10:] == [1] * 7 + [0] * 3


def test_tiling_regions_preserves_all_pairs(monkeypatch):
    monkeypatch.setattr(region_join, "TILE_SETS", 30)
    texts = make_edge_case_texts()

    assert_rows(
        similar_pairs(make_corpus(texts)), *brute_force_similar_pairs(texts, 5, 80)
    )


def test_rejects_threshold_of_50_percent():
    with pytest.raises(ValueError, match="above 50"):
        group_near_duplicates(make_corpus(["text"]), percent=50)


def test_query_matches_reference_sql(spark, tables):
    expected = (
        connect_duckdb(Path(tables))
        .execute(queries_sql.NEAR_DUPLICATE_GROUPS)
        .fetchall()
    )

    assert_rows(queries.near_duplicate_groups(spark, tables), *expected)
