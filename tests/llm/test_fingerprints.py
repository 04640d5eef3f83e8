"""Tests that fingerprints depend only on their own text and that similarity tracks text overlap."""

from __future__ import annotations

import base64
import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quietmerge.llm.fingerprints import (
    FILTER_BITS,
    ENTROPY_LEVELS,
    MIN_ENTROPY_LEVEL,
    WINDOW_SIZE,
    entropy_levels,
    fingerprint_documents,
    fit_entropy_ranking,
    fingerprint_similarity,
)
from tests.llm.corpora import by_id, make_corpus, make_text
from tests.support import make_df


@pytest.fixture(scope="module")
def rarity():
    return fit_entropy_ranking(
        make_corpus(make_text(2000, index) for index in range(5))
    )


def compute_similarities(ranking, *pairs) -> list[float]:
    pairs_df = make_df(
        "doc_id long, a string, b string", *((i, *pair) for i, pair in enumerate(pairs))
    )
    score = fingerprint_similarity(
        ranking.fingerprint(F.col("a")), ranking.fingerprint(F.col("b"))
    )
    return by_id(pairs_df.withColumn("score", score), "score")


def test_rolling_entropy_matches_per_window_entropy():
    data = bytes(Random(5).choices(range(20), k=300)) + bytes(50) + bytes(range(100))
    histograms = [
        Counter(data[start : start + WINDOW_SIZE])
        for start in range(len(data) - WINDOW_SIZE + 1)
    ]
    distributions = [
        [count / WINDOW_SIZE for count in histogram.values()]
        for histogram in histograms
    ]
    entropies = [
        -sum(p * math.log(p, WINDOW_SIZE) for p in probs) for probs in distributions
    ]

    levels = entropy_levels(np.frombuffer(data, np.uint8))

    assert levels / (ENTROPY_LEVELS - 1) == pytest.approx(entropies, abs=0.0011)


def test_entropy_levels_are_ranked_by_corpus_frequency():
    texts = [make_text(count, count) for count in (0, 2, 30, 20_000, 7)]
    byte_arrays = [
        np.frombuffer(text.encode(), np.uint8)
        for text in texts
        if len(text) >= WINDOW_SIZE
    ]
    counts = Counter(np.concatenate(list(map(entropy_levels, byte_arrays))).tolist())

    ranks = fit_entropy_ranking(make_corpus(texts).coalesce(1)).ranks

    valid_levels = range(MIN_ENTROPY_LEVEL, ENTROPY_LEVELS)
    assert sorted(valid_levels, key=ranks.__getitem__) == sorted(
        valid_levels, key=lambda x: (counts[x], -x)
    )
    assert min(ranks[:MIN_ENTROPY_LEVEL]) > max(ranks[MIN_ENTROPY_LEVEL:])


def test_fingerprint_is_independent_of_adjacent_rows(rarity):
    texts = [
        "é",
        "short",
        "",
        make_text(6, 0),
        make_text(25_000, 1),
        "-" * 500,
        make_text(300, 2),
    ]
    docs = make_corpus([*texts, make_text(77, 3), *reversed(texts)]).coalesce(1)

    fingerprints = by_id(fingerprint_documents(docs, rarity), "fingerprint")

    assert fingerprints[:7] == fingerprints[:7:-1] and len(set(fingerprints)) == 8
    assert len(base64.b64decode(fingerprints[4])) * 8 > 20 * FILTER_BITS


@pytest.mark.parametrize("length", [200, 8000])
def test_similarity_decreases_as_overlap_shrinks(rarity, length):
    text = make_text(length, "text")
    other = make_text(length, "other")
    prefix_lengths = [len(text) * quarters // 4 for quarters in (4, 3, 2, 0)]
    variants = [
        text[:n_shared] + other[: len(text) - n_shared] for n_shared in prefix_lengths
    ]

    identical, three_quarters, half, disjoint = compute_similarities(
        rarity, *((text, variant) for variant in variants)
    )

    assert identical == 1 > three_quarters > half + 0.1 > 0.35 and disjoint < 0.02


def test_similarity_is_symmetric_shift_tolerant_and_defined_for_empty_texts(rarity):
    text = make_text(3000, "text")
    shifted = f"{make_text(11, 'new')} {text}"
    pairs = (text, shifted), (shifted, text), (None, ""), ("", text)

    forward, backward, *empty_scores = compute_similarities(rarity, *pairs)

    assert (
        forward == pytest.approx(backward) and forward > 0.9 and empty_scores == [1, 0]
    )
