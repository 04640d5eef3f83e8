"""Tests for the base quality rules and log-likelihood ratio scoring."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from quietmerge.llm import queries, queries_sql
from quietmerge.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    sample_trusted_documents,
)
from tests.llm.corpora import by_id, make_corpus, make_text
from tests.support import assert_rows, make_df, connect_duckdb, get_physical_plan

NEUTRAL_MODEL = QualityModel((0.0,))
COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def test_counts_match_hand_computed_values():
    phrase = "a b c d e f g h"
    docs = make_corpus(
        [
            f"{phrase} x {phrase}",
            "é😀 #<>\n\n \né😀 #<>\n \né😀 #<> ",
            "a\xa0b\x0bc",
            "w " * 9,
        ]
    )

    assert_rows(
        score_quality(docs, NEUTRAL_MODEL).select(COUNT_COLUMNS),
        (0, 17, 17, 0, 0, 16, True),
        (1, 6, 15, 9, 1, 0, True),
        (2, 2, 4, 0, 0, 0, True),
        (3, 9, 9, 0, 0, 9, True),
    )


def test_base_rules_at_threshold_boundaries():
    phrase = make_text(9, "run")
    repetitive_texts = [
        f"{phrase} {make_text(gap, 'between')} {phrase}" for gap in (42, 41)
    ]

    scored_df = score_quality(
        make_corpus([make_text(20, 0), make_text(19, 0), *repetitive_texts]),
        NEUTRAL_MODEL,
        min_score=0.0,
    )

    assert by_id(scored_df, "kept") == [True, False, True, False]


def test_counts_match_reference_sql_on_repetitive_texts(folder):
    rng = Random(1)
    fragments = ["a ", "b ", "a\n", "é*\t", "\r\n"]
    texts = [
        "".join(rng.choices(fragments, [9, 4, 2, 1, 1], k=count))
        for count in range(150)
    ]
    docs = make_corpus([None, *texts])
    docs.toPandas().to_parquet(f"{folder}/documents.parquet")

    expected = (
        connect_duckdb(Path(folder)).execute(queries_sql.QUALITY_COUNTS).fetchall()
    )

    assert_rows(score_quality(docs, NEUTRAL_MODEL).select(COUNT_COLUMNS), *expected)


def test_query_counts_match_reference_sql_without_python_udfs_or_shuffles(
    spark, tables
):
    result = queries.document_quality(spark, tables)

    expected = (
        connect_duckdb(Path(tables)).execute(queries_sql.QUALITY_COUNTS).fetchall()
    )
    assert_rows(result.select(COUNT_COLUMNS), *expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams():
    texts = ["the cat sat", "the cat ran", "buy $$$ buy $$$ now", "sat"]
    ngrams = [[*text.split(), *pairwise(text.split())] for text in texts]
    trusted_counts = Counter(ngrams[0] + ngrams[1])
    raw_counts = Counter(sum(ngrams, []))
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log((trusted_counts[ngram] + 1) / (scale * raw_counts[ngram] + 1))
        for ngram in raw_counts
    }

    model = fit_quality_model(make_corpus(texts[:2]), make_corpus(texts), prior=1)

    expected = [
        sum(map(log_ratios.get, doc_ngrams)) / len(doc_ngrams) for doc_ngrams in ngrams
    ]
    assert by_id(score_quality(make_corpus(texts), model), "score") == pytest.approx(
        expected, abs=1e-4
    )


def test_model_is_neutral_without_trusted_documents():
    assert set(
        fit_quality_model(make_corpus([]), make_corpus(["some words"])).log_ratios
    ) == {0.0}


def test_trusted_sample_respects_max_documents():
    approved_df = make_df("doc_id long", (None,), (1,), (1,), (2,), (3,), (4,))

    sampled_texts = by_id(
        sample_trusted_documents(make_corpus("abcdef"), approved_df, max_documents=3),
        "text",
    )

    assert len(sampled_texts) == 3 and set(sampled_texts) < set("bcde")


def test_predicts_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    docs = queries.read_texts(spark, folder)
    labels_df = queries.read_table(spark, folder, "labels")
    trusted_df = sample_trusted_documents(
        docs, labels_df.where("quality = 1 AND doc_id % 2 = 0")
    )

    scored_df = score_quality(docs, fit_quality_model(trusted_df, docs)).where(
        "NOT base_failed"
    )

    held_out_df = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").select(
        "quality", "kept"
    )
    confusion_matrix = Counter(map(tuple, held_out_df.collect()))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.15 * confusion_matrix[0, False]
