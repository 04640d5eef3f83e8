"""Tests for how operators and stages handle nulls, duplicates, long texts and column name collisions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from quietmerge.llm.fingerprints import fingerprint_documents
from quietmerge.llm.fuzzy_lines import drop_fuzzy_lines
from quietmerge.llm.licenses import scan_licenses
from quietmerge.llm.main_text import extract_main_text
from quietmerge.llm.mixing import mix_sources
from quietmerge.llm.near_duplicates import group_near_duplicates
from quietmerge.llm.passages import drop_repeated_passages
from quietmerge.llm.piece_encoding import encode_pieces
from quietmerge.llm.quality import fit_quality_model, score_quality
from quietmerge.llm.queries import rotating_weights
from tests.llm.corpora import make_text
from tests.support import assert_rows, make_df

TEXT = make_text(40, "text")
OTHER = make_text(30, "other")
LONG_TEXT = f"{make_text(30_000, 'long')} {'x' * 100_000}"
SCHEMA = (
    "label string, doc_id long, text string, lang string, source string, n_chars long"
)
ROWS = (
    ("first", 1, TEXT, "en", "a", len(TEXT)),
    ("repeated", 1, TEXT, "en", "a", len(TEXT)),
    ("same id", 1, OTHER, None, None, None),
    ("copy", 2, TEXT, "en", "a", len(TEXT)),
    ("no id", None, TEXT, "en", "a", len(TEXT)),
    ("null", 3, None, None, None, None),
    ("empty", 4, "", "en", "b", 0),
    ("blank", 5, " \n\t\n", "en", "b", 4),
    ("long", 6, LONG_TEXT, "en", "c", len(LONG_TEXT)),
)
# The operators' intermediate column names, plus two names that require escaping.
CONFLICTING_COLUMNS = (
    "row edition words lines line line_no key pattern draw ends units cut set survivors rank "
    "rare_ids col pos count a.b `"
).split()

OPERATORS = {
    "quality": lambda docs, _: score_quality(docs, fit_quality_model(docs, docs)),
    "passages": lambda docs, _: drop_repeated_passages(docs),
    "licenses": lambda docs, _: scan_licenses(docs),
    "lines": lambda docs, _: drop_fuzzy_lines(docs),
    "fingerprints": lambda docs, _: fingerprint_documents(docs),
    "near_duplicates": lambda docs, _: group_near_duplicates(docs),
    "mixing": lambda docs, _: mix_sources(docs, rotating_weights).rows,
    "main_text": lambda docs, _: extract_main_text(
        docs.withColumn("html", F.col("text"))
    ),
    "pieces": encode_pieces,
}

# Maps each operator to an output column and its expected values for selected row labels.
EXPECTED = {
    "quality": (
        "n_words",
        {"no id": 40, "null": 0, "empty": 0, "blank": 0, "long": 30_001},
    ),
    "passages": (
        "n_removed_chars",
        {"first": 0, "same id": 0, "copy": len(TEXT), "no id": 0, "null": 0, "long": 0},
    ),
    "licenses": ("licenses", {"null": [], "empty": [], "long": []}),
    "lines": (
        "n_removed_lines",
        {
            "first": 0,
            "same id": 0,
            "copy": 1,
            "no id": 0,
            "null": 0,
            "blank": 0,
            "long": 0,
        },
    ),
    "fingerprints": ("fingerprint", {"null": "", "empty": ""}),
    "near_duplicates": (
        "component_id",
        {
            "same id": 1,
            "copy": 1,
            "no id": None,
            "null": 3,
            "empty": 4,
            "blank": 5,
            "long": 6,
        },
    ),
    "mixing": (
        "copies",
        {"first": 3, "same id": 3, "no id": 3, "null": 0, "blank": 0, "long": 1},
    ),
    "main_text": (
        "n_chars",
        {"no id": len(TEXT), "null": 0, "blank": 0, "long": len(LONG_TEXT)},
    ),
    "pieces": ("n_tokens", {"null": 0, "empty": 0, "blank": 4}),
}

LABELS_WITH_WORDS = {"first", "repeated", "same id", "copy", "no id", "long"}
ALL_LABELS = {row[0] for row in ROWS}
EXPECTED_RETAINED = {
    "quality_rules": Counter(LABELS_WITH_WORDS),
    "line_dedup": Counter(ALL_LABELS - {"copy"}),
    "near_duplicates": Counter(ALL_LABELS - {"copy"}),
    "source_mix": Counter(dict.fromkeys(LABELS_WITH_WORDS, 3) | {"long": 1}),
    "sentencepiece": Counter(ALL_LABELS),
}


def make_edge_case_documents(*extra_columns: str):
    return make_df(SCHEMA, *ROWS).withColumns(
        {name: F.lit("mine") for name in extra_columns}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(name, piece_model):
    column, expected = EXPECTED[name]

    result = OPERATORS[name](
        make_edge_case_documents(*CONFLICTING_COLUMNS, column.upper()), piece_model
    ).collect()

    rows_by_label = {row.label: row for row in result}
    assert len(result) == len(rows_by_label) == len(ROWS)
    assert {label: rows_by_label[label][column] for label in expected} == expected
    assert rows_by_label["first"][1:] == rows_by_label["repeated"][1:]
    assert {
        row[extra_column] for row in result for extra_column in CONFLICTING_COLUMNS
    } == {"mine"}
    assert rows_by_label["null"].text == ("" if name == "main_text" else None)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(name, piece_model):
    result = OPERATORS[name](make_df(SCHEMA), piece_model)

    assert EXPECTED[name][0] in result.columns
    assert result.collect() == []


def test_operators_support_chaining_filtering_and_projection():
    docs = make_edge_case_documents("extra").where("label != 'long'")

    filtered_df = score_quality(
        scan_licenses(docs), fit_quality_model(docs, docs)
    ).where("kept")
    mixed_df = (
        mix_sources(filtered_df, {"a": 1}, budget=160)
        .documents()
        .where("size(licenses) = 0")
    )

    assert_rows(mixed_df.select("lang", "source", "n_words"), *[("en", "a", 40)] * 4)
