"""Tests for deduplicating lines, paragraphs and passages while keeping the first occurrence."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from quietmerge.llm import queries
from quietmerge.llm.passages import drop_repeated_passages
from tests.llm.corpora import by_id, make_corpus, make_text
from tests.support import assert_rows, make_df


def test_compares_normalized_lines_and_reports_code_point_offsets():
    docs = make_corpus(
        ["Hello, World!\n---\nown", "😀 é\n  hello world\n---\nOWN.\nnew\nnew"]
    )

    assert_rows(
        drop_repeated_passages(docs, wrap_words=None, min_words=1),
        (0, "Hello, World!\n---\nown", [], 0),
        (1, "😀 é\n---\nnew\n", [(4, 18), (22, 27), (31, 34)], 22),
    )


def test_line_deduplication_matches_python_reference():
    rng = Random(2)
    lines = [make_text(3, index) + "\n" for index in range(150)]
    lines_per_doc = [[lines[0], *rng.choices(lines, k=5)] for _ in range(60)]
    seen: set[str] = set()
    expected = []
    for doc_lines in lines_per_doc:
        expected.append(
            "".join(line for line in dict.fromkeys(doc_lines) if line not in seen)
        )
        seen.update(doc_lines)

    result = drop_repeated_passages(
        make_corpus(map("".join, lines_per_doc)), wrap_words=None, min_words=1
    )

    assert by_id(result, "text") == expected


def test_keeps_duplicate_paragraph_in_document_with_lowest_rank():
    docs = make_df(
        "doc_id long, text string, year int",
        (1, "one\ntwo\n\none", 2020),
        (2, "one two\n\nfour", 2010),
        (3, "four", 2010),
    )

    result = drop_repeated_passages(
        docs, unit="paragraph", wrap_words=None, min_words=1, rank=F.col("year")
    )

    assert by_id(result, "text") == ["one", "one two\n\nfour", ""]


def test_detects_duplicate_50_word_passages_within_lines():
    passages = [make_text(50, index) for index in range(40)]
    texts = [
        f"{make_text(index % 23, ('before', index))} {passage} {make_text(index % 7, ('after', index))}"
        for index, passage in enumerate(2 * passages)
    ]

    removed_spans = by_id(drop_repeated_passages(make_corpus(texts)), "removed")

    assert removed_spans[:40] == [[]] * 40
    for text, passage, (span,) in zip(
        texts[40:], passages, removed_spans[40:], strict=True
    ):
        assert text[span.start : span.stop].strip() in passage


def test_keeps_short_duplicates_unless_combined_length_reaches_min_words():
    lines = [make_text(8, index) for index in range(3)]
    texts = [
        "\n".join(lines),
        f"{lines[1]}\n{make_text(30, 'own')}",
        "\n\n".join(reversed(lines)),
    ]

    assert by_id(drop_repeated_passages(make_corpus(texts)), "text") == [*texts[:2], ""]


def test_removes_frequent_short_lines_and_counts_duplicate_rows_once():
    bodies = [make_text(30, index) + "\n" for index in range(6)]
    texts = [body + "Follow us" for body in bodies[:4]] + [
        body + "Yes" for body in bodies[4:]
    ]
    docs = make_df("doc_id long, text string", *enumerate(texts), *[(5, texts[5])] * 3)

    result = drop_repeated_passages(docs)

    assert by_id(result, "text") == [texts[0], *bodies[1:4], texts[4], *[texts[5]] * 4]


def test_query_keeps_only_first_occurrence_of_line(spark, folder):
    texts = ["one\nsaid twice", "two\nSaid twice!\nthree"]
    make_corpus(texts).write.parquet(f"{folder}/documents.parquet")

    assert by_id(queries.repeated_passages(spark, folder), "text") == [
        texts[0],
        "two\nthree",
    ]


def test_query_spans_account_for_all_removed_text(spark, tables):
    originals = by_id(queries.read_texts(spark, tables), "text")

    rows = sorted(queries.repeated_passages(spark, tables).collect())

    assert 0 < sum(bool(row.removed) for row in rows) < len(rows) / 2
    for text, row in zip(originals, rows, strict=True):
        for start, stop in reversed(row.removed):
            text = text[:start] + text[stop:]
        assert text == row.text
