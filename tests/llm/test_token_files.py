"""Tests that token files store the reference tokenizer's IDs in order and round-trip without loss."""

from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from quietmerge.llm import queries, text_encoder
from quietmerge.llm.text_encoder import TextEncoder
from quietmerge.llm.token_files import list_shards, read_token_files, write_token_files
from quietmerge.llm.workers import resolve_tokenizer_path
from tests.llm.corpora import by_id, make_corpus, make_text
from tests.support import assert_rows, make_df

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = TextEncoder(TOKENIZER_PATH.read_text(encoding="utf-8"), 0)
TEXT_FRAGMENTS = [
    *"ab Z9.,'\n\t\r\x1c\x85\xa0\u2028\u3000é😀",
    "'s",
    "  ",
    "the",
    "...",
    "<|endoftext|>",
]


def reference_token_ids(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join))
def test_per_word_encoding_matches_full_text_encoding(text):
    assert np.frombuffer(
        ENCODER.encode(text), ENCODER.dtype
    ).tolist() == reference_token_ids(text)


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(text_encoder, "MAX_REMEMBERED", 16)
    encoder = TextEncoder(TOKENIZER_PATH.read_text(encoding="utf-8"), 0)
    text = make_text(200, 0)

    assert np.frombuffer(
        encoder.encode(text), encoder.dtype
    ).tolist() == reference_token_ids(text)
    assert len(encoder) <= 16


def test_supports_word_bpe_tokenizer_and_32_bit_ids(spark, folder):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Hello,  World.\nAgain"

    write_token_files(make_corpus([text]), folder, path, end_id=70_000)

    ids = np.frombuffer(read_token_files(spark, folder).first().ids, "<u4").tolist()
    assert ids == [
        *reference_token_ids(text, Tokenizer.from_file(str(path)))[:-1],
        70_000,
    ]


def test_shards_are_flat_arrays_ordered_by_doc_id(spark, folder):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (3, "twice"),
        (3, "twice"),
        (4, make_text(50_000, 0)),
    ]
    rows += [(10**12 + index, make_text(index, index)) for index in range(30)]
    docs = make_df(
        "doc_id long, text string, start int", *((*row, 7) for row in reversed(rows))
    )
    expected = [reference_token_ids(text) for _, text in rows]
    expected_offsets = [0, *accumulate(map(len, expected))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(docs, folder, TOKENIZER_PATH, 0)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Simulate an orphaned file left by a failed task attempt.
    Path(folder, "shard-000000-failed.bin").write_bytes(b"broken")

    shards = list_shards(spark, folder).orderBy("shard").collect()

    token_arrays = [
        np.memmap(f"{folder}/{shard.name}.bin", "<u2", "r") for shard in shards
    ]
    offsets = [
        shard.base + np.fromfile(f"{folder}/{shard.name}.idx", "<u8")[:-1]
        for shard in shards
    ]
    assert len(shards) > 1
    assert np.concatenate(token_arrays).tolist() == sum(expected, [])
    assert np.concatenate(offsets).tolist() == expected_offsets[:-1]
    assert_rows(
        read_token_files(spark, folder),
        *(
            (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
            for (doc_id, _), start, ids in zip(rows, expected_offsets, expected)
        ),
    )


def test_empty_input_writes_no_shards_and_existing_output_raises(spark, folder):
    write_token_files(make_corpus([]), folder, TOKENIZER_PATH, 0)

    assert_rows(read_token_files(spark, folder))
    with pytest.raises(AnalysisException):
        write_token_files(make_corpus(["text"]), folder, TOKENIZER_PATH, 0)


def test_query_reports_offset_and_checksum_per_document(spark, tables):
    expected = [
        reference_token_ids(text)
        for text in by_id(queries.read_texts(spark, tables), "text")
    ]

    rows = sorted(queries.token_file_checksums(spark, tables).collect())

    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    assert [row.ids_crc32 for row in rows] == [
        zlib.crc32(np.array(ids, "<u4")) for ids in expected
    ]
