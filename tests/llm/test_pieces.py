"""Tests that lattice tokenization matches the SentencePiece library and decoding round-trips."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quietmerge.llm import lattice, queries
from quietmerge.llm.lattice import segment_words
from quietmerge.llm.piece_encoding import decode_pieces, encode_pieces
from quietmerge.llm.piece_model import PieceModel
from tests.llm.corpora import by_id, make_corpus, words
from tests.support import make_df, get_physical_plan

# Serialized protobuf fields that override a model file's settings when appended to it.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACES_PROTO = b"\x1a\x02\x20\x01"


def make_edge_case_texts(model: PieceModel) -> list[str]:
    rng, pieces = Random(7), list(model.pieces)
    characters = [*"aaabe  ..-=\n\r\t09é́ß中😀𓀀\x00\U0010ffff", "<s>", "<0x41>"]
    return [
        *("".join(rng.choices(pieces, k=30)) for _ in range(300)),
        *("".join(rng.choices(characters, k=40)) for _ in range(300)),
        *(
            f"{'a' * count}{' ' * count}b{'-' * count}{' ' * count}"
            for count in range(1, 70)
        ),
        *("".join(words(60, 0))[:count] + " " * count for count in range(250, 260)),
    ]


@pytest.mark.parametrize("max_frequent", [0, 100, 100_000])
def test_token_ids_match_sentencepiece_for_any_broadcast_size(
    piece_model, max_frequent
):
    texts = make_edge_case_texts(piece_model)

    encoded_df = encode_pieces(
        make_corpus(texts), piece_model, max_frequent=max_frequent
    )

    rows = sorted(
        encoded_df.withColumn(
            "decoded", decode_pieces(F.col("ids"), piece_model)
        ).collect()
    )
    reference = SentencePieceProcessor(model_proto=piece_model.serialized)
    assert [row.ids for row in rows] == reference.encode(texts)
    assert [row.decoded for row in rows] == texts


def test_unigram_path_scores_match_sentencepiece(piece_model, folder):
    path = Path(folder, "unigram.model")
    path.write_bytes(piece_model.serialized + UNIGRAM_MODEL_PROTO)
    reference = SentencePieceProcessor(model_file=str(path))
    model = PieceModel.load(path)
    words_df = make_df("word string", *((f" {word}",) for word in set(words(500, 0))))

    segmented_df = segment_words(words_df, model)

    assert not model.is_bpe and "EvalPython" not in get_physical_plan(segmented_df)
    for word, ids in segmented_df.collect():
        reference_ids = reference.encode(word.strip())
        assert reference.decode(ids) == word.strip()
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference_ids)
        )


def test_model_is_not_embedded_in_plan_or_rows(piece_model):
    plan = get_physical_plan(
        segment_words(make_df("word string", ["word"]), piece_model)
    )

    assert (
        len(plan) < 10_000 and "Project" not in plan.partition("ObjectHashAggregate")[0]
    )


def test_lattice_edges_do_not_split_guaranteed_merge(piece_model, monkeypatch):
    pairs = {
        piece: index for piece, index in piece_model.pieces.items() if len(piece) == 2
    }
    first_merged = min(pairs, key=lambda pair: piece_model.costs[pairs[pair]])
    monkeypatch.setattr(lattice, "_best_path", lambda edges, *_: edges)
    monkeypatch.setattr(
        lattice, "_ids", lambda path, _: F.transform(path, lattice._edge_stop)
    )

    end_offsets = (
        segment_words(make_df("word string", [f"7{first_merged}7"]), piece_model)
        .first()
        .ids
    )

    assert set(end_offsets) == {1, 3, 4}


def test_rejects_model_that_normalizes_text(piece_model, folder):
    path = Path(folder, "squeezing.model")
    path.write_bytes(piece_model.serialized + REMOVE_EXTRA_WHITESPACES_PROTO)

    with pytest.raises(ValueError, match="rewrites text"):
        PieceModel.load(path)


def test_decoding_handles_null_control_and_invalid_ids(piece_model):
    the_id = piece_model.pieces[" the"]
    invalid_byte_id = piece_model.first_byte_id + 0xFF
    id_lists = [None, [], [1, the_id, None, the_id, 2], [invalid_byte_id], [-1, 10**6]]
    ids_df = make_df("doc_id long, ids array<int>", *enumerate(id_lists))

    decoded_df = ids_df.withColumn("text", decode_pieces(F.col("ids"), piece_model))

    assert by_id(decoded_df, "text") == ["", "", "the the", "�", "��"]


def test_query_matches_sentencepiece(spark, tables, piece_model):
    texts = by_id(queries.read_texts(spark, tables), "text")

    rows = sorted(queries.piece_ids(spark, tables).collect())

    reference = SentencePieceProcessor(model_proto=piece_model.serialized)
    assert [row.ids for row in rows] == reference.encode(texts)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
