"""Load a SentencePiece model into the lookup tables used by the lattice and the decoder."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

from quietmerge.llm.piece_words import SPACE_MARK

# Words in the lattice must be shorter than this, because merge costs encode a position below it.
MAX_POSITIONS = 256


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model with byte fallback and no normalization other than a leading space.

    Attributes:
        serialized: The contents of the model file.
        is_bpe: True for a BPE model, false for a unigram model.
        pieces: Mapping from each text piece to its token id.
        costs: The costs that each piece adds to a path, indexed by id; see ``lattice``.
        spellings: The decoded bytes of each piece, indexed by id.
        first_byte_id: The token id of byte 0. The other byte ids follow consecutively.
    """

    serialized: bytes
    is_bpe: bool
    pieces: dict[str, int]
    costs: list[list[float]]
    spellings: list[bytes]
    first_byte_id: int

    @staticmethod
    def load(path: str | Path) -> PieceModel:
        """Load a model file, raising ``ValueError`` if the model is unsupported."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        ids = range(processor.get_piece_size())
        pieces = {
            processor.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
            for token_id in ids
            if not (
                processor.is_byte(token_id)
                or processor.is_control(token_id)
                or processor.is_unknown(token_id)
            )
        }
        first_byte_id = processor.piece_to_id("<0x00>")
        probe = (
            "  \N{FULLWIDTH LATIN CAPITAL LETTER A} e\N{COMBINING ACUTE ACCENT}\t\x01 "
        )
        if (
            not processor.is_byte(first_byte_id)
            or processor.normalize(probe).replace(SPACE_MARK, " ") != f" {probe}"
            or any(" " in piece.lstrip(" ") for piece in pieces)
        ):
            raise ValueError(
                f"{path} rewrites text, lacks byte pieces or has pieces across words"
            )

        is_bpe = not _supports_nbest(processor)
        scores = {
            piece: processor.get_score(token_id) for piece, token_id in pieces.items()
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        costs: list[list[float]] = [[] for _ in ids]
        token_bytes = [processor.decode([token_id]).encode() for token_id in ids]
        token_bytes[first_byte_id : first_byte_id + 256] = [
            bytes([value]) for value in range(256)
        ]
        for piece, token_id in pieces.items():
            costs[token_id] = _merges(piece, ranks) if is_bpe else [-scores[piece]]
            token_bytes[token_id] = piece.encode()
        reachable_pieces = {
            piece: token_id
            for piece, token_id in pieces.items()
            if len(piece) < 2 or costs[token_id]
        }
        return PieceModel(
            serialized, is_bpe, reachable_pieces, costs, token_bytes, first_byte_id
        )


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _merges(piece: str, ranks: dict[str, int]) -> list[float]:
    """Return a piece's BPE merges, each encoding rank and position; empty if it is unreachable."""
    boundaries = list(range(len(piece) + 1))
    merge_costs = []
    while len(boundaries) > 2:
        candidates = [
            (ranks[piece[start:stop]] * MAX_POSITIONS + start, index)
            for index, (start, stop) in enumerate(zip(boundaries, boundaries[2:]), 1)
            if piece[start:stop] in ranks
        ]
        if not candidates:
            return []
        merge_cost, index = min(candidates)
        merge_costs.append(merge_cost)
        del boundaries[index]
    return merge_costs
