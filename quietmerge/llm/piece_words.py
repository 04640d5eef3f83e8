"""Vectorized pre-tokenization of text batches into words for a SentencePiece model.

A word is zero or more spaces followed by a run of characters from one *character class*: characters
that are adjacent in the model's pieces, directly or transitively. No piece can cross such a word
boundary, so words can be encoded independently. This also yields far fewer distinct words than
splitting on spaces alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SentencePiece's symbol for a space. All other code uses literal spaces.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_LONER, _SPACE = 0, 1


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        distinct: The distinct words.
        codes: The words of all texts in order, as indices into ``distinct``.
        offsets: The start offset of each text in ``codes``, followed by the final end offset.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class WordSplitter:
    """Splits texts into words using character classes derived from a model's ``pieces``."""

    def __init__(self, pieces: Iterable[str]):
        class_by_char: dict[str, set[str]] = {}
        for left, right in {
            pair for piece in pieces for pair in pairwise(piece.lstrip(" "))
        }:
            left_class = class_by_char.setdefault(left, {left})
            right_class = class_by_char.setdefault(right, {right})
            if left_class is not right_class:
                left_class |= right_class
                class_by_char.update(dict.fromkeys(right_class, left_class))
        self._families = sorted(
            {"".join(sorted(char_class)) for char_class in class_by_char.values()}
        )

    def cut(self, texts: pa.Array) -> WordBatch:
        """Split ``texts`` into words, prepending the model's leading space to non-empty texts."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized = [
            raw and b" " + raw.replace(SPACE_MARK.encode(), b" ") for raw in raw_texts
        ]
        concatenated = b"".join(normalized)
        text_offsets = np.cumsum([0, *map(len, normalized)])
        data = np.frombuffer(concatenated, np.uint8)
        class_ids = _classify_bytes(data, self._family_numbers())

        is_boundary = np.ones(len(data) + 1, bool)
        is_singleton_start = (class_ids[1:] == _LONER) & (data[1:] & 0xC0 != 0x80)
        is_boundary[1:-1] = ((class_ids[1:] != class_ids[:-1]) | is_singleton_start) & (
            class_ids[:-1] != _SPACE
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(concatenated)
        encoded = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        return WordBatch(
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )

    def _family_numbers(self) -> np.ndarray:
        class_lookup = np.full(
            sys.maxunicode + 1, _LONER, np.min_scalar_type(len(self._families) + 1)
        )
        for class_id, char_class in enumerate([" ", *self._families], _SPACE):
            class_lookup[list(map(ord, char_class))] = class_id
        return class_lookup


def _classify_bytes(data: np.ndarray, class_lookup: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class id of the character it belongs to."""
    class_ids = class_lookup[data]
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = (data[starts] & 0x7F >> width).astype(np.int64)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        class_ids[starts[:, None] + np.arange(width)] = class_lookup[code_points, None]
    return class_ids
