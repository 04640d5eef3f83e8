"""A wrapper for a ``tokenizers`` tokenizer that caches encoded words."""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# These cache limits cap a worker's memory use at roughly 100 MB.
MAX_REMEMBERED = 600_000
MAX_REMEMBERED_CHARS = 40

# Unicode's White_Space characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Byte-level BPE never merges across the start of whitespace, or from a letter into punctuation.
# Splitting only at these boundaries gives the same token ids as encoding the whole text.
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}.,]*(?:(?<=[a-z])|[^{_SPACE}]*)")


class TextEncoder(dict[str, bytes]):
    """Encodes text as packed token ids of type ``dtype``. The dict itself caches encoded chunks."""

    def __init__(self, definition: str, end_id: int):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(definition))
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end = self._pack([end_id])

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of ``text``, followed by the end-of-document token."""
        chunks = _CHUNK.findall(text) if self._may_cut else [text]
        return b"".join(map(self.__getitem__, chunks)) + self._end

    def __missing__(self, chunk: str) -> bytes:
        packed = self._pack(self._tokenizer.encode(chunk, add_special_tokens=False).ids)
        if len(self) >= MAX_REMEMBERED:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(MAX_REMEMBERED // 8):
                self.popitem()
        if len(chunk) <= MAX_REMEMBERED_CHARS:
            self[chunk] = packed
        return packed

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)


@lru_cache(maxsize=1)
def text_encoder(definition: str, end_id: int) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across a worker's tasks."""
    return TextEncoder(definition, end_id)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and all(
            _CHUNK.match(token["content"])[0] == token["content"].strip()
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
