"""Byte-level BPE ids of whole texts, encoded word by word.

The vocabulary's split pattern always starts a new piece at a blank that is
followed by other text, so a text is cut there and every word's ids are
remembered: natural text repeats its words, which makes the common case one
dictionary lookup per word. Special-token strings inside a text are ordinary text.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np

# The published split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A blank before more white space or the end belongs to a longer run of white space.
_RUN_OF_BLANKS = re.compile(r" (?:\s|\Z)")
REMEMBERED_WORDS = 300_000


class _WordIds(dict):
    """Word -> its ids (with the blank before it), as packed 32-bit integers."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids


class ByteBpe:
    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = lambda text: np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes()
        self._words = _WordIds(self._whole)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if _RUN_OF_BLANKS.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self._words.__getitem__, rest))


@lru_cache(maxsize=4)
def byte_bpe(ranks_path: str) -> ByteBpe:
    """One encoder per Python worker and vocabulary file."""
    return ByteBpe(ranks_path)
