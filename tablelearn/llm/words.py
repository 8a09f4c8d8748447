"""Words of a batch of texts as 64-bit hashes, found with NumPy over the batch's bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of the SplitMix64 generator: spreads every input bit over the word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_CODES = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse, as long as the longest block so far."""

    up = _powers(_BASE, _BLOCK_BYTES + 1)
    down = _powers(pow(_BASE, -1, 2**64), _BLOCK_BYTES + 1)

    @classmethod
    def of(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > len(cls.up):
            return _powers(_BASE, count), _powers(pow(_BASE, -1, 2**64), count)
        return cls.up, cls.down


class Block(NamedTuple):
    """Some rows of a batch: row ``first + i`` has the words ``bounds[i]:bounds[i + 1]`` of ``words``.
    ``stems`` are hashes of the words' first bytes, if asked for."""

    first: int
    words: np.ndarray
    bounds: np.ndarray
    stems: np.ndarray | None = None


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows of about a megabyte; a longer text is a run alone. Nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _BLOCK_BYTES, "right")) - 1)
        yield first, raw[ends[first]: ends[last]], ends[first: last + 1] - ends[first]
        first = last


def hashed_words(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE, stem_bytes: int = 0) -> Iterator[Block]:
    """Hashes of all words of ``texts`` with A-Z in lower case. ``gaps`` marks the
    bytes that separate words. Equal words have equal hashes in every process."""

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    for first, data, offsets in text_blocks(texts):
        size = len(data)
        inside = np.zeros(size + 1, dtype=bool)
        inside[:-1] = ~gaps[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = ~inside
        closes[1:] &= inside[:-1]
        closes[0] = False
        # A text's end closes its last word even where the next text goes on without a gap.
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < size)]
        opens[edges] |= inside[edges]
        closes[edges] |= inside[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        up, down = _Powers.of(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * up[:size], out=sums[1:])
        stems = hashes(starts, np.minimum(ends, starts + stem_bytes)) if stem_bytes else None
        yield Block(first, hashes(starts, ends), np.searchsorted(starts, offsets), stems)


_PLACES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """Per row of the block its sorted distinct shingles of ``size`` words. A text
    with fewer words has its whole sequence as one; a text without words has none."""
    words, count = block.words, max(0, len(block.words) - size + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        runs += words[i: i + count] * _PLACES[i]
    runs = mix(runs)
    for start, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
        if end - start >= size:
            own = np.sort(runs[start: end - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif end > start:
            short = words[start:end] * _PLACES[: end - start]
            yield mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - start))
        else:
            yield words[:0]
