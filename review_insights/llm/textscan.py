"""Vectorised word scanning over the UTF-8 buffers of Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Words get 64-bit hashes that depend on their bytes alone, so equal words hash alike in
every task. The hash of a run of bytes is a difference of prefix sums of a polynomial, which makes
hashing all words (or lines) of a block a handful of numpy operations, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | U64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_LOWER_BYTE_VALUES = _BYTE_VALUES[LOWER]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones(1, U64)
_inverse_powers = np.ones(1, U64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 1 << 21)
        steps = np.full(size, _BASE, U64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _BASE_INVERSE
        _inverse_powers = np.cumprod(steps)
    return _powers, _inverse_powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> U64(33))
    h = h * U64(0xFF51AFD7ED558CCD)
    h ^= h >> U64(33)
    h *= U64(0xC4CEB9FE1A85EC53)
    h ^= h >> U64(33)
    return h


@dataclass
class Block:
    """Some consecutive texts of a column.

    ``rows`` is their range in the column, ``data`` their bytes, ``bounds`` the offsets of the
    texts in ``data`` (one more than texts).
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text each byte position lies in."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def prefix_hashes(self, lower: bool = False) -> np.ndarray:
        powers, _ = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, U64)
        values = (_LOWER_BYTE_VALUES if lower else _BYTE_VALUES)[self.data]
        values *= powers[: len(self.data)]
        np.cumsum(values, out=sums[1:])
        return sums

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of non-separator bytes; no run crosses two texts."""
        first = self.bounds[:-1][self.bounds[:-1] < self.bounds[1:]]
        last = self.bounds[1:][self.bounds[:-1] < self.bounds[1:]] - 1
        edge = np.empty(len(separators), bool)
        edge[1:] = separators[:-1]
        edge[first] = True
        starts = np.flatnonzero(edge & ~separators)
        edge[:-1] = separators[1:]
        edge[last] = True
        return starts, np.flatnonzero(edge & ~separators) + 1

    def words(self, lower: bool = False) -> Words:
        starts, ends = self.spans(IS_SPACE[self.data])
        return Words(self.owner(starts), starts, ends, span_hashes(self.prefix_hashes(lower), starts, ends))


@dataclass
class Words:
    """The words of a block in order: the text each belongs to, its byte range and its hash."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, from the block's prefix hashes."""
    _, inverse = _power_tables(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = 1 << 21) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; nulls count as empty texts.

    A text longer than the limit gets a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        end = min(end, len(texts), row + 20_000)
        yield Block(slice(row, end), content[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def distinct_per_text(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, sorted by text and hash."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def shingles(block: Block, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingle hashes of each text, sorted by text and hash.

    A text of fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    words = block.words(lower)
    counts = np.bincount(words.text, minlength=len(block))
    n = len(words.hashes) - size + 1
    grams = np.zeros(max(n, 0), U64)
    for i in range(size):
        grams = mix(grams * U64(3) + words.hashes[i : i + len(grams)] + U64(i))
    whole = words.text[: len(grams)] == words.text[size - 1 : size - 1 + len(grams)]
    text, hashes = words.text[: len(grams)][whole], grams[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = (np.cumsum(counts) - counts)[short]
        sequence = np.full(len(short), 0x5851F42D4C957F2D, U64)
        for i in range(size - 1):
            more = counts[short] > i
            sequence[more] = mix(sequence[more] * U64(5) + words.hashes[first[more] + i])
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, sequence])
    return distinct_per_text(text, hashes)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column from its concatenated values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
