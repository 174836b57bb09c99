"""Whole-batch text work in numpy: word positions, word hashes and shingles.

Texts stay in the contiguous byte buffer that Arrow hands to a task. Every
function works on slices of about a megabyte, so memory does not depend on how
many documents a batch holds; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Words are runs of bytes other than these six.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MULTIPLIERS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                         0x589965CC75374CC3, 0x1D8E4E27C47D124F], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, length: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if length <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:length]


@dataclass
class Words:
    """Words of consecutive texts: byte spans in ``data`` and the text each belongs to."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def bounds(self) -> np.ndarray:
        """Index of the first word of each text, with the total at the end."""
        return np.searchsorted(self.text, np.arange(self.texts + 1))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(self.data))
        sums = np.zeros(len(terms) + 1, dtype=np.uint64)
        np.cumsum(terms, out=sums[1:])
        raw = (sums[self.ends] - sums[self.starts]) * _powers_of(_BASE_INVERSE, len(self.data) + 1)[self.starts]
        return mix(raw + (self.ends - self.starts).astype(np.uint64))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column with their bytes and offsets, about a megabyte at a time."""
    if len(column) == 0:
        return
    data, offsets = string_buffers(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, side="right")) - 1)
        high = min(high, len(column))
        yield low, high, data[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low]
        low = high


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find the words of the texts that ``offsets`` cut out of ``data``."""
    if lower:
        data = LOWER[data]
    solid = ~WHITE[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = solid[:-1]
    inner = offsets[offsets < len(data)]
    before[inner] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = solid[1:]
    after[inner[inner > 0] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, side="right") - 1)


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all runs of ``size`` words inside one text, and a 64-bit hash of each run."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    last = len(hashes) - size + 1
    at = np.flatnonzero(words.text[:last] == words.text[size - 1:])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = mix(total + hashes[at + k] * _MULTIPLIERS[k % len(_MULTIPLIERS)])
    return at, total


def word_shingles(words: Words, size: int) -> list[np.ndarray]:
    """Each text's set of hashed word shingles, sorted.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle, and a text without words has none.
    """
    hashes, bounds = words.hashes(), words.bounds()
    at, found = windows(words, hashes, size)
    cuts = np.searchsorted(at, bounds)
    out = []
    for k in range(words.texts):
        count = bounds[k + 1] - bounds[k]
        if count >= size:
            out.append(np.unique(found[cuts[k]: cuts[k + 1]]))
        elif count == 0:
            out.append(np.zeros(0, dtype=np.uint64))
        else:
            total = np.uint64(count)
            for h in hashes[bounds[k]: bounds[k + 1]]:
                total = mix(np.array([total], dtype=np.uint64) * np.uint64(3) + h)[0]
            out.append(np.array([total], dtype=np.uint64))
    return out
