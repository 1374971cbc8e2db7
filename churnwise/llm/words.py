"""Vectorised word and n-gram hashing over Arrow text columns.

Texts are handled as UTF-8 bytes. The separators used here are single ASCII
bytes, which never occur inside a multi-byte character, so splitting bytes gives
the same words as splitting characters. Lower-casing changes A-Z only.

Hashes are 64-bit: a polynomial over the bytes, read off running sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
#: Bytes of text handled at once, so that temporary arrays stay small.
BLOCK_BYTES = 1 << 21
#: Bytes hashed at once, so that they stay in the processor's cache.
HASH_BYTES = 1 << 17

SPACES = [0x20, *range(0x09, 0x0E)]


def separator_table(separators) -> np.ndarray:
    """True for the bytes that belong to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but white space.
SPACE_SEPARATED = separator_table(SPACES)
#: Words are runs of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = separator_table([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, independent of where it lies."""
    up, down = _powers(1 << max(16, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column back to back, and where each text starts and the last ends.
    A null counts as an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of several texts: byte ranges, hashes and which words belong to which text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool):
        inside = word_bytes[LOWER[data]] if lower else word_bytes[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Text i has the words from bounds[i] up to bounds[i + 1].
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self._data, self._lower = data, lower

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out, at = np.empty(len(self), np.uint64), 0
        while at < len(self):
            begin = self.starts[at]
            until = max(at + 1, int(np.searchsorted(self.ends, begin + HASH_BYTES, "right")))
            part = self._data[begin:self.ends[until - 1]]
            values = _BYTE_VALUES[LOWER[part] if self._lower else part]
            out[at:until] = _sums(values, self.starts[at:until] - begin, self.ends[at:until] - begin)
            at = until
        return mix(out)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive word hashes, whichever texts they belong to."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[k:n + k]
    return mix(out)


def text_groups(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `size` bytes of text, or one longer text."""
    _, offsets = text_bytes(batch.column(text))
    at = 0
    while at < len(batch):
        until = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, until - at)
        at = until
    pa.default_memory_pool().release_unused()  # workers live on after their tasks


def order_by(*keys: np.ndarray) -> np.ndarray:
    """The stable order of rows by several non-negative integer keys, the first one first.

    Keys that fit 64 bits together with the row number are sorted as one integer, which
    is many times as fast as sorting by one key after another.
    """
    size = len(keys[0])
    if not size:
        return np.zeros(0, np.int64)
    bits = [int(key.max()).bit_length() for key in keys]
    room = size.bit_length()
    if sum(bits) + room > 64:
        return np.lexsort(keys[::-1])
    packed = np.zeros(size, np.uint64)
    for key, width in zip(keys, bits, strict=True):
        packed = (packed << np.uint64(width)) | key.astype(np.uint64)
    packed = (packed << np.uint64(room)) | np.arange(size, dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << room) - 1)).astype(np.int64)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in rows sorted by these keys."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)
