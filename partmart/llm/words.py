"""Whole texts of an Arrow column as bytes, with their words located and hashed in bulk.

A word is a run of bytes other than blank and the control characters 9 to 13.
No such byte occurs inside a multi-byte UTF-8 character, so words can be found
without decoding. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text whose words are handled at once; only a longer single text goes beyond it.
CHUNK_BYTES = 1 << 20
#: Longer words are hashed one by one.
LONG_WORD = 64

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * MIX2
    return h ^ (h >> np.uint64(29))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of the runs made of each left run and the right run after it."""
    return mixed(left * MIX + right)


class Texts:
    """Some texts side by side: bytes ``data``; text i lies from ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def words(self, separators: np.ndarray = SPACE) -> Words:
        apart = separators[self.data]
        before, after = np.ones(len(apart), bool), np.ones(len(apart), bool)
        before[1:], after[:-1] = apart[:-1], apart[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(apart))]
        before[inner], after[inner - 1] = True, True
        starts = np.flatnonzero(before & ~apart)
        ends = np.flatnonzero(after & ~apart) + 1
        return Words(self, starts, ends)


class Words:
    """All words of some texts; word j lies from ``starts[j]`` to ``ends[j]`` in the text ``doc[j]``."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts, self.starts, self.ends = texts, starts, ends
        #: Words of text i are those from ``first[i]`` to ``first[i + 1]``.
        self.first = np.searchsorted(starts, texts.offsets)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        data = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        length = self.ends - self.starts
        h = length.astype(np.uint64) * MIX
        todo = np.flatnonzero(length <= LONG_WORD)
        at = 0
        while len(todo):
            rest = np.minimum(length[todo] - at, 8).astype(np.uint64)
            lane = eight[self.starts[todo] + at] & (~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * rest))
            h[todo] = mixed((h[todo] ^ lane) * MIX)
            at += 8
            todo = todo[length[todo] > at]
        for j in np.flatnonzero(length > LONG_WORD):
            h[j] = xxhash.xxh64_intdigest(self.texts.data[self.starts[j]:self.ends[j]].tobytes())
        return h

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words inside one text, and the hashes of these runs."""
        n = max(0, len(hashes) - size + 1)
        h, run, part, done = None, 1, hashes, 0
        for bit in range(size.bit_length()):  # a run is put together from runs of 1, 2, 4, ... words
            if size >> bit & 1:
                h = part[:n] if h is None else joined(h, part[done:done + n])
                done += run
            if size >> bit > 1:
                part = joined(part[:-run], part[run:]) if len(part) > run else part[:0]
                run *= 2
        start = np.flatnonzero(self.doc[:n] == self.doc[size - 1:size - 1 + n])
        return start, h[start]


def in_chunks(column: pa.Array) -> Iterator[tuple[int, Texts]]:
    """The texts of a string column in pieces of about ``CHUNK_BYTES``, with the row where each begins."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, Texts(data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row])
        row = to


def by_chunk(column: pa.Array, measure: Callable[[Texts], np.ndarray], dtype) -> np.ndarray:
    """``measure`` of each chunk of texts (one value or row of values per text), put together."""
    parts = [measure(texts) for _, texts in in_chunks(column)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def per_doc(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum of a value per word over each text."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[words.first[1:]] - total[words.first[:-1]]
