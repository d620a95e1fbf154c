"""Words of whole texts as numpy arrays, for functions that run inside Arrow tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Words, and windows of consecutive words, are
represented by 64-bit hashes, so that a task holds a few numbers per word
instead of Python strings.  Texts are handled in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one block holds; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(
    1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits of the result."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(32))) * _STEP
    return values ^ (values >> np.uint64(32))


class _Kept(dict):
    """Values that a process keeps for itself: they do not travel with the code to tasks."""

    def __reduce__(self):
        return _Kept, ()


_powers = _Kept()


def powers(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64, kept for the task's later blocks."""
    if base not in _powers or len(_powers[base]) < size:
        values = np.full(max(size, BLOCK_BYTES), base, dtype=np.uint64)
        values[0] = 1
        _powers[base] = np.multiply.accumulate(values)
    return _powers[base][:size]


class Words:
    """The words of a block of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; ``row`` is the text
    each word belongs to; ``hashes`` stands for the words themselves.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.offsets = text_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        data, offsets = self.data, self.offsets
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.row = np.searchsorted(offsets, self.starts, side="right") - 1
        #: Index of the first word of each text, and one past the last word.
        self.bounds = np.searchsorted(self.row, np.arange(len(offsets)))

    @cached_property
    def _total(self) -> np.ndarray:
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers(_BASE, len(self.data)), out=total[1:])
        return total

    def hash_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes between each start and end."""
        inverse = powers(pow(_BASE, -1, 1 << 64), len(self.data))
        return mix((self._total[ends] - self._total[starts]) * inverse[starts])

    @property
    def hashes(self) -> np.ndarray:
        return self.hash_of(self.starts, self.ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins and the last ends.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size \
        else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive values, by its first position.

    Runs of 1, 2, 4, ... values are combined, so the cost grows with the
    logarithm of ``size``.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    result, done, width, runs = None, 0, 1, hashes
    while True:
        if size & width:
            part = runs[done:done + count]
            result = part if result is None else mix(result * np.uint64(_BASE) + part)
            done += width
        if done == size:
            return result
        runs = mix(runs[:-width] * np.uint64(_BASE) + runs[width:])
        width *= 2


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Regroup record batches into tables of about ``limit`` bytes of text."""
    waiting: list[pa.Table] = []
    held = 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        sizes = pc.fill_null(pc.binary_length(table[column]), 0).to_numpy().astype(np.int64)
        begin = 0
        while begin < len(sizes):
            room = np.cumsum(sizes[begin:])
            take = max(int(np.searchsorted(room, limit - held, side="right")), 0 if held else 1)
            if take:
                waiting.append(table.slice(begin, take))
                held += int(room[take - 1])
                begin += take
            if begin < len(sizes) or held >= limit:
                yield pa.concat_tables(waiting).combine_chunks()
                waiting, held = [], 0
    if waiting:
        yield pa.concat_tables(waiting).combine_chunks()
