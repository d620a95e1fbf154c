"""Count-min sketches of 64-bit hashes, built by tasks and merged by Spark.

Every task counts its own hashes in a partial sketch.  Spark adds up the
partial sketches, block by block.  What is kept of the merged sketch is one
bit per counter and threshold: whether the count reaches it.  A counter can
only overestimate, so a hash that occurs ``threshold`` times is always seen
as such.  The merged bits have a fixed size, a little over ``depth * 2**bits / 8``
bytes whatever the input, which bounds the broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from comptoir.operators.materialize import store

_ROW_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
_BLOCK_BITS = 20
#: Few counters reach the higher thresholds, so 2**4 neighbours share a bit for those.
_SHARED_BITS = 4
#: Hashes that a task gathers before it sends a partial sketch.
_GATHER = 2 << 20


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((hashes * np.uint64(_ROW_FACTORS[row])) >> np.uint64(64 - bits)).astype(np.uint32)


def pack(gaps: np.ndarray, kind: type) -> bytes:
    """Gaps between sorted numbers in 1 or 2 bytes each; the highest value means 'go on'."""
    top = np.iinfo(kind).max
    ends = np.cumsum(gaps // top + 1)
    packed = np.full(ends[-1], top, dtype=kind)
    packed[ends - 1] = gaps % top
    return packed.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    values = np.frombuffer(packed, dtype=kind)
    return np.cumsum(values, dtype=np.int64)[values != np.iinfo(kind).max]


def _partial(hashes: np.ndarray, bits: int, depth: int) -> pa.RecordBatch:
    """Non-zero counters of each block: sorted, a counter once for each hash in it."""
    rows = {"block": [], "wide": [], "cells": []}
    block_bits = min(bits, _BLOCK_BITS)
    for row in range(depth):
        cells = _cells(hashes, row, bits)
        cells.sort()
        cuts = np.searchsorted(cells, (np.arange((1 << (bits - block_bits)) + 1) << block_bits))
        wide = len(cells) << 8 < 1 << bits
        for block in np.flatnonzero(np.diff(cuts)):
            own = cells[cuts[block]:cuts[block + 1]].astype(np.int64) - (int(block) << block_bits)
            rows["block"].append((row << (bits - block_bits)) + int(block))
            rows["wide"].append(wide)
            rows["cells"].append(pack(np.diff(own, prepend=0), np.uint16 if wide else np.uint8))
    return pa.RecordBatch.from_pydict(rows, schema=pa.schema(
        [("block", pa.int32()), ("wide", pa.bool_()), ("cells", pa.binary())]))


def _shared(threshold: int, bits: int) -> int:
    """Power of two of the counters that share a bit for the nth threshold."""
    return min(_SHARED_BITS, max(bits - 3, 0)) if threshold else 0


class Sketch:
    """The merged sketch: which counters reach each threshold (``planes[threshold][row]``)."""

    def __init__(self, planes: Broadcast, bits: int):
        self.planes, self.bits = planes, bits

    def level(self, hashes: np.ndarray) -> np.ndarray:
        """How many thresholds the estimated count of each hash reaches."""
        least, planes = None, self.planes.value
        for row in range(len(planes[0])):
            cells = _cells(hashes, row, self.bits)
            reached = np.zeros(len(hashes), dtype=np.uint8)
            for k, plane in enumerate(planes):
                own = cells >> _shared(k, min(self.bits, _BLOCK_BITS))
                reached += (plane[row][own >> 3] >> (7 - (own & 7)).astype(np.uint8)) & 1 & (reached == k)
            least = reached if least is None else np.minimum(least, reached)
        return least

    def discard(self) -> None:
        """Free the memory of the sketch once no job needs it."""
        self.planes.destroy()


def merged_sketch(df: DataFrame, hashes: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
                  bits: int, depth: int, thresholds: tuple[int, ...]) -> Sketch:
    """Merged sketch of all hashes that ``hashes`` yields over the batches of ``df``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for part in hashes(batches):
            waiting.append(part)
            held += len(part)
            if held >= _GATHER:
                yield _partial(np.concatenate(waiting), bits, depth)
                waiting, held = [], 0
        if held:
            yield _partial(np.concatenate(waiting), bits, depth)

    block_bits = min(bits, _BLOCK_BITS)

    def merge(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << block_bits, dtype=np.int64)
        for wide, cells in zip(table["wide"].to_pylist(), table["cells"]):
            own = unpack(cells.as_py(), np.uint16 if wide else np.uint8)
            counts += np.bincount(own, minlength=len(counts))
        reached = [np.packbits((counts >= least).reshape(-1, 1 << _shared(k, block_bits)).any(axis=1))
                   .tobytes() for k, least in enumerate(thresholds)]
        return pa.table({"block": table["block"].slice(0, 1), "reached": [reached]},
                        schema=pa.schema([("block", pa.int32()), ("reached", pa.list_(pa.binary()))]))

    merged = (df.mapInArrow(count, "block int, wide boolean, cells binary")
              .groupBy("block").applyInArrow(merge, "block int, reached array<binary>"))
    planes = [np.zeros((depth, max(1, (1 << bits) >> 3 + _shared(k, block_bits))), dtype=np.uint8)
              for k in range(len(thresholds))]
    per_row = 1 << (bits - block_bits)
    # Stored first, so that tasks merge side by side and the driver then holds one part at a time.
    for block, reached in store(merged, "sketch").toLocalIterator():
        row, at = divmod(block, per_row)
        for plane, own in zip(planes, reached):
            plane[row, at * len(own):(at + 1) * len(own)] = np.frombuffer(own, dtype=np.uint8)
    return Sketch(df.sparkSession.sparkContext.broadcast(planes), bits)
