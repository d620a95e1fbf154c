"""Which sets of 64-bit hashes have enough in common with others to be similar to one.

A hash that occurs once in the whole corpus is in no other set.  A set with
too many of those cannot be similar to any other, however its remaining hashes
are spread.  Three in eight of all hashes are enough to tell, so only these
are counted: tasks send them in slices of the hash space, a few bytes for
each, and each slice sends back whose hashes are alone in it.  No task and no
process holds more than a slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from comptoir.llm.sketch import pack, unpack
from comptoir.llm.words import blocks

#: Slices of the hash space, of 2**54 hashes each, that are counted.
_SLICES = 384
#: Bits of a hash that are compared within its slice.
_CELL_BITS = 26
#: Sets and counted hashes that a task gathers before it sends them.
_SETS, _GATHER = 1 << 16, 2 << 20

_DEALT = pa.schema([("slice", pa.int32()), ("block", pa.int64()), ("cells", pa.binary()),
                    ("owners", pa.binary()), ("ids", pa.binary()), ("sizes", pa.binary()),
                    ("digests", pa.binary())])
_ALONE = pa.schema([x for x in _DEALT if x.name not in ("slice", "cells")])


def _sql(schema: pa.Schema) -> str:
    kinds = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{x.name} {kinds[x.type]}" for x in schema)


def set_digest(hashes: np.ndarray) -> bytes:
    """What stands for a whole set of sorted hashes."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _deal(ids: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
    """The counted hashes of some sets by slice; one slice also carries what describes the sets."""
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    hashes = np.concatenate(sets)
    digests = b"".join(map(set_digest, sets))
    owners = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
    counted = hashes < np.uint64(_SLICES << 54)
    hashes, owners = hashes[counted], owners[counted]
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    cuts = np.searchsorted(hashes >> np.uint64(54), np.arange(_SLICES + 1, dtype=np.uint64))
    cells = (hashes >> np.uint64(54 - _CELL_BITS)).astype(np.int64) & ((1 << _CELL_BITS) - 1)
    # The same sets get the same number if a task runs again.
    block = int.from_bytes(hashlib.blake2b(ids.tobytes() + digests, digest_size=8).digest(), signed=True)
    home, rows = block % _SLICES, []
    for k in np.union1d(np.flatnonzero(np.diff(cuts)), home).tolist():
        own = slice(cuts[k], cuts[k + 1])
        row = {"slice": k, "block": block, "owners": owners[own].tobytes(),
               "cells": pack(np.diff(cells[own], prepend=0), np.uint16) if cuts[k] < cuts[k + 1] else b""}
        if k == home:
            row |= {"ids": ids.tobytes(), "sizes": sizes.tobytes(), "digests": digests}
        rows.append(row)
    return pa.RecordBatch.from_pylist(rows, schema=_DEALT)


def _alone(table: pa.Table) -> pa.Table:
    """Of one slice, the owners of each hash that occurs once."""
    cells = [unpack(x.as_py(), np.uint16).astype(np.uint32) for x in table["cells"]]
    every = np.sort(np.concatenate(cells))
    repeated = np.append(np.unique(every[1:][every[1:] == every[:-1]]), np.uint32(1 << _CELL_BITS))
    owners = [np.frombuffer(x.as_py(), np.uint16)[repeated[np.searchsorted(repeated, own)] != own].tobytes()
              for x, own in zip(table["owners"], cells)]
    return table.drop_columns(["slice", "cells", "owners"]).add_column(
        1, "owners", pa.array(owners, pa.binary())).cast(_ALONE)


def shared_sets(docs: DataFrame, sets: Callable[[pa.Array], list[np.ndarray]], percent: int) -> DataFrame:
    """``doc_id``, ``size``, ``digest`` and ``shared`` of the set of each document's text.

    ``sets`` gives the distinct hashes of each text.  ``digest`` stands for the
    whole set and is null for an empty one.  ``shared`` is false only if no
    other document's set can reach ``percent`` % Jaccard similarity.
    """
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, waiting, held = [], [], 0
        for table in blocks(batches):
            for begin in range(0, len(table), _SETS):
                part = table.slice(begin, _SETS)
                if waiting and (len(waiting) + len(part) > _SETS or held >= _GATHER):
                    yield _deal(np.concatenate(ids), waiting)
                    ids, waiting, held = [], [], 0
                own = sets(part["text"])
                ids.append(part["doc_id"].to_numpy())
                waiting += own
                held += sum(map(len, own))
        if waiting:
            yield _deal(np.concatenate(ids), waiting)

    def judge(table: pa.Table) -> pa.Table:
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.uint16)
        found = []
        for row in table.filter(pc.is_valid(table["ids"])).to_pylist():
            sizes = np.frombuffer(row["sizes"], np.int64)
            alone = np.bincount(owners, minlength=len(sizes))
            digests = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(16), len(sizes), [None, pa.py_buffer(row["digests"])]).cast(pa.binary())
            found.append(pa.table({
                "doc_id": np.frombuffer(row["ids"], np.int64), "size": sizes,
                "digest": pc.if_else(pa.array(sizes > 0), digests, pa.scalar(None, pa.binary())),
                "shared": (sizes > 0) & (100 * (sizes - alone) >= percent * sizes)}))
        return pa.concat_tables(found)

    return (docs.mapInArrow(deal, _sql(_DEALT)).groupBy("slice").applyInArrow(_alone, _sql(_ALONE))
            .groupBy("block").applyInArrow(judge, "doc_id long, size long, digest binary, shared boolean"))
