"""Removal of passages that occur earlier in the corpus.

A window is a run of consecutive words of one document.  A word is removed if
any window that covers it also starts earlier: in a document with a smaller
id, or earlier in the same document.  Windows are judged on the input, so the
result does not depend on the order in which documents are processed.

1. Tasks count their windows in count-min sketches, which Spark merges.  The
   merged sketch overestimates, so it flags every window that is repeated.
2. A second pass compares only the flagged windows exactly.  A task first
   settles repeats among its own documents and sends only its first occurrence
   of a window, so that a passage in a third of all documents costs as many
   rows as there are tasks.
3. The positions found meet their documents once, to cut the words out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.sketch import merged_sketch
from comptoir.llm.words import Words, blocks, mix, powers, windows

_BASE = 0xA0761D6478BD642F
#: Flagged windows that a task gathers before it sends them on.
_GATHER = 1 << 20
_CLAIMS = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("hashes", pa.binary()),
                     ("checks", pa.binary()), ("docs", pa.binary()), ("starts", pa.binary())])
_CLAIMS_SQL = ("bucket int, settled boolean, hashes binary, checks binary, docs binary, "
               "starts binary")
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                     ("text", pa.string()), ("kept_sha256", pa.string())])



def _window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of each window inside one text; all word hashes."""
    hashes = words.hashes
    found = windows(hashes, size)
    first = np.flatnonzero(words.row[:len(found)] == words.row[size - 1:size - 1 + len(found)])
    return first, found[first], hashes


def _second_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """32 more bits for the given windows, independent of their first hash."""
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes + np.uint64(1)) * powers(_BASE, len(hashes)), out=total[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64), len(hashes))
    return (mix((total[first + size] - total[first]) * inverse[first])
            >> np.uint64(32)).astype(np.uint32)


def _earliest(hashes, checks, docs, starts) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows; tell which of them are the first of their content.

    Rows that share document and start are the same window of a repeated row.
    """
    order = np.lexsort((starts, docs, checks, hashes))
    hashes, checks, docs, starts = (x[order] for x in (hashes, checks, docs, starts))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
    leader = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, (docs == docs[leader]) & (starts == starts[leader])


def _split(parts: np.ndarray, count: int, columns: dict[str, np.ndarray], settled: bool
           ) -> pa.RecordBatch:
    """One row per part, its values packed as bytes."""
    order = np.argsort(parts, kind="stable")
    cuts = np.searchsorted(parts[order], np.arange(count + 1))
    used = np.flatnonzero(np.diff(cuts))
    columns = {name: values[order] for name, values in columns.items()}
    pack = lambda name: [columns[name][cuts[k]:cuts[k + 1]].tobytes() if name in columns else None
                         for k in used]
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([settled] * len(used), pa.bool_()),
         *(pa.array(pack(name), pa.binary()) for name in ("hashes", "checks", "docs", "starts"))],
        schema=_CLAIMS)


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py() or b"", dtype=kind) for x in table[name]]
                          or [np.zeros(0, dtype=kind)])


def _kept(words: Words, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words, one space after each; where each text begins and the last ends."""
    size = len(words.data)
    keep = ~gone
    # A word may touch the next text's first word, so the space is added, not taken from the text.
    lengths = (words.ends - words.starts)[keep] + 1
    ends = np.cumsum(lengths)
    take = np.repeat(words.starts[keep] - (ends - lengths), lengths) + np.arange(lengths.sum())
    data = words.data[np.minimum(take, size - 1)]
    if len(ends):
        data[ends - 1] = 32
    kept_before = np.r_[0, np.cumsum(keep)][words.bounds]
    return data, np.r_[0, ends][kept_before]


def remove_repeated_passages(docs: DataFrame, window: int = 20, sketch_bits: int = 28,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the passages of ``window`` or more words that occur earlier.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the kept words joined by one
    space (``text``) and the SHA-256 of that text (``kept_sha256``).

    A null or empty text has no words and stays empty; a text shorter than the
    window stays whole.  Rows without an id cannot be ordered and are left out.
    Rows that repeat an id are copies of one document: they are cut alike and
    do not count as repeats of each other.  Other columns are ignored.

    ``sketch_bits`` sets the size of the broadcast filter: 2 * 2**sketch_bits
    bits.  A corpus of many more windows than that has more windows compared
    exactly, with the same result.
    """
    spark = docs.sparkSession
    parts = _spread(int(spark.conf.get("spark.sql.shuffle.partitions")) * 2)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).where("doc_id IS NOT NULL")

    def all_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for table in blocks(batches):
            yield _window_hashes(Words(table["text"]), window)[1]

    sketch = merged_sketch(docs.select("text"), all_windows, sketch_bits, 2, (2,))

    def claim(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(x) for x in zip(*waiting)]
            order, first = _earliest(*columns)
            hashes, checks, ids, starts = (x[order] for x in columns)
            if not first.all():
                yield _split(ids[~first] % parts, parts,
                             {"docs": ids[~first], "starts": starts[~first]}, True)
            yield _split((hashes[first] >> np.uint64(20)).astype(np.int64) % parts, parts,
                         {"hashes": hashes[first], "checks": checks[first], "docs": ids[first],
                          "starts": starts[first]}, False)

        waiting, held = [], 0
        for table in blocks(batches):
            words = Words(table["text"])
            first, found, hashes = _window_hashes(words, window)
            flagged = sketch.level(found) > 0
            first, found = first[flagged], found[flagged]
            if not len(first):
                continue
            row = words.row[first]
            waiting.append((found, _second_hashes(hashes, first, window),
                            table["doc_id"].to_numpy()[row],
                            (first - words.bounds[row]).astype(np.uint32)))
            held += len(first)
            if held >= _GATHER:
                yield from settle()
                waiting, held = [], 0
        if held:
            yield from settle()

    def compare(table: pa.Table) -> pa.Table:
        settled = table.filter(table["settled"])
        open_ = table.filter(pc.invert(table["settled"]))
        ids, starts = _column(settled, "docs", np.int64), _column(settled, "starts", np.uint32)
        if len(open_):
            columns = [_column(open_, name, kind) for name, kind in (
                ("hashes", np.uint64), ("checks", np.uint32), ("docs", np.int64),
                ("starts", np.uint32))]
            order, first = _earliest(*columns)
            ids = np.r_[ids, columns[2][order][~first]]
            starts = np.r_[starts, columns[3][order][~first]]
        order = np.lexsort((starts, ids))
        return pa.Table.from_batches([_split(
            ids[order] % parts, parts, {"docs": ids[order], "starts": starts[order]}, True)])

    def cut(table: pa.Table, found: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, starts = _column(found, "docs", np.int64), _column(found, "starts", np.uint32)
        order = np.argsort(ids, kind="stable")
        ids, starts = ids[order], starts[order]
        for part in blocks(table.to_batches()):
            words = Words(part["text"])
            own = part["doc_id"].to_numpy()
            low, high = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
            covered = np.zeros(len(words.starts) + 1, dtype=np.int64)
            sizes = high - low
            at = np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            begin = np.repeat(words.bounds[:-1], sizes) + starts[at]
            np.add.at(covered, begin, 1)
            np.add.at(covered, begin + window, -1)
            gone = np.cumsum(covered[:-1]) > 0
            data, bounds = _kept(words, gone)
            texts = [data[a:max(b - 1, a)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            removed = np.r_[0, np.cumsum(gone)][words.bounds]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].combine_chunks(),
                pa.array(np.diff(words.bounds), pa.int64()), pa.array(np.diff(removed), pa.int64()),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string())],
                names=["doc_id", "n_words", "n_removed", "text", "kept_sha256"])

    repeated = (docs.mapInArrow(claim, _CLAIMS_SQL)
                .groupBy("bucket").applyInArrow(compare, _CLAIMS_SQL)
                .select("bucket", "docs", "starts"))
    return (docs.withColumn("bucket", F.pmod("doc_id", F.lit(parts)).cast("int")).groupBy("bucket")
            .cogroup(repeated.groupBy("bucket"))
            .applyInArrow(lambda a, b: pa.Table.from_batches(cut(a, b), schema=_RESULT),
                          "doc_id long, n_words long, n_removed long, text string, "
                          "kept_sha256 string"))


def _spread(count: int) -> int:
    """The first prime from ``count`` on: ids with a common step still spread over all parts."""
    while any(count % k == 0 for k in range(2, int(count**0.5) + 1)):
        count += 1
    return count
