"""How much more a document resembles a target corpus than the whole one.

Two n-gram models over the same vocabulary, the 256 byte values, are matched:
same order, same smoothing, and the background's counts scaled to the target's
total.  The per-byte difference of their losses is averaged over a document.
All documents are counted and every whole text is scored.  The target model that
scores a document of the target has not counted that document.

N-grams are counted exactly, in a table that grows with the corpus.  Documents
are held in blocks of bounded size; each block looks up the n-grams it contains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import blocks, text_bytes
from comptoir.operators.materialize import store

#: Bytes of text whose n-grams are counted and looked up together.
_BLOCK_BYTES = 8 << 20
#: Bytes of target texts that are sorted together: few enough to stay in a processor's cache.
_SORTED_BYTES = 1 << 17
_WEIGHT = 5.0
#: An n-gram is a number: its length from this bit on, its bytes below.
_LENGTH_BIT = 56


def _ending(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each n-gram, as n-grams."""
    return (grams & ((1 << 8 * size) - 1)) | (size << _LENGTH_BIT)


def _distinct_grams(data: np.ndarray, place: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams that end at some byte, and which of them ends at each byte.

    They have ``order`` bytes, or fewer where the text has just begun.
    """
    grams = np.zeros(len(data), dtype=np.int64)
    for k in range(min(order, len(data))):
        grams[k:] |= data[:len(data) - k].astype(np.int64) << 8 * k
    grams |= order << _LENGTH_BIT
    for size in range(1, order):
        begun = np.flatnonzero(place == size - 1)
        grams[begun] = _ending(grams[begun], size)
    coded = pa.array(grams).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def _inside(offsets: np.ndarray) -> np.ndarray:
    """Position of each byte in its own text."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def _own_counts(grams: np.ndarray, which: np.ndarray, offsets: np.ndarray, order: int
                ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """How often a text itself has the n-gram that ends at a byte, and the bytes before it.

    For each length: the bytes at which an n-gram of it ends, and both counts.
    One sort by text, last byte, last but one and so on puts equal endings of
    every length side by side.
    """
    if not len(which):
        return
    sizes, place = np.diff(offsets), _inside(offsets)
    rank = np.empty(len(grams), dtype=np.int64)
    rank[np.argsort(grams.view(np.uint64).byteswap())] = np.arange(len(grams))
    text = np.repeat(np.arange(len(sizes)), sizes)
    line = np.argsort(text * len(grams) + rank[which])
    in_line, same_text = grams[which[line]], np.diff(text[line]) == 0
    context = np.repeat(sizes, sizes)
    for size in range(1, order + 1):
        same = same_text & ((in_line[1:] ^ in_line[:-1]) & ((1 << 8 * size) - 1) == 0)
        starts = np.r_[0, np.flatnonzero(~same) + 1]
        times = np.add.reduceat((in_line >> _LENGTH_BIT >= size).astype(np.int64), starts)
        own = np.empty(len(which), dtype=np.int64)
        own[line] = np.repeat(times, np.diff(starts, append=len(line)))
        at = np.flatnonzero(place >= size - 1)
        yield at, own[at], context[at - (size > 1)]
        context = own


def cross_entropy_difference(docs: DataFrame, target: DataFrame, order: int = 5,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score documents by target loss minus background loss, in bits per byte.

    ``target`` lists the ids of the target corpus; the background is the whole
    of ``docs``.  Returns ``doc_id``, ``n_bytes``, ``target_loss``,
    ``background_loss`` and ``difference``: the lower, the closer to the target.
    A document of the target is compared with the target's other documents, as
    one outside it would be; copies of it among them count.

    A null or empty text has no losses (null).  Repeated and unknown target ids
    change nothing; with no target text at all, both models are the background's and every
    difference is 0.  Rows with a null or repeated id are scored like any
    other.  Other columns are ignored.  ``order`` is 7 at most.
    """
    if not 1 <= order <= 7:
        raise ValueError("order must be from 1 to 7")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    target = target.select(F.col(id_column).cast("long").alias("doc_id")).distinct().withColumn(
        "chosen", F.lit(True))
    # Both sides grow with the corpus, so neither is broadcast, at no size.
    marked = docs.join(target.hint("merge"), "doc_id", "left").select(
        "doc_id", "text", F.coalesce("chosen", F.lit(False)).alias("target"))

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, part in enumerate(blocks(batches, limit=_BLOCK_BYTES)):
            block = pa.array(np.full(len(part), (task << 32) + k))
            yield from part.add_column(0, "block", block).to_batches(max_chunksize=10_000)

    held = store(marked.mapInArrow(
        number, "block long, doc_id long, text string, target boolean"), "blocks")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for several in blocks(batches, limit=_BLOCK_BYTES):
            for block in several["block"].unique():
                part = several.filter(pc.equal(several["block"], block))
                data, offsets = text_bytes(part["text"])
                grams, which = _distinct_grams(data, _inside(offsets), order)
                chosen = np.repeat(part["target"].to_numpy(), np.diff(offsets))
                counts = [np.bincount(x, minlength=len(grams)) for x in (which, which[chosen])]
                for size in range(1, order + 1):
                    own = grams >> _LENGTH_BIT >= size
                    found, group = np.unique(_ending(grams[own], size), return_inverse=True)
                    sums = (np.bincount(group, x[own], len(found)).astype(np.int64) for x in counts)
                    yield from pa.table({
                        "block": np.full(len(found), block.as_py()), "gram": found,
                        **dict(zip(("n", "n_target"), sums))}).to_batches(max_chunksize=100_000)

    counted = store(held.mapInArrow(count, "block long, gram long, n long, n_target long"), "counted")
    model = store(counted.groupBy("gram").agg(
        F.sum("n").alias("n"), F.sum("n_target").alias("n_target")), "model")
    n_all, n_target = model.where(F.col("gram") < 2 << _LENGTH_BIT).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_target"), F.lit(0))).first()
    total = float(n_target or n_all)

    def looked_up(grams: np.ndarray, known: np.ndarray, counts: np.ndarray
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the n-grams that have it, and counts of their endings and contexts."""
        for size in range(1, order + 1):
            own = np.flatnonzero(grams >> _LENGTH_BIT >= size)
            seen, context = np.zeros(len(grams)), np.full(len(grams), total)
            seen[own] = counts[np.searchsorted(known, _ending(grams[own], size))]
            if size > 1:
                context[own] = counts[np.searchsorted(known, _ending(grams[own] >> 8, size - 1))]
            yield own, seen, context

    def losses(grams: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
        chance = np.full(len(grams), 1 / 256)
        for own, seen, context in looked_up(grams, known, counts):
            chance[own] = (seen[own] + _WEIGHT * chance[own]) / (context[own] + _WEIGHT)
        return -np.log2(chance)

    def losses_without_itself(data: np.ndarray, offsets: np.ndarray, known: np.ndarray,
                              counts: np.ndarray) -> np.ndarray:
        """Loss of each byte by a model that has not counted the byte's own text."""
        grams, which = _distinct_grams(data, _inside(offsets), order)
        chance = np.full(len(data), 1 / 256)
        for (_, seen, context), (at, own, own_context) in zip(
                looked_up(grams, known, counts), _own_counts(grams, which, offsets, order)):
            chance[at] = ((seen[which[at]] - own + _WEIGHT * chance[at])
                          / (context[which[at]] - own_context + _WEIGHT))
        return -np.log2(chance)

    def mean_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        run = np.r_[0.0, np.cumsum(values)]
        return (run[offsets[1:]] - run[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)

    def score(part: pa.Table, known: pa.Table) -> pa.Table:
        data, offsets = text_bytes(part["text"])
        sizes = np.diff(offsets)
        grams, which = _distinct_grams(data, _inside(offsets), order)
        known = known.sort_by("gram")
        values = known["gram"].to_numpy()
        everywhere = known["n"].to_numpy() * (total / max(n_all, 1))
        target = known["n_target"].to_numpy() if n_target else everywhere
        means = [mean_by_text(losses(grams, values, counts)[which], offsets)
                 for counts in (target, everywhere)]
        if n_target:
            inside = part.filter(part["target"]).select(["text"])
            pieces = (text_bytes(x["text"]) for x in blocks(inside.to_batches(), limit=_SORTED_BYTES))
            means[0][part["target"].to_numpy()] = np.concatenate([np.zeros(0), *(
                mean_by_text(losses_without_itself(*x, values, target), x[1]) for x in pieces)])
        return pa.Table.from_arrays(
            [part["doc_id"], pa.array(sizes, pa.int64()),
             *(pa.array(x, pa.float64(), mask=sizes == 0) for x in (*means, means[0] - means[1]))],
            names=["doc_id", "n_bytes", "target_loss", "background_loss", "difference"])

    # The model grows with the corpus, so it is never broadcast, at no size.
    known = counted.select("block", "gram").join(model.hint("merge"), "gram")
    return held.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, "doc_id long, n_bytes long, target_loss double, background_loss double, "
               "difference double")
