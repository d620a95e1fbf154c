"""Spelling variants: words that differ from a far more frequent one by a single character.

Every pair of words that one inserted, deleted or replaced character turns
into each other is found.

1. Words are cut into segments.  A single edit changes one segment, so two such
   words share everything before and after it.  Words are grouped by what they
   have around each of their segments.
2. The words of a group are laid out as padded matrices of code points, from the
   left and from the right.  Comparing a block of rows with the rows a step
   further gives the common prefix and suffix of many pairs at once.  Together
   they reach the longer length minus one exactly for single edits.

A group holds words that differ within one short segment, so its size is
limited by the number of such segments in a language, not by the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import blocks
from comptoir.operators.materialize import store

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {code: code + 32 for code in range(65, 91)}
#: Characters in a segment; words of more than 48 have 16 segments.
_SEGMENT, _SEGMENTS = 3, 16
#: Distinct words that a task counts before it hands them on, and code points in a matrix.
_HELD, _CELLS = 200_000, 1 << 21


def word_counts(docs: DataFrame, min_length: int, text_column: str = "text") -> DataFrame:
    """Occurrences ``n`` of each run of Latin letters; A-Z count as a-z."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        batch = lambda: pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
        for part in blocks(batches):
            text = "\n".join(x or "" for x in part["text"].to_pylist()).translate(_LOWER)
            found.update(x for x in _RUN.findall(text) if len(x) >= min_length)
            if len(found) >= _HELD:
                yield batch()
                found.clear()
        yield batch()

    return (docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _width(length: Column) -> Column:
    return F.greatest(F.lit(_SEGMENT), F.ceil(length / _SEGMENTS)).cast("int")


def _surroundings(word: Column) -> Column:
    """What stands around each segment, seen as the longer and as the shorter word of a pair."""
    size = F.char_length(word)

    def around(length: Column) -> Column:
        width = _width(length)
        return F.transform(F.sequence(F.lit(0), length - 1, width), lambda start: F.struct(
            length.alias("length"), start.alias("start"),
            F.xxhash64(F.substring(word, F.lit(1), start), F.right(
                word, F.greatest(length - start - width, F.lit(0)))).alias("around")))

    return F.concat(around(size), around(size + 1))


def _aligned(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, and code points from the left and from the right, padded with zeros."""
    sizes = np.array([len(x) for x in words])
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    ends, places = np.cumsum(sizes), np.arange(sizes.max())
    inside = places < sizes[:, None]
    left = np.where(inside, points[np.minimum((ends - sizes)[:, None] + places, len(points) - 1)], 0)
    right = np.where(inside, points[np.maximum(ends[:, None] - 1 - places, 0)], 0)
    return sizes, left, right


def _single_edits(words: list[str], length: np.ndarray, start: np.ndarray, group: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of the same group that are a single edit apart within the group's segment."""
    sizes, left, right = _aligned(words)
    last = np.searchsorted(group, group, side="right")
    pairs, step, rows = [], 1, np.arange(len(words))
    shared = lambda side, a, b: np.where((same := side[a] == side[b]).all(axis=1), side.shape[1],
                                         same.argmin(axis=1))
    while len(rows := rows[rows + step < last[rows]]):
        for k in range(0, len(rows), most := max(1, _CELLS // left.shape[1])):
            a = rows[k:k + most]
            b = a + step
            short, long = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            prefix = np.minimum(shared(left, a, b), short)
            suffix = np.minimum(shared(right, a, b), short)
            width = np.maximum(_SEGMENT, -(-long // _SEGMENTS))
            # A pair may share several surroundings; it counts where its first difference lies.
            found = ((long == length[a]) & (prefix + suffix >= long - 1)
                     & (prefix // width * width == start[a]))
            pairs.append((a[found], b[found]))
        step += 1
    return tuple(np.concatenate([x[k] for x in pairs]) if pairs else rows for k in (0, 1))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) a single edit apart, both ways.

    Returns ``word``, ``near`` and ``near_n``.
    """
    grouped = words.select("word", "n", F.inline(_surroundings(F.col("word"))))
    keys = ["length", "start", "around"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive in the order of their groups; the last group of a batch may go on."""
        def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
            length, start, group = (table[x].to_numpy() for x in ("length", "start", "group"))
            names = table["word"].combine_chunks()
            a, b = _single_edits(names.to_pylist(), length, start, group)
            a, b = np.r_[a, b], np.r_[b, a]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(a)), names.take(pa.array(b)), pa.array(table["n"].to_numpy()[b])],
                names=["word", "near", "near_n"])

        waiting, number, before = None, 0, None
        for batch in batches:
            if not len(batch):
                continue
            columns = [batch[x].to_numpy() for x in keys]
            new = np.r_[before != tuple(x[0] for x in columns),
                        np.logical_or.reduce([x[1:] != x[:-1] for x in columns])]
            group = number + np.cumsum(new)
            number, before = int(group[-1]), tuple(x[-1] for x in columns)
            table = pa.Table.from_batches([batch]).append_column("group", pa.array(group))
            table = table if waiting is None else pa.concat_tables([waiting, table])
            group = table["group"].to_numpy()
            done = int(np.searchsorted(group, group[-1]))
            # Lengths rise, so the last row tells how many rows fit a matrix.
            most, begin = max(1, _CELLS // int(table["length"][-1].as_py())), 0
            while begin < done:
                end = int(np.searchsorted(group, group[min(begin + most, done - 1)], side="left"))
                end = done if begin + most >= done else end
                end = end if end > begin else int(np.searchsorted(group, group[begin], side="right"))
                yield from pairs(table.slice(begin, end - begin))
                begin = end
            waiting = table.slice(done)
        if waiting is not None:
            yield from pairs(waiting)

    return grouped.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        compare, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10,
                      text_column: str = "text") -> DataFrame:
    """Words with the frequent word that each is probably a misspelling of.

    Words are runs of Latin letters of at least ``min_length`` characters that
    occur ``min_count`` times or more in all texts.  One row per ``word``:

    - ``form``: the most frequent word a single edit away, of several the first
      in code-point order, if it is at least ``times`` as frequent; else null.
    - ``root``: where following forms ends; the word itself without a form.
    - ``n``, ``n_near`` (words a single edit away) and ``form_n``.

    Null and empty texts have no words.  Repeated rows count as often as they
    occur.  Other columns are ignored.
    """
    words = store(word_counts(docs, min_length, text_column).where(F.col("n") >= min_count), "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    better = -F.col("best.order") >= F.col("n") * times
    variants = store(words.join(near, "word", "left").select(
        "word", F.when(better, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, -F.col("best.order")).alias("form_n")), "variants")
    # Each form is times as frequent as its word, so chains are short; every round halves them.
    roots = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = store(roots.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")),
            "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return variants.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
