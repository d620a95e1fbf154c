"""Groups of documents whose sets of word shingles are nearly equal.

Exact for any corpus: every two different texts whose Jaccard similarity
reaches the threshold are linked, and a document's component is the smallest
id reachable over links.

1. Equal sets are one node, however many copies there are.
2. A document with too many shingles that occur nowhere else has no partner.
   Only the other nodes go on, often a small part of all texts.  A count-min
   sketch of their shingles gives these one common order, rare ones first.  Two
   similar sets share one of their first shingles.
3. Similar documents are put into groups of bounded size by their smallest
   hash.  The token-group matrix holds, for each shingle, the groups it leads
   to; only groups that share a shingle meet.
4. Where two groups meet, the union of the tokens of one bounds the overlap
   that a document of the other can have with any member.  Only documents that
   pass this bound open the group and are compared with its members.
5. Each group first meets one other per shingle.  What is linked by then is one
   class, and only groups of different classes meet after that.  So the work for
   many near copies of one text grows with their number, not with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.graph import components
from comptoir.llm.shared import set_digest, shared_sets
from comptoir.llm.sketch import merged_sketch
from comptoir.llm.words import Words, blocks, mix, windows
from comptoir.operators.materialize import store, store_only

#: Documents that one group holds at most; larger groups are split.
GROUP_LIMIT = 250


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a shorter text is one shingle."""
    words = Words(texts, lower=True)
    hashes, bounds = words.hashes, words.bounds
    found = windows(hashes, size)
    sets = []
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - first >= size:
            sets.append(np.unique(found[first:end - size + 1]))
        elif end > first:
            whole = np.full(1, end - first, dtype=np.uint64)
            for k in range(first, end):
                whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + hashes[k])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


class _Group:
    """Documents with their sets, laid out for counting overlaps."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, tokens: np.ndarray):
        self.ids, self.sizes, self.tokens = ids, sizes, tokens
        self.ends = np.cumsum(sizes)

    def links(self, other: _Group, percent: int) -> list[tuple[int, int]]:
        """Links from these documents to the other group's, without redundant ones."""
        owner = np.repeat(np.arange(len(other.ids)), other.sizes)
        order = np.argsort(other.tokens, kind="stable")
        owner, tokens = owner[order], other.tokens[order]
        low = np.searchsorted(tokens, self.tokens)
        counts = np.searchsorted(tokens, self.tokens, side="right") - low
        bound = np.add.reduceat(counts > 0, self.ends - self.sizes)
        root = {int(x): int(x) for x in np.r_[self.ids, other.ids]}

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        links = []
        for k in np.flatnonzero(100 * bound >= percent * self.sizes):
            own = slice(self.ends[k] - self.sizes[k], self.ends[k])
            lows, many = low[own], counts[own]
            at = np.repeat(lows - (np.cumsum(many) - many), many) + np.arange(many.sum())
            shared = np.bincount(owner[at], minlength=len(other.ids))
            union = self.sizes[k] + other.sizes - shared
            for m in np.flatnonzero(100 * shared >= percent * union):
                a, b = int(self.ids[k]), int(other.ids[m])
                if find(a) != find(b):
                    root[find(a)] = find(b)
                    links.append((a, b))
        return links


def _read(row: dict, side: str = "") -> _Group:
    return _Group(np.frombuffer(row[f"ids{side}"], np.int64),
                  np.frombuffer(row[f"sizes{side}"], np.int64),
                  np.frombuffer(row[f"tokens{side}"], np.uint64))


def _alike(percent: int) -> Column:
    """Whether documents of two groups can be similar by their sizes."""
    return ((F.col("most") * 100 >= F.col("least2") * percent)
            & (F.col("most2") * 100 >= F.col("least") * percent))


def _first_meetings(matrix: DataFrame, percent: int) -> DataFrame:
    """Each group with the first group that one of its shingles leads to."""
    first = matrix.groupBy("token").agg(F.min(F.struct("group", "least", "most")).alias("first"))
    return store(matrix.select("token", *(F.col(x).alias(f"{x}2") for x in ("group", "least", "most")))
                 .join(first.select("token", "first.*"), "token")
                 .where(F.col("group") < F.col("group2")).where(_alike(percent))
                 .select("group", "group2").distinct(), "first-meetings")


def _classes(groups: DataFrame, linked: DataFrame) -> DataFrame:
    """``class`` of each group: its component if all its documents are linked, else the group itself."""
    members = groups.select("group", F.explode("members").alias("node")).join(linked, "node", "left")
    component = F.coalesce("component", "node")
    return members.groupBy("group").agg(F.min(component).alias("low"), F.max(component).alias("high")).select(
        "group", F.when(F.col("low") == F.col("high"), F.struct(F.lit(1).alias("linked"), F.col("low").alias("id")))
        .otherwise(F.struct(F.lit(0).alias("linked"), F.col("group").alias("id"))).alias("class"))


def _other_meetings(matrix: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of groups that share a shingle, but for those that are linked throughout.

    Classes meet first.  A large family of near copies is one class by then, so
    its groups are never paired with each other.
    """
    placed = store(matrix.join(classes, "group"), "classes")
    known = placed.groupBy("token", "class").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    other = lambda df, *names: df.select("token", *(F.col(x).alias(f"{x}2") for x in names))
    meeting = (known.join(other(known, "class", "least", "most"), "token")
               .where(F.col("class") < F.col("class2")).where(_alike(percent))
               .select("token", "class", "class2"))
    return (meeting.join(placed, ["token", "class"])
            .join(other(placed, "class", "group", "least", "most"), ["token", "class2"])
            .where(_alike(percent))
            .select(F.least("group", "group2").alias("group"), F.greatest("group", "group2").alias("group2"))
            .distinct())


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, sketch_bits: int = 27,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Component of each document over links of at least ``percent`` % Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` (size of the set of distinct runs of
    ``shingle`` words, A-Z lower-cased) and ``component_id`` (the smallest
    linked id, possibly the document's own).

    A text of fewer words is one shingle.  A null text, or one without words,
    has an empty set and no links.  Rows without an id are left out; rows that
    repeat an id are nodes of that one id.  Other columns are ignored.

    The broadcast sketch has little more than 2**sketch_bits bits.  It holds the shingles of
    documents that may have a partner; with many more than that, their order is less good, but
    the result stays the same.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).where("doc_id IS NOT NULL")

    described = store(shared_sets(docs, lambda texts: _shingle_sets(texts, shingle), percent), "sets")
    nodes = store(described.where("digest IS NOT NULL").groupBy("digest")
                  .agg(F.min("doc_id").alias("node")), "nodes")
    placed = store_only(docs.sparkSession, lambda keep_latest: _placed(
        docs, described, nodes, shingle, percent, sketch_bits, keep_latest), "placed")
    return described.select("doc_id", "size", "digest").join(placed, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"))


def _placed(docs: DataFrame, described: DataFrame, nodes: DataFrame, shingle: int, percent: int,
            sketch_bits: int, keep_latest: Callable[[], None]) -> DataFrame:
    """``digest`` and ``component`` of each node, by steps 2 to 5 of the module's description."""
    chosen = store(described.where("shared").select("doc_id", "digest").join(
        nodes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
        .select("doc_id").distinct(), "chosen")
    docs = store(docs.join(chosen, "doc_id", "left_semi"), "chosen-texts")

    def all_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for table in blocks(batches):
            yield np.concatenate(_shingle_sets(table["text"], shingle))

    sketch = merged_sketch(docs.select("text"), all_shingles, sketch_bits, 1, (2, 16))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            sets = _shingle_sets(table["text"], shingle)
            levels = sketch.level(np.concatenate(sets))
            rows, end = [], 0
            for doc, own in zip(table["doc_id"].to_pylist(), sets):
                size, level = len(own), levels[end:end + len(own)]
                end += size
                leading = size + percent * size // -100 + 1
                if size and np.count_nonzero(level == 0) < leading:
                    first = np.lexsort((own, level))[:leading]
                    rows.append({
                        "doc_id": doc, "size": size, "digest": set_digest(own),
                        "tokens": own.tobytes(), "likeness": mix(own).min().astype(np.int64),
                        "leading": own[first[level[first] > 0]].astype(np.int64)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", pa.int64()), ("size", pa.int64()), ("digest", pa.binary()),
                ("tokens", pa.binary()), ("likeness", pa.int64()),
                ("leading", pa.list_(pa.int64()))]))

    open_ = store(docs.mapInArrow(describe, "doc_id long, size long, digest binary, "
                                  "tokens binary, likeness long, leading array<long>"), "open-sets")
    sketch.discard()
    open_ = open_.join(nodes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
    parts = store(open_.groupBy("likeness").agg(
        F.ceil(F.count("*") / GROUP_LIMIT).alias("parts")), "parts")
    open_ = open_.join(parts, "likeness").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))

    def gather(table: pa.Table) -> pa.Table:
        group = _Group(table["doc_id"].to_numpy(), table["size"].to_numpy(),
                       np.concatenate([np.frombuffer(x.as_py(), np.uint64)
                                       for x in table["tokens"]]))
        leading = np.unique(table["leading"].combine_chunks().flatten().to_numpy())
        links = group.links(group, percent)
        return pa.table({
            "group": [int(group.ids.min())], "least": [int(group.sizes.min())],
            "most": [int(group.sizes.max())], "leading": [leading],
            "members": [group.ids], "ids": [group.ids.tobytes()], "sizes": [group.sizes.tobytes()],
            "tokens": [group.tokens.tobytes()],
            "links": [[{"a": a, "b": b} for a, b in links]]}, schema=_GROUP)

    groups = store(open_.groupBy("likeness", "part").applyInArrow(gather, _GROUP_SQL), "groups")
    keep_latest()  # It tells which documents were compared.
    matrix = store(groups.select(F.explode("leading").alias("token"), "group", "least", "most"),
                   "matrix")
    content = ("ids", "sizes", "tokens")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()
                     for link in _read(row).links(_read(row, "2"), percent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    def links_between(pairs: DataFrame) -> DataFrame:
        return (pairs.join(groups.select("group", *content), "group")
                .join(groups.select(F.col("group").alias("group2"),
                                    *(F.col(x).alias(f"{x}2") for x in content)), "group2")
                .mapInArrow(compare, "a long, b long"))

    first = _first_meetings(matrix, percent)
    linked = components(groups.select(F.inline("links")).union(links_between(first)))
    rest = store(_other_meetings(matrix, _classes(groups, linked), percent).join(
        first, ["group", "group2"], "left_anti"), "meetings")
    if not rest.isEmpty():
        linked = components(linked.select(F.col("node").alias("a"), F.col("component").alias("b"))
                            .union(links_between(rest)))
    linked = linked.withColumnRenamed("node", "linked")
    return nodes.join(linked, nodes["node"] == linked["linked"], "left").select(
        "digest", F.coalesce("component", "node").alias("component"))


_GROUP = pa.schema([
    ("group", pa.int64()), ("least", pa.int64()), ("most", pa.int64()),
    ("leading", pa.list_(pa.int64())), ("members", pa.list_(pa.int64())), ("ids", pa.binary()),
    ("sizes", pa.binary()),
    ("tokens", pa.binary()),
    ("links", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))])
_GROUP_SQL = ("group long, least long, most long, leading array<long>, members array<long>, ids binary, "
              "sizes binary, tokens binary, links array<struct<a: long, b: long>>")
