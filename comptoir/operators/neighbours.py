"""The most similar vectors of every vector, through an index of cells.

1. Vectors of equal content are one node, however many there are.
2. A bounded random sample of the nodes are pivots.  Each node belongs to the
   cell of its most similar pivot.  A dense region gets many pivots, so cells
   stay of similar size.
3. A node's neighbours are looked up in the cells whose pivots are most similar
   to its own.  How many cells that takes is measured: for a sample of nodes
   the true neighbours are found among all vectors, and as many cells are
   opened as the wanted recall needs.
4. Every pair of blocks to compare is one row, so no task holds more than two
   blocks of vectors.  Cells that are to be looked up in each other are one pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.materialize import store

#: Vectors that a cell holds on average, at least; it grows with the square root of all vectors.
CELL_SIZE = 4096
#: Nodes whose true neighbours are determined to measure the recall.
QUERIES = 256


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: entries, all of them finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return (F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _sample(nodes: DataFrame, size: int, salt: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """About ``size`` random nodes: ids and unit vectors for each length of vector."""
    rows = nodes.orderBy(F.xxhash64("node", F.lit(salt))).limit(size).toPandas()
    return {int(length): (own["node"].to_numpy(), np.stack([np.frombuffer(x) for x in own["unit"]]))
            for length, own in rows.groupby("length")}


def _meetings(lookups: DataFrame) -> DataFrame:
    """Each pair of cells once, if ``cell`` is looked up in ``other`` (``forth``) or the reverse (``back``).

    The lower number comes first in half of the pairs, so both columns hold all cells alike.
    """
    low, high = F.least("from", "to"), F.greatest("from", "to")
    even = (F.col("from") + F.col("to")) % 2 == 0
    return (lookups.select("length", F.col("cell").alias("from"), F.col("other").alias("to"))
            .withColumns({"cell": F.when(even, low).otherwise(high), "other": F.when(even, high).otherwise(low)})
            .groupBy("length", "cell", "other").agg(
                F.max(F.col("from") == F.col("cell")).alias("forth"),
                F.max(F.col("from") != F.col("cell")).alias("back")))


def nearest(vectors: DataFrame, k: int = 10, recall: float = 0.98, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors of highest cosine similarity to each: id, ``rank``, neighbour, similarity.

    Ties go to the smaller id.  Only vectors of the same length are compared.
    Vectors that are null, empty, all zero or hold a null or non-finite entry
    are left out.  About ``recall`` of the true neighbours are found; pairs of
    equal vectors always are.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(
        _usable(F.col("vector")))
    distinct = usable.groupBy("vector").agg(F.min("id").alias("node"))
    members = store(usable.join(distinct, "vector").select("id", "node"), "vector-members")

    def unit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(x, dtype=np.float64) for x in batch["vector"].to_pylist()]
            found = [x / np.abs(x).max() for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([len(x) for x in found], pa.int32()),
                 pa.array([(x / np.linalg.norm(x)).tobytes() for x in found], pa.binary())],
                names=["node", "length", "unit"])

    nodes = store(distinct.mapInArrow(unit, "node long, length int, unit binary"), "vector-nodes")
    count = nodes.count()
    pivots = {length: x for length, (_, x) in
              _sample(nodes, ceil(count / max(CELL_SIZE, sqrt(count))), "pivots").items()}
    shared = spark.sparkContext.broadcast(pivots)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, cells = batch["length"].to_numpy(), np.zeros(len(batch), dtype=np.int32)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                if length in shared.value:
                    found = np.stack([np.frombuffer(batch["unit"][int(x)].as_py()) for x in own])
                    cells[own] = (found @ shared.value[length].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells)], names=[*batch.schema.names, "cell"])

    placed = store(nodes.mapInArrow(place, "node long, length int, unit binary, cell int"), "vector-cells")
    sizes = store(placed.groupBy("length", "cell").agg(
        F.ceil(F.count(F.lit(1)) / (2 * CELL_SIZE)).alias("parts")), "cell-sizes")

    def gather(table: pa.Table) -> pa.Table:
        return pa.table({"length": table["length"][:1], "cell": table["cell"][:1],
                         "nodes": [table["node"].to_numpy().tobytes()],
                         "units": [b"".join(table["unit"].to_pylist())]})

    blocks = store(placed.join(sizes, ["length", "cell"])
                   .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
                   .groupBy("length", "cell", "part")
                   .applyInArrow(gather, "length int, cell int, nodes binary, units binary"), "vector-blocks")

    def best(a: np.ndarray, b: np.ndarray, ids: np.ndarray, own: np.ndarray) -> tuple:
        """Places and similarities of the ``k`` vectors of ``b`` most similar to each of ``a``."""
        alike = a @ b.T
        alike[own[:, None] == ids[None]] = -np.inf
        some = min(k, len(ids))
        at = np.argpartition(-alike, some - 1, axis=1)[:, :some]
        return at, np.take_along_axis(alike, at, axis=1)

    queries = spark.sparkContext.broadcast(_sample(nodes, QUERIES, "queries"))

    def true_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(x, 1).to_pylist()[0] for x in range(len(batch))):
                own, units = queries.value.get(row["length"], ((), None))
                if len(own):
                    ids = np.frombuffer(row["nodes"], dtype=np.int64)
                    at, alike = best(units, np.frombuffer(row["units"]).reshape(len(ids), -1), ids, own)
                    yield pa.RecordBatch.from_pydict({
                        "query": np.repeat(own, at.shape[1]), "alike": alike.ravel(),
                        "length": np.full(at.size, row["length"], dtype=np.int32),
                        "cell": np.full(at.size, row["cell"], dtype=np.int32)})

    first = Window.partitionBy("query").orderBy(F.desc("alike"))
    truth = (blocks.mapInArrow(true_neighbours, "query long, alike double, length int, cell int")
             .withColumn("place", F.row_number().over(first)).where(F.col("place") <= k)
             .where(F.col("alike") > F.lit(float("-inf")))
             .join(placed.select(F.col("node").alias("query"), F.col("cell").alias("own")), "query")
             .select("length", "own", "cell").toPandas())
    order = {length: np.argsort(np.argsort(-(x @ x.T), axis=1), axis=1) for length, x in pivots.items()}
    needed = sorted(order[length][own, cell] if length in order else 0
                    for length, own, cell in truth.itertuples(index=False))
    opened = needed[min(len(needed) - 1, ceil(recall * len(needed)))] + 1 if needed else 1

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, cell in zip(batch["length"].to_pylist(), batch["cell"].to_pylist()):
                own = shared.value.get(length)
                others = np.zeros(1, dtype=np.int64) if own is None else \
                    np.argsort(-(own @ own[cell]), kind="stable")[:opened]
                yield pa.RecordBatch.from_pydict({
                    "length": np.full(len(others), length, dtype=np.int32),
                    "cell": np.full(len(others), cell, dtype=np.int32),
                    "other": others.astype(np.int32)})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(x, 1).to_pylist()[0] for x in range(len(batch))):
                sides = [(ids := np.frombuffer(row[f"{x}nodes"], dtype=np.int64),
                          np.frombuffer(row[f"{x}units"]).reshape(len(ids), -1)) for x in ("", "other_")]
                for (own, a), (ids, b) in [sides] * row["forth"] + [sides[::-1]] * row["back"]:
                    for begin in range(0, len(own), 1024):
                        part = slice(begin, begin + 1024)
                        at, alike = best(a[part], b, ids, own[part])
                        ends = np.arange(len(at) + 1, dtype=np.int32) * at.shape[1]
                        found = pa.StructArray.from_arrays(
                            [pa.array(-alike.ravel()), pa.array(ids[at].ravel())], names=["order", "node"])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own[part]), pa.ListArray.from_arrays(pa.array(ends), found)],
                            names=["node", "found"])

    pairs = (_meetings(sizes.select("length", "cell").mapInArrow(probe, "length int, cell int, other int"))
             .join(blocks, ["length", "cell"])
             .join(blocks.select("length", F.col("cell").alias("other"),
                                 F.col("nodes").alias("other_nodes"),
                                 F.col("units").alias("other_units")), ["length", "other"]))
    merged = F.sort_array(F.flatten(F.collect_list("found")))
    candidates = (pairs.select("forth", "back", "nodes", "units", "other_nodes", "other_units")
                  .mapInArrow(compare, "node long, found array<struct<order: double, node: long>>")
                  .groupBy("node").agg(F.slice(merged, 1, k).alias("found"))
                  .select("node", F.explode(F.concat("found", F.array(F.struct(
                      F.lit(-1.0).alias("order"), "node")))).alias("found"))
                  .where(F.col("found.order") < F.lit(float("inf"))))
    # A node stands for its k + 1 smallest ids: no more can be among the k nearest of a vector.
    smallest = Window.partitionBy("node").orderBy("id")
    copies = (members.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
              .groupBy(F.col("node").alias("other")).agg(F.collect_list("id").alias("ids")))
    ranked = F.sort_array(F.flatten(F.collect_list(F.transform(
        "ids", lambda x: F.struct(F.col("found.order").alias("order"), x.alias("id"))))))
    lists = store(candidates.join(copies, F.col("found.node") == F.col("other")).groupBy("node")
                  .agg(F.slice(ranked, 1, k + 1).alias("found")), "neighbours")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, k)
    return (members.join(lists, "node").select("id", F.posexplode(others).alias("place", "near"))
            .select(F.col("id").alias(id_column), (F.col("place") + 1).alias("rank"),
                    F.col("near.id").alias("neighbour_id"),
                    (-F.col("near.order")).alias("similarity")))
