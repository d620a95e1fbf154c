"""A word index that grows, and the vector index, on made-up rows."""

import numpy as np
import pytest

from comptoir.operators import neighbours, search


def test_index_grows_and_replaces_files(spark, workdir):
    index = f"{workdir}/index"
    lines = lambda rows: spark.createDataFrame(rows, "path string, value string")
    search.add_files(lines([("a", "Banane verte"), ("a", "l'été"), ("b", "banane BANANE"), ("c", "")]), index)
    found = search.search(spark, index, ["BANANE", "banane banane", "été", "xyz"]).collect()
    assert [(r.search, r.rank, r.path) for r in sorted(found)] == [
        ("BANANE", 1, "b"), ("BANANE", 2, "a"), ("banane banane", 1, "b"), ("banane banane", 2, "a"),
        ("été", 1, "a")]
    search.add_files(lines([("b", "pomme"), ("d", "pomme banane")]), index)
    found = search.search(spark, index, ["banane pomme"], k=2).collect()
    assert [(r.rank, r.path) for r in sorted(found)] == [(1, "d"), (2, "b")]
    at_once = f"{workdir}/at-once"
    search.add_files(lines([("a", "Banane verte\nl'été"), ("b", "pomme"), ("c", ""), ("d", "pomme banane")]),
                     at_once)
    assert search.search(spark, at_once, ["banane pomme"], k=2).collect() == found


@pytest.mark.parametrize("cell", [30, 4096])
def test_nearest_vectors(spark, monkeypatch, cell):
    """Small cells force the index to open some cells only; copies are neighbours like others."""
    monkeypatch.setattr("comptoir.operators.neighbours.CELL_SIZE", cell)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = (centres[rng.integers(0, 12, 900)] + 0.2 * rng.normal(size=(900, 8))).tolist()
    rows[100:140], rows[200:203] = [rows[100]] * 40, [rows[200]] * 3
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [1.0] * 7]
    short = [[1.0, 2.0], [2.0, 4.0], [1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(rows + odd + short)), "vec_id long, embedding array<double>")
    found = neighbours.nearest(table).toPandas()
    values = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    alike = values @ values.T
    np.fill_diagonal(alike, -2)
    tenth = -np.sort(-alike, axis=1)[:, 9]
    long = found[found["vec_id"] < 900]
    assert len(long) == 9000 and not found.duplicated(["vec_id", "neighbour_id"]).any()
    true = alike[long["vec_id"], long["neighbour_id"]]
    assert np.abs(true - long["similarity"]).max() < 1e-9
    assert (true >= tenth[long["vec_id"]] - 1e-5).mean() >= 0.95
    copies = long[long["vec_id"] == 120].sort_values("rank")["neighbour_id"].tolist()
    assert copies == list(range(100, 110))
    rest = found[found["vec_id"] >= 900].sort_values(["vec_id", "rank"])
    assert rest[["vec_id", "rank", "neighbour_id"]].values.tolist() == [
        [906, 1, 907], [906, 2, 908], [907, 1, 906], [907, 2, 908], [908, 1, 906], [908, 2, 907]]
    assert neighbours.nearest(table.limit(0)).count() == 0


def test_cells_meet_once(spark):
    """Two cells that are looked up in each other are one pair, so their vectors travel once."""
    lookups = [(8, 1, 1), (8, 1, 2), (8, 2, 1), (8, 3, 1), (2, 1, 2)]
    found = neighbours._meetings(spark.createDataFrame(lookups, "length int, cell int, other int"))
    assert sorted(map(tuple, found.collect())) == [
        (2, 2, 1, False, True), (8, 1, 1, True, False), (8, 1, 3, False, True), (8, 2, 1, True, True)]
