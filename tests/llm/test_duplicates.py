"""Passage, line and near-copy removal against plain Python over the same rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from comptoir.llm.graph import components
from comptoir.llm.lines import remove_repeated_lines
from comptoir.llm.passages import remove_repeated_passages
from comptoir.llm.similar import similar_documents
from comptoir.operators.materialize import store
from comptoir.session import scratch_root
from comptoir.sources import files
from tests.llm.rows import WORDS, documents, frame


def passages_by_hand(rows, size):
    seen, result = set(), {}
    for doc, text in sorted(rows):
        words, gone = WORDS.findall(text or ""), set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if window in seen:
                gone.update(range(k, k + size))
            seen.add(window)
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        result[doc] = (len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    return result


@pytest.mark.parametrize("bits", [20, 4])
def test_passages(spark, bits):
    """A sketch that is far too small flags every window; the result stays the same."""
    rows = documents()
    found = remove_repeated_passages(frame(spark, rows), 20, sketch_bits=bits).collect()
    expected = passages_by_hand(rows, 20)
    assert {x.doc_id: tuple(x)[1:] for x in found} == expected
    assert sum(x[1] for x in expected.values()) > 500


def test_passages_of_repeated_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(30))
    found = remove_repeated_passages(frame(spark, [(2, text), (2, text), (None, text), (5, text)]))
    assert sorted((x.doc_id, x.n_removed) for x in found.collect()) == [(2, 0), (2, 0), (5, 30)]
    assert remove_repeated_passages(frame(spark, [(1, "a")]).limit(0)).count() == 0


def lines_by_hand(rows, size):
    seen, result = set(), {}
    for doc, text in sorted(rows):
        lines, gone = (text or "").split("\n"), set()
        full = [k for k, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")]
        for k in range(len(full) - size + 1):
            run = tuple(lines[m] for m in full[k:k + size])
            if run in seen:
                gone.update(full[k:k + size])
            seen.add(run)
        result[doc] = (text and "\n".join(x for k, x in enumerate(lines) if k not in gone),
                       len(gone))
    return result


@pytest.mark.parametrize("size", [1, 2, 3])
def test_lines(spark, size):
    import random
    rng = random.Random(size)
    rows = [(k, "\n".join(rng.choices(["a", "b", "c", "d e", "f", "", " "], k=rng.randint(0, 12))))
            for k in range(120)] + [(500, None), (501, "a\n\n\nb\nc"), (502, "\n\n")]
    found = remove_repeated_lines(frame(spark, rows), size)
    assert found.columns == ["doc_id", "text", "bucket", "size", "shard", "n_removed"]
    assert {x.doc_id: (x.text, x.n_removed) for x in found.collect()} == lines_by_hand(rows, size)


def test_single_long_lines(spark):
    """A repeated line of 20 words goes wherever it stands; one of 19 stays."""
    long, short = (" ".join(f"w{k}" for k in range(n)) for n in (20, 19))
    unspaced = "".join(chr(0x4E00 + k) for k in range(20))
    rows = [(1, f"a\n{long}\nb\n{short}\nc\n{unspaced}"), (2, f"d\n{long}\n \ne\n{short}\nf"),
            (3, long), (4, short), (5, f"{long}\ng\n{long}"), (6, f"h\n{unspaced}"), (7, unspaced[1:])]
    found = {x.doc_id: (x.text, x.n_removed) for x in
             remove_repeated_lines(frame(spark, rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: (f"d\n \ne\n{short}\nf", 1), 3: ("", 1), 4: (short, 0),
                     5: ("g", 2), 6: ("h", 1), 7: (unspaced[1:], 0)}


def test_lines_of_a_table_with_any_column_names(spark):
    rows = spark.createDataFrame([(1, "a\nb", 1, 2, 3), (2, "a\nb\nc", 4, 5, 6)],
                                 "doc_id long, text string, _removed int, _doc_id int, removed int")
    found = remove_repeated_lines(rows)
    assert found.columns == [*rows.columns, "n_removed"]
    assert sorted(map(tuple, found.collect())) == [(1, "a\nb", 1, 2, 3, 0), (2, "c", 4, 5, 6, 2)]


def test_lines_without_id_stay(spark):
    found = remove_repeated_lines(frame(spark, [(1, "a\nb"), (None, "a\nb"), (1, "a\nb")]))
    assert {x.text for x in found.collect()} == {"a\nb"}


def groups_by_hand(rows):
    sets, root = {}, {}
    for doc, text in rows:
        words = WORDS.findall((text or "").lower())
        sets[doc] = ({tuple(words[k:k + 5]) for k in range(len(words) - 4)}
                     or ({tuple(words)} if words else set()))
        root[doc] = doc

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sorted(sets):
        for b in (b for b in sets if b < a and sets[a] and sets[b]):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in sets}


@pytest.mark.parametrize("limit", [250, 2])
def test_near_copies(spark, monkeypatch, limit):
    """Groups of two documents at most force every link to be found across groups."""
    monkeypatch.setattr("comptoir.llm.similar.GROUP_LIMIT", limit)
    base = [f"word{k}" for k in range(60)]
    chain = [(1000 + k, " ".join(base[k:] + [f"new{m}" for m in range(k)])) for k in range(12)]
    rows = documents() + chain
    found = similar_documents(frame(spark, rows), sketch_bits=20).collect()
    expected = groups_by_hand(rows)
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == expected
    assert expected[1011][1] == 1000


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    links += [(200 + k, 200) for k in range(1, 50)]
    found = {x.node: x.component for x in
             components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == ({k: 0 for k in range(41)} | {90: 90, 95: 90, 100: 90}
                     | {200 + k: 200 for k in range(50)})
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_only_texts_with_a_possible_partner_are_compared(spark, monkeypatch):
    """However small the sketch, texts that share nothing are left out before any grouping."""
    from comptoir.llm import similar
    stored = {}

    def keep(df, label):
        stored[label] = store(df, label)
        return stored[label]

    monkeypatch.setattr(similar, "store", keep)
    alone = [(k, " ".join(f"w{k}x{m}" for m in range(200))) for k in range(30)]
    near = [(100 + k, " ".join([f"n{k}"] + [f"same{m}" for m in range(200)])) for k in range(2)]
    found = similar_documents(frame(spark, alone + near), sketch_bits=4).collect()
    assert {x.doc_id: x.component_id for x in found} == {k: k for k in range(30)} | {100: 100, 101: 100}
    members = stored["groups"].select(F.explode("members")).collect()
    assert {x[0] for x in members} == {100, 101}


def test_near_copies_delete_their_texts_and_open_sets(spark):
    """They take as much disk as the groups each, so they go before the result is used."""
    root = scratch_root(spark)
    before = {name for name, _, _ in files.list_status(spark, root)}
    found = similar_documents(frame(spark, documents()), sketch_bits=20)
    left = {name for name, _, _ in files.list_status(spark, root)} - before
    assert {name.rsplit("-", 1)[0] for name in left} == {"sets", "nodes", "groups", "placed"}
    assert found.count() == len(documents())
