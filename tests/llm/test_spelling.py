"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from comptoir.llm import spelling


def single_edit(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_hand(counts, times):
    near = {w: [x for x in counts if single_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None)
            for w in counts}


@pytest.mark.parametrize("cells", [1 << 21, 40])
def test_variants(spark, monkeypatch, cells):
    """Words of few letters have many near ones; small matrices are compared piece by piece."""
    monkeypatch.setattr(spelling, "_CELLS", cells)
    rng = random.Random(6)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(300)]
    words += ["a" * 7, "a" * 8, "a" * 9, "b" * 60, "b" * 61, "b" * 59 + "a", "x" * 3000, "x" * 2999 + "y",
              "étagère", "etagère", "étagères"]
    counts = Counter()
    texts = []
    for _ in range(400):
        picked = [words[min(int(rng.expovariate(0.02)), len(words) - 1)] for _ in range(rng.randint(0, 30))]
        picked += rng.sample(words, 3)
        counts.update(picked)
        texts.append(" ".join(x.upper() if x.isascii() and rng.random() < 0.3 else x + rng.choice([",", "1", ""])
                              for x in picked))
    rows = [(k, x, 1, "x") for k, x in enumerate([*texts, None, "", " \n", "1234567"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, word string")
    found = spelling.spelling_variants(docs, times=3).collect()
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    expected = by_hand(counts, 3)
    assert {r.word: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert any(form and root != form for form, root, *_ in expected.values())


def test_nothing_to_compare(spark):
    docs = spark.createDataFrame([(1, None), (2, "unique words only")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    once = spelling.spelling_variants(docs, min_count=1, min_length=1).collect()
    assert {(r.word, r.form, r.root, r.n, r.n_near) for r in once} == {
        (w, None, w, 1, 0) for w in ("unique", "words", "only")}
