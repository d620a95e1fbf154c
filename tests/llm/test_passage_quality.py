"""The passage classifier: features, slopes, and accuracy on documents it has not seen."""

import random

import numpy as np
import pyarrow as pa

from comptoir.llm import passage_quality as quality


def test_passages_of_a_text():
    texts = [" ".join(["word"] * 100), None, "", "Ab 1!\n" * 3, " \n", "é" * 70]
    features, first = quality.passage_features(pa.array(texts))
    assert first.tolist() == [0, 2, 3, 4, 5, 6, 7] and features.shape == (7, quality.FEATURES)
    assert np.isfinite(features).all()
    kinds, hashed = features[:, :quality._KINDS], features[:, quality._KINDS:-quality._EXTRA]
    assert np.allclose(kinds.sum(axis=1), [1, 1, 0, 0, 1, 1, 1])
    assert np.allclose(hashed.sum(axis=1), [1, 1, 0, 0, 1, 0, 1])
    assert np.allclose(features[:2, -5:-2], [[63 / 64, 1 / 64, np.log1p(64)], [35 / 36, 1 / 36, np.log1p(36)]])
    alone, _ = quality.passage_features(pa.array(texts[3:4]))
    assert np.array_equal(alone[0], features[4])


def test_slopes_match_small_changes():
    rng = np.random.default_rng(2)
    features, first = rng.normal(size=(9, quality.FEATURES)), np.array([0, 1, 5, 9])
    labels, width = np.array([1.0, 0.0, 1.0]), 4
    shapes = {"encode": (quality.FEATURES, width), "encode_bias": (width,), "signal": (width, 2),
              "gate": (width, 2), "attend": (2,), "score": (width,), "score_bias": (1,)}
    weights = {name: rng.normal(size=shape) * 0.3 for name, shape in shapes.items()}
    model = quality.PassageModel(np.zeros(1), np.ones(1), weights)

    def loss():
        score = model.forward(features, first)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, slope in model.gradients(features, first, labels).items():
        for at in [tuple(rng.integers(0, x) for x in shapes[name]) for _ in range(5)]:
            before = weights[name][at]
            values = []
            for move in (1e-5, -1e-5):
                weights[name][at] = before + move
                values.append(loss())
            weights[name][at] = before
            assert abs((values[0] - values[1]) / 2e-5 - slope[at]) < 1e-7


def test_one_bad_passage_spoils_a_long_document(spark):
    """Half of the long documents hold a single passage of symbols; the model never saw these."""
    rng = random.Random(1)
    word = lambda mark="": "".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) + mark
    rows = []
    for k in range(900):
        parts = [" ".join(word() for _ in range(64)) for _ in range(rng.randint(1, 8))]
        if k % 2:
            parts[rng.randrange(len(parts))] = " ".join(word("##") for _ in range(64))
        rows.append((k, " ".join(parts), 1 - k % 2, "x"))
    odd = [(901, None, None, "x"), (902, "", 1, "x"), (902, "", 1, "x"), (None, "a b", 0, "x"), (903, "é" * 9999, None, "x")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int, score string")
    seen = table.where("doc_id < 600 OR doc_id > 900 OR doc_id IS NULL")
    model = quality.train(seen.select("doc_id", "text"), seen.select("doc_id", "quality"))
    found = quality.score(table, model).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    unseen = {r.doc_id: r.score for r in found if r.doc_id and 600 <= r.doc_id < 900}
    assert np.mean([(score > 0.5) == (doc % 2 == 0) for doc, score in unseen.items()]) > 0.95
    again = quality.train(seen.repartition(7).select("doc_id", "text"), seen.select("doc_id", "quality"))
    assert all(np.array_equal(model.weights[name], again.weights[name]) for name in model.weights)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    assert model is None and quality.score(docs, model).first().score == 0.5
    assert quality.score(docs.limit(0), model).count() == 0
