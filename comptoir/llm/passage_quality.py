"""Document quality from its passages: attention-based multiple-instance learning.

Labels say whether a document is good, not which passage makes it so.  A
document is a bag of passages.  Each passage is encoded by a small network.
Gated attention learns, from the labels of documents alone, how much each
passage counts, and the score is a logistic function of the weighted mean of
the encoded passages.

A passage is described by its shares of kinds of characters and of hashed
words, by its word lengths, and by how much it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import Words, blocks, text_bytes

#: Words in a passage; the last one of a text may be shorter.
PASSAGE = 64
#: Passages of one document that the training looks at, evenly spread; scores use all.
_TRAINED_PASSAGES = 64
_HASHED = 128
_EXTRA = 5
#: Kinds of bytes: each ASCII mark on its own; small letters, capitals, digits, breaks, others.
_KIND = np.zeros(256, dtype=np.int64)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 1, 2, 3, 4
_KIND[[10, 13]] = 5
_MARKS = [code for code in range(32, 127) if not chr(code).isalnum()]
_KIND[_MARKS] = 6 + np.arange(len(_MARKS))
_KINDS = 6 + len(_MARKS)
FEATURES = _KINDS + _HASHED + _EXTRA


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each text's passages begin and the last ends.

    A text without words is one passage.
    """
    words = Words(texts)
    per_text = np.maximum(1, -(-np.diff(words.bounds) // PASSAGE))
    first = np.r_[0, np.cumsum(per_text)]
    place = np.arange(len(words.row)) - words.bounds[words.row]
    passage, count = first[words.row] + place // PASSAGE, int(first[-1])
    begins = np.repeat(words.offsets[:-1], per_text)
    opening = (place % PASSAGE == 0) & (place > 0)
    begins[passage[opening]] = words.starts[opening]
    sizes = np.diff(np.r_[begins, len(words.data)])
    kinds = np.bincount(np.repeat(np.arange(count), sizes) * _KINDS + _KIND[words.data],
                        minlength=count * _KINDS).reshape(count, _KINDS)
    hashes = words.hashes
    hashed = np.bincount(passage * _HASHED + (hashes >> np.uint64(57)).astype(np.int64),
                         minlength=count * _HASHED).reshape(count, _HASHED)
    held = np.bincount(passage, minlength=count)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((hashes, passage))
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    share = lambda flags, of: np.bincount(of, weights=flags, minlength=count) / np.maximum(held, 1)
    lengths = (words.ends - words.starts).astype(float)
    return np.c_[kinds / np.maximum(sizes, 1)[:, None], hashed / np.maximum(held, 1)[:, None],
                 share(again, passage), share(new, passage[order]), np.log1p(held),
                 np.log1p(share(lengths, passage)), share(lengths > 20, passage)].astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageModel:
    """Means and scales of the features, and the weights of the network by name."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All layers; ``attention`` sums to 1 over the passages of a document."""
        w, starts, document = self.weights, first[:-1], np.repeat(np.arange(len(first) - 1), np.diff(first))
        encoded = np.tanh(features @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(encoded @ w["signal"]), _sigmoid(encoded @ w["gate"])
        weight = (signal * gate) @ w["attend"]
        weight = np.exp(weight - np.maximum.reduceat(weight, starts)[document])
        attention = weight / np.add.reduceat(weight, starts)[document]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return {"document": document, "encoded": encoded, "signal": signal, "gate": gate,
                "attention": attention, "pooled": pooled,
                "score": _sigmoid(pooled @ w["score"] + w["score_bias"])}

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray
                  ) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        w, x = self.weights, self.forward(features, first)
        error = (x["score"] - labels) / len(labels)
        pulled = (error[:, None] * w["score"])[x["document"]]
        slope = (pulled * x["encoded"]).sum(axis=1)
        mean = np.add.reduceat(x["attention"] * slope, first[:-1])[x["document"]]
        attend = x["attention"] * (slope - mean)
        gated = attend[:, None] * w["attend"]
        signal = gated * x["gate"] * (1 - x["signal"] ** 2)
        gate = gated * x["signal"] * x["gate"] * (1 - x["gate"])
        encoded = x["attention"][:, None] * pulled + signal @ w["signal"].T + gate @ w["gate"].T
        encoded *= 1 - x["encoded"] ** 2
        return {"encode": features.T @ encoded, "encode_bias": encoded.sum(axis=0),
                "signal": x["encoded"].T @ signal, "gate": x["encoded"].T @ gate,
                "attend": (x["signal"] * x["gate"]).T @ attend, "score": x["pooled"].T @ error,
                "score_bias": error.sum(keepdims=True)}

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -10, 10)


def _fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, width: int, epochs: int,
         rate: float, decay: float, batch: int = 64) -> PassageModel:
    """Adam over batches of documents."""
    random = np.random.default_rng(5)
    shapes = {"encode": (FEATURES, width), "encode_bias": (width,), "signal": (width, width // 2),
              "gate": (width, width // 2), "attend": (width // 2,), "score": (width,), "score_bias": (1,)}
    model = PassageModel(features.mean(axis=0), features.std(axis=0) + 1e-3, {
        name: (random.normal(size=shape) / np.sqrt(shape[0]) * (len(shape) > 1)).astype(np.float32)
        for name, shape in shapes.items()})
    for name in ("attend", "score"):
        model.weights[name] = (random.normal(size=shapes[name]) / width).astype(np.float32)
    moments = {name: [np.zeros(shape, dtype=np.float32)] * 2 for name, shape in shapes.items()}
    features, step = model.scaled(features), 0
    starts = np.arange(0, len(labels), batch)
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        for begin in random.permutation(starts):
            end, step = min(begin + batch, len(labels)), step + 1
            own = first[begin:end + 1]
            for name, slope in model.gradients(features[own[0]:own[-1]], own - own[0],
                                               labels[begin:end]).items():
                a, b = moments[name]
                moments[name] = a, b = 0.9 * a + 0.1 * slope, 0.999 * b + 0.001 * slope**2
                move = a / (1 - 0.9**step) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
                model.weights[name] = model.weights[name] - pace * (move + decay * model.weights[name])
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000, width: int = 24, epochs: int = 15,
          rate: float = 0.005, decay: float = 0.02, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> PassageModel | None:
    """Fit a model on about ``sample`` labelled documents, chosen by a hash of the id.

    A document is good if its label is 1.  Null labels and ids are left out, and
    rows that repeat an id are documents of their own.  None without any label.
    """
    labels = labels.select(F.col(id_column).cast("long").alias("doc_id"),
                           (F.col(label_column) == 1).alias("good")).where(
        "doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(F.max("good").alias("good"))
    share = min(1.0, sample / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
                          < int(share * (1 << 30)))
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            features, first = passage_features(part["text"])
            spread = [np.unique(np.linspace(a, b - 1, _TRAINED_PASSAGES).astype(np.int64))
                      for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), part["good"].combine_chunks(),
                 pa.array([features[x].tobytes() for x in spread], pa.binary())],
                names=["doc_id", "good", "features"])

    # The chosen labels are about ``sample`` rows at any size of the corpus.
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "good").mapInArrow(
        describe, "doc_id long, good boolean, features binary").toArrow()
    if not len(rows):
        return None
    # The order of documents must not depend on how tasks were scheduled.
    rows = rows.take(np.lexsort((rows["good"].to_numpy(), rows["doc_id"].to_numpy() * 0x9E3779B1 % (1 << 31))))
    data, ends = text_bytes(rows["features"])
    features = data.view(np.float32).reshape(-1, FEATURES)
    return _fit(features, ends // (4 * FEATURES), rows["good"].to_numpy().astype(np.float32), width,
                epochs, rate, decay)


def score(docs: DataFrame, model: PassageModel | None, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Probability that each document is good, from all its passages: ``doc_id`` and ``score``.

    Null texts count as empty, and an empty text is one passage without words.
    Only the text is looked at; rows with a null or repeated id are scored like
    any other.  Without a model every score is 0.5.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            if model is None:
                found = np.full(len(part), 0.5)
            else:
                features, first = passage_features(part["text"])
                found = model.forward(model.scaled(features), first)["score"]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), pa.array(found, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInArrow(run, "doc_id long, score double")
