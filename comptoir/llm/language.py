"""Language identification by logistic regression on character n-grams.

Texts are lower-cased, everything but letters becomes a space, and runs of one
to three characters are hashed into a fixed number of features.  A feature's
value is its share of the text's n-grams times its inverse document frequency.
Document frequencies are counted over all labelled documents.  The weights are
fitted on a bounded sample of them, by follow-the-regularised-leader with
elastic-net penalties, which leaves most weights at zero.  A temperature,
fitted on documents kept out of the training, makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import blocks, mix, text_bytes

FEATURES = 1 << 16
ORDERS = (1, 2, 3)
_SCALE = 30.0
#: Prediction for texts without any letter.
UNDETERMINED = "und"


def _letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, letters only, one space between words; where texts begin.

    Each text stands between two spaces.
    """
    lowered = [(text or "").lower() for text in texts]
    sizes = np.array([len(text) + 2 for text in lowered], dtype=np.int64)
    points = np.frombuffer(f" {'  '.join(lowered)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds, inverse = np.unique(points, return_inverse=True)
    points = np.where(np.array([chr(x).isalpha() for x in kinds])[inverse], points, np.uint32(32))
    bounds = np.r_[0, np.cumsum(sizes)]
    keep = np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]
    keep[bounds[:-1]] = True
    return points[keep], np.r_[0, np.cumsum(keep)][bounds]


def _grams(points: np.ndarray, order: int) -> np.ndarray:
    """Feature of the n-gram that begins at each place."""
    value = np.full(len(points) - order + 1, order, dtype=np.uint64)
    for k in range(order):
        value = value * np.uint64(0x110001) + points[k:k + len(value)]
    return (mix(value) >> np.uint64(48)).astype(np.int64) % FEATURES


def _features(points: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """All n-grams of each text, repeats included."""
    grams = [_grams(points, order) if len(points) >= order else points[:0] for order in ORDERS]
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield np.concatenate([x[first:max(end - order + 1, first)]
                              for order, x in zip(ORDERS, grams)])


@dataclass
class LanguageModel:
    """Languages, weights per feature (inverse document frequency included), bias, temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        power = np.exp(scaled - scaled.max(axis=-1, keepdims=True))
        return power / power.sum(axis=-1, keepdims=True)


@dataclass
class _Vectors:
    """Sparse feature vectors in two flat arrays."""

    features: np.ndarray
    values: np.ndarray
    ends: np.ndarray

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.ends[row], self.ends[row + 1])
        return self.features[own], self.values[own]


def _fit(rows: _Vectors, chosen: np.ndarray, labels: np.ndarray, classes: int, rate: float,
         l1: float, l2: float, epochs: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by follow-the-regularised-leader; the last feature is the bias."""
    z = np.zeros((FEATURES + 1, classes))
    seen = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(seen[at])) / rate + l2)

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for k in order.permutation(chosen):
            at, values = rows[k]
            at, values = np.append(at, FEATURES), np.append(values, 1.0)
            own = weights(at)
            logits = values @ own
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[k]] -= 1
            slope = values[:, None] * error
            squares = seen[at] + slope**2
            z[at] += slope - (np.sqrt(squares) - np.sqrt(seen[at])) / rate * own
            seen[at] = squares
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def train(labelled: DataFrame, sample: int = 8000, least: int = 200, rate: float = 0.3,
          l1: float = 0.02, l2: float = 0.01, epochs: int = 3, id_column: str = "doc_id", text_column: str = "text",
          language_column: str = "lang") -> LanguageModel:
    """Fit a model on documents of known language.

    Document frequencies come from all rows.  The weights come from about
    ``sample`` rows, chosen by a hash of the id, and more of rare languages: about
    ``least`` rows of each, or all there are.  Rows with a null language are
    left out.  Without any labelled row, every text is undetermined.
    """
    labelled = labelled.select(F.col(id_column).cast("long").alias("doc_id"),
                               F.col(text_column).alias("text"),
                               F.col(language_column).alias("lang")).where("lang IS NOT NULL")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES, dtype=np.int64)
        for part in blocks(batches):
            last = np.full(FEATURES, -1)
            for k, grams in enumerate(_features(*_letters(part["text"].to_pylist()))):
                last[grams] = k
                found += last == k
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])],
                                         names=["feature", "docs"])

    documents = np.zeros(FEATURES)
    for feature, docs in labelled.select("text").mapInArrow(count, "feature long, docs long").groupBy(
            "feature").agg(F.sum("docs")).collect():
        documents[feature] = docs
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    total = sum(sizes.values())
    rarity = np.log((1 + total) / (1 + documents)) + 1

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            found = [np.unique(x, return_counts=True)
                     for x in _features(*_letters(part["text"].to_pylist()))]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), part["lang"].combine_chunks(),
                 pa.array([x.astype(np.int32).tobytes() for x, _ in found], pa.binary()),
                 pa.array([n.astype(np.int32).tobytes() for _, n in found], pa.binary())],
                names=["doc_id", "lang", "features", "counts"])

    shares = {lang: min(1.0, max(sample / total, least / size)) for lang, size in sizes.items()}
    share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang")) \
        if shares else F.lit(1.0)
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)
    rows = labelled.where(F.coalesce(chosen, F.lit(True))).mapInArrow(
        describe, "doc_id long, lang string, features binary, counts binary").toArrow().sort_by(
        [("doc_id", "ascending"), ("lang", "ascending")])
    languages = sorted(rows["lang"].unique().to_pylist())
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    labels = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    features, ends = text_bytes(rows["features"])
    counts, ends = text_bytes(rows["counts"])[0].view(np.int32), ends // 4
    features = features.view(np.int32)
    sizes = np.diff(np.r_[0, np.cumsum(counts)][ends])
    values = counts * rarity[features] * _SCALE / np.repeat(np.maximum(sizes, 1), np.diff(ends))
    vectors = _Vectors(features, values, ends)
    kept = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), bool)
    weights, bias = _fit(vectors, np.flatnonzero(~kept), labels, len(languages), rate, l1, l2,
                         epochs)
    model = LanguageModel(languages, weights * rarity[:, None] * _SCALE, bias, 1.0)
    if kept.any():
        logits = np.stack([values @ weights[at] + bias
                           for at, values in (vectors[k] for k in np.flatnonzero(kept))])
        truth = labels[kept]

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()

        model.temperature = min(np.geomspace(0.05, 20, 121), key=loss)
    return model


def predict(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Most likely language of every whole text: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the calibrated probability of the prediction.  A text that is
    null or has no letter is ``und`` with score 0.  Only the text is looked at;
    rows with a null or repeated id are predicted like any other.
    """
    languages = [*model.languages, UNDETERMINED]
    temperature = model.temperature
    tables = docs.sparkSession.sparkContext.broadcast(
        (np.ascontiguousarray(model.weights.T, dtype=np.float32), model.bias))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = tables.value
        for part in blocks(batches):
            points, bounds = _letters(part["text"].to_pylist())
            letters = np.diff(np.r_[0, np.cumsum(points != 32)][bounds])
            sizes = np.diff(bounds)
            logits = np.zeros((len(sizes), len(bias)))
            for order in ORDERS:
                grams = _grams(points, order) if len(points) >= order else np.zeros(0, np.int64)
                ends = np.maximum(bounds[1:] - order + 1, bounds[:-1])
                for k, own in enumerate(weights):
                    total = np.r_[0, np.cumsum(own[grams], dtype=np.float64)]
                    last = len(total) - 1
                    logits[:, k] += (total[np.minimum(ends, last)]
                                     - total[np.minimum(bounds[:-1], last)])
            count = sum(np.maximum(sizes - order + 1, 0) for order in ORDERS)
            logits = logits / np.maximum(count, 1)[:, None] + bias
            best, score = np.full(len(sizes), len(bias)), np.zeros(len(sizes))
            if len(bias):
                chances = LanguageModel([], weights, bias, temperature).probabilities(logits)
                known = letters > 0
                best = np.where(known, chances.argmax(axis=1), len(bias))
                score = np.where(known, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), pa.array([languages[k] for k in best], pa.string()),
                 pa.array(score, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
