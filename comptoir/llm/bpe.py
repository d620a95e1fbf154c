"""Byte-level BPE: token ids of whole texts, and back.

Each task keeps the distinct words of many texts at once and replays the
merges on all of them together.  An inverted index maps each possible merge to
the places where it applies.  Merges are taken in rank order; each updates
only the neighbours that it touches, in whatever words they are.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import blocks, text_bytes

#: How texts are split before merging; no merge crosses a split.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Text whose words are merged together, and the number of distinct words that ends a batch.
_TEXT_BYTES, _WORD_LIMIT = 12 << 20, 200_000
_NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file with one base64 token and its rank per line.

    Ranks must run from 0 without gaps and include every single byte.
    """
    with open(path, encoding="ascii") as file:
        pairs = sorted((int(rank), base64.b64decode(token))
                       for token, rank in (line.split() for line in file if line.strip()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"ranks in {path} have gaps or repeats")
    return [token for _, token in pairs]


def merge_table(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys ``left << 32 | right`` of all pairs that form a token, and that token's rank."""
    rank = {token: k for k, token in enumerate(tokens)}
    pairs = sorted((rank[token[:cut]] << 32 | rank[token[cut:]], k)
                   for k, token in enumerate(tokens) for cut in range(1, len(token))
                   if token[:cut] in rank and token[cut:] in rank)
    return (np.array([key for key, _ in pairs], dtype=np.int64),
            np.array([k for _, k in pairs], dtype=np.int32))


class Merges:
    """Applies merges to many words at once."""

    def __init__(self, tokens: list[bytes], keys: np.ndarray, results: np.ndarray):
        self.keys, self.results = keys, results
        self.byte_rank = np.zeros(256, dtype=np.int32)
        for k, token in enumerate(tokens):
            if len(token) == 1:
                self.byte_rank[token[0]] = k

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair forms, or ``_NONE``."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.results[at], _NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word begins and the last ends."""
        bounds = np.cumsum([0, *map(len, words)])
        count = int(bounds[-1])
        ids = self.byte_rank[np.frombuffer(b"".join(words), dtype=np.uint8)]
        if not count or not len(self.keys):
            return ids, bounds
        after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
        after[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = -1
        before[bounds[:-1][bounds[1:] > bounds[:-1]]] = -1
        merges = np.full(count, _NONE)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def index(at: np.ndarray) -> None:
            """Look up the merge of each place with its right neighbour and index it."""
            right = after[at]
            found = np.where(right >= 0, self._merged(ids[at], ids[right]), _NONE)
            merges[at] = found
            at, found = at[found != _NONE], found[found != _NONE]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            for rank, part in zip(found[cuts].tolist(), np.split(at, cuts[1:])):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(part)

        index(np.arange(count))
        while waiting:
            rank = heapq.heappop(waiting)
            parts = places.pop(rank)
            at = np.unique(np.concatenate(parts)) if len(parts) > 1 else parts[0]
            at = at[merges[at] == rank]
            if len(at) > 1:
                # In a run of touching pairs, as in "aaa", every other pair merges.
                touching = np.r_[False, after[at[:-1]] == at[1:]]
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(touching, 0, place))
                at = at[(place - run) % 2 == 0]
            if not len(at):
                continue
            right = after[at]
            ids[at], ids[right] = rank, -1
            merges[right] = _NONE
            after[at] = after[right]
            follows = after[at] >= 0
            before[after[at[follows]]] = at[follows]
            left = before[at]
            index(np.unique(np.concatenate([at, left[left >= 0]])))
        alive = ids >= 0
        return ids[alive], np.r_[0, np.cumsum(alive)][bounds]


def _gathered(flat: np.ndarray, bounds: np.ndarray, chosen: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """The chosen slices of ``flat`` in a row, and their lengths."""
    sizes = bounds[chosen + 1] - bounds[chosen]
    return flat[np.repeat(bounds[chosen] - (np.cumsum(sizes) - sizes), sizes)
                + np.arange(sizes.sum())], sizes


def encode(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, without special tokens: ``doc_id`` and ``ids`` (array of int).

    A null or empty text has no ids.  Rows with a null or repeated id are
    encoded like any other.  Other columns are ignored.
    """
    table = docs.sparkSession.sparkContext.broadcast((tokens, *merge_table(tokens)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, split = Merges(*table.value), regex.compile(pattern).findall

        def finish() -> Iterator[pa.RecordBatch]:
            flat, bounds = merges.encode([word.encode() for word in seen])
            for ids, texts in waiting:
                chosen, sizes = _gathered(flat, bounds, np.concatenate(texts))
                before = np.r_[0, np.cumsum(sizes)]
                ends = before[np.cumsum([0, *map(len, texts)])]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                   pa.array(chosen, pa.int32()))],
                    names=["doc_id", "ids"])

        seen, waiting, held = defaultdict(itertools.count().__next__), [], 0
        for part in blocks(batches):
            texts = []
            for text in part["text"]:
                words = split(text.as_py() or "")
                texts.append(np.fromiter(map(seen.__getitem__, words), np.int32, len(words)))
            waiting.append((part["doc_id"].combine_chunks(), texts))
            held += part["text"].nbytes
            if held >= _TEXT_BYTES or len(seen) >= _WORD_LIMIT:
                yield from finish()
                seen, waiting, held = defaultdict(itertools.count().__next__), [], 0
        if waiting:
            yield from finish()

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>")


def _decoded(batches: Iterable[pa.RecordBatch], tokens: list[bytes]
             ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[bytes]]]:
    """Each batch with the ids and the decoded bytes of its texts."""
    pieces, bounds = text_bytes(pa.array(tokens, pa.binary()))
    for batch in batches:
        ids = [np.zeros(0, np.int32) if x.values is None else x.values.to_numpy()
               for x in batch["ids"]]
        yield batch, ids, [_gathered(pieces, bounds, x)[0].tobytes() for x in ids]


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Bytes of every encoded text: ``doc_id`` and ``decoded`` (binary).

    Null ids decode to no bytes.  An id outside the vocabulary is an error.
    """
    table = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, texts in _decoded(batches, table.value):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())],
                                             names=["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, decoded binary")


def digests(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Short proof of an encoding: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The digests are of the ids as little-endian 32-bit integers, and of the
    bytes that the ids decode to.
    """
    table = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch, ids, texts in _decoded(batches, table.value):
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(x) for x in ids], pa.int64()),
                pa.array([digest(x.astype("<u4").tobytes()) for x in ids], pa.string()),
                pa.array([digest(x) for x in texts], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
