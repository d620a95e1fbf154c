"""Quality rules that are learned from labelled documents and stay readable.

Statistics of every whole text are computed once.  From the labelled ones, a
decision list is learned by sequential covering: grow a conjunction of
thresholds that covers bad documents, prune it on rows kept aside, remove what
it covers, and go on.  The list is applied as an ordered Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import Words, blocks, mix, windows

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
           "n_capitals", "n_marks", "n_digits", "n_distinct_words")
#: What rules may test: each is a share, so that it means the same at any length.
FEATURES = {
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "marks_per_char": "n_marks / greatest(word_chars, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _flags(characters: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(characters)] = True
    return found


_SYMBOLS, _MARKS, _DIGITS = _flags(b"#*$%&|<>"), _flags(b"!?.,;:"), _flags(b"0123456789")
_CAPITALS = _flags(bytes(range(65, 91)))
_BLANK = _flags(b" \t\n\x0b\x0c\r")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    before[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, before


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                    ) -> DataFrame:
    """Counts over each whole text: ``doc_id`` and, as long, the following.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    one); ``n_repeat_words`` (words in runs of five that the text has more than
    once); ``n_lines`` (with a word); ``n_capitals`` (A-Z); ``n_marks`` (of
    ``!?.,;:``); ``n_digits``; ``n_distinct_words``.  All are 0 for a null text.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words = Words(part["text"])
            data, offsets, bounds = words.data, words.offsets, words.bounds
            per_text = lambda flags: np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])
            per_words = lambda flags: np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][bounds])
            hashes = words.hashes
            salted = lambda values, row: mix(values + row.astype(np.uint64) * np.uint64(2**40 + 15))
            found = windows(hashes, 5)
            row = words.row[:len(found)]
            whole = np.flatnonzero(row == words.row[4:4 + len(found)])
            again = whole[_repeats(salted(found[whole], row[whole]))[0]]
            covered = np.zeros(len(hashes) + 5, dtype=np.int64)
            covered[again] += 1
            covered[again + 5] -= 1
            # A line is hashed through its bytes between two line feeds or text ends.
            breaks = np.flatnonzero(data == 10)
            starts = np.unique(np.r_[offsets[:-1][np.diff(offsets) > 0], breaks + 1])
            starts = starts[starts < len(data)]
            ends = np.r_[starts, len(data)][1:]
            ends = ends - (data[ends - 1] == 10)
            full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
            starts, ends = starts[full], ends[full]
            line_row = np.searchsorted(offsets, starts, side="right") - 1
            before = _repeats(salted(words.hash_of(starts, ends), line_row))[1]
            lines = np.bincount(line_row, minlength=len(part))
            columns = (
                np.diff(bounds), per_text(~_BLANK[data] & (data & 0xC0 != 0x80)),
                per_text(_SYMBOLS[data]), np.bincount(line_row[before], minlength=len(part)),
                per_words(np.cumsum(covered)[:len(hashes)] > 0), lines, per_text(_CAPITALS[data]),
                per_text(_MARKS[data]), per_text(_DIGITS[data]),
                per_words(~_repeats(salted(hashes, words.row))[1]))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].combine_chunks(), *(pa.array(x, pa.int64()) for x in columns)],
                names=["doc_id", *_COUNTS])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInArrow(
        run, ", ".join(f"{name} long" for name in ("doc_id", *_COUNTS)))


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature <= threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<='} {self.threshold:.6g}"

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([condition.covers(table) for condition in rule])


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Add the condition that gains most information until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < longest and not bad[inside].all():
        now = np.log2(bad[inside].mean())
        best, gain = None, 0.0
        for feature, values in table.items():
            for cut in np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, 33))):
                for above in (True, False):
                    condition = Condition(feature, above, float(cut))
                    own = condition.covers(table) & inside
                    hits = bad[own].sum()
                    if hits and hits * (np.log2(hits / own.sum()) - now) > gain:
                        best, gain = condition, hits * (np.log2(hits / own.sum()) - now)
        if best is None:
            break
        # A tighter threshold on the same side replaces the earlier one.
        rule = (*(x for x in rule if (x.feature, x.above) != (best.feature, best.above)), best)
        inside &= best.covers(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> float:
    covered = _covers(rule, table)
    return (bad[covered].sum() - (~bad)[covered].sum()) / max(covered.sum(), 1)


def learn_rules(labelled: DataFrame, sample: int = 20_000, longest: int = 4,
                precision: float = 0.9, label_column: str = "quality") -> list[Rule]:
    """Ordered rules for documents of quality 0, from ``text_statistics`` with a label.

    Learned on about ``sample`` rows, chosen by a hash of the id.  A rule is
    taken if at least ``precision`` of what it covers among the rows kept aside
    is bad.  Rows with a null label are left out.  No bad rows, no rules.
    """
    labelled = labelled.where(F.col(label_column).isNotNull())
    share = min(1.0, sample / max(labelled.count(), 1))
    rows = labelled.where(F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit("sample")),
                                 F.lit(1 << 30)) < int(share * (1 << 30))).select(
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"), (F.col(label_column) == 0).alias("bad"),
        *(F.expr(share).alias(name) for name, share in FEATURES.items())).toPandas()
    rows = rows.sort_values(["doc_id", *FEATURES]).reset_index(drop=True)
    bad, aside = rows["bad"].to_numpy(dtype=bool), np.arange(len(rows)) % 3 == 0
    table = {name: rows[name].to_numpy(dtype=float) for name in FEATURES}
    rules: list[Rule] = []
    while (bad & ~aside).any() and (bad & aside).any():
        part = lambda mask: ({name: values[mask] for name, values in table.items()}, bad[mask])
        rule = _grow(*part(~aside), longest)
        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)),
                   key=lambda rule: _worth(rule, *part(aside)))
        if _worth(rule, *part(aside)) < 2 * precision - 1:
            break
        rules.append(rule)
        left = ~_covers(rule, table)
        bad, aside = bad[left], aside[left]
        table = {name: values[left] for name, values in table.items()}
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a document is kept: the first rule that applies rejects it."""
    chain = None
    for rule in rules:
        applies = rule[0].column()
        for condition in rule[1:]:
            applies = applies & condition.column()
        chain = (F if chain is None else chain).when(applies, F.lit(False))
    return F.lit(True) if chain is None else chain.otherwise(F.lit(True))
