"""Training examples from conversations: one per assistant reply.

Every reply becomes an example of its own.  Its text is everything said before
it and the reply itself, and only the reply is trainable.  The examples of a
conversation repeat its earlier turns, so the table grows with the square of a
conversation's turns, and in proportion to the number of conversations.

Template: ``[INST]role\\ntext[/INST]`` for a prompt turn and ``text</s>`` for a
reply.  Where a text contains a control string, or looks like an escaped one, a
backslash is added after its first character; reading removes it again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
#: Characters of examples that a task gathers before it passes them on.
_BATCH_CHARS = 4 << 20
_CONTROL = r"(/?s>|/?INST\]|/?<?/?SYS>>)"
#: A turn of a transcript: a prompt with its role, or a reply.
_TURN = regex.compile(r"\[INST\](.*?)\n(.*?)\[/INST\]|(.*?)</s>", regex.DOTALL)
_ESCAPED = regex.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: Column) -> Column:
    """Make a text free of control strings; ``unescape`` restores it."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """One row per assistant turn, with its whole context.

    ``conv_id``, ``example`` (its position in the conversation), ``text`` (the
    transcript from the first turn to the end of this reply), and, counted in
    characters of ``text``, ``loss_start`` and ``loss_end`` (the trainable reply).

    ``trainable`` is true in these rows.  If a conversation does not end with a
    reply, its whole transcript forms a last row without one, so no turn is lost.
    Turns are ordered by turn, then role and text, so ties and repeated rows have
    a fixed order.  A null role or text is empty; a null turn comes first.  Rows
    with a null conversation id form one conversation.  Other columns are ignored.
    """
    spoken = turns.select(
        F.col(conversation).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))
    reply = F.col("role") == ASSISTANT
    body = escape(F.col("text"))
    name = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(" "))
    written = spoken.select(
        "conv_id", "turn", "role", "text", reply.alias("reply"), F.char_length(body).alias("body"),
        F.when(reply, F.concat(body, F.lit("</s>"))).otherwise(
            F.concat(F.lit("[INST]"), name, F.lit("\n"), body, F.lit("[/INST]"))).alias("part"))

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, example, parts, replied, rows, held = object(), 0, [], True, [], 0

        def row(loss: int | None = None) -> tuple:
            parts[:] = ["".join(parts)]
            end = len(parts[0])
            first = end if loss is None else end - loss - len("</s>")
            return now, example, parts[0], first, first + (loss or 0), loss is not None

        for batch in batches:
            for conv, is_reply, body_size, part in zip(*(
                    batch[name].to_pylist() for name in ("conv_id", "reply", "body", "part"))):
                if conv != now:
                    if not replied:
                        rows.append(row())
                        held += len(parts[0])
                    now, example, parts = conv, 0, []
                parts.append(part)
                replied = is_reply
                if is_reply:
                    rows.append(row(body_size))
                    example, held = example + 1, held + len(parts[0])
                if held > _BATCH_CHARS:
                    yield _rows(rows)
                    rows, held = [], 0
        if not replied:
            rows.append(row())
        if rows:
            yield _rows(rows)

    return (written.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "reply", "body", "part").mapInArrow(join, _EXAMPLE_SQL))


_EXAMPLE_SQL = ("conv_id long, example long, text string, loss_start long, loss_end long, "
                "trainable boolean")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
        names=["conv_id", "example", "text", "loss_start", "loss_end", "trainable"])


def full_examples(examples: DataFrame) -> DataFrame:
    """The examples to train on: ``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_end``."""
    return examples.where("trainable").drop("trainable")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples, one row each.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed per
    turn) cover all turns, as the last example has them; ``loss_chars`` and
    ``loss_sha256`` the unescaped text under the loss masks of all examples;
    ``formatted_chars`` is the length of the last example.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, last, loss, chars = object(), None, None, 0

        def row() -> tuple:
            turns, count = hashlib.sha256(), 0
            for turn in _TURN.finditer(last):
                who, said = (turn[1], turn[2]) if turn[3] is None else (ASSISTANT, turn[3])
                turns.update(f"{unescape(who)}\n{unescape(said)}\n".encode())
                count += 1
            return now, count, turns.hexdigest(), chars, loss.hexdigest(), len(last)

        for batch in batches:
            rows = []
            for k in range(len(batch)):
                conv, text, first, end = (batch[name][k].as_py() for name in (
                    "conv_id", "text", "loss_start", "loss_end"))
                if conv != now:
                    if last is not None:
                        rows.append(row())
                    now, loss, chars = conv, hashlib.sha256(), 0
                last, masked = text, unescape(text[first:end])
                loss.update(masked.encode())
                chars += len(masked)
            if rows:
                yield _digest_rows(rows)
        if last is not None:
            yield _digest_rows([row()])

    return (examples.repartition("conv_id").sortWithinPartitions("conv_id", "example")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                        "loss_sha256 string, formatted_chars long"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
        names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
               "formatted_chars"])
