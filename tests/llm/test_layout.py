"""Conversation examples and shards."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

from comptoir.llm import chat
from comptoir.llm.shards import balanced_shards, shared_line_links
from tests.llm.rows import documents, frame


def test_conversations_read_back(spark):
    """Made-up turns that are full of the template's control strings."""
    rng = random.Random(3)
    pieces = ["<", "[", "\\", "/", "s>", "INST]", "SYS>>", "</s>", "[INST]", "[/INST]", "\n", "é"]
    rows = [(conv, turn, rng.choice(["user", "assistant", "system"]),
             "".join(rng.choices(pieces, k=rng.randint(0, 9))))
            for conv in range(200) for turn in range(rng.randint(1, 9))]
    rows += [(300, 0, None, None), (301, 0, "assistant", ""), (301, 0, "assistant", ""),
             (None, 1, "user", "x"), (302, None, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    examples = chat.reply_examples(turns).cache()
    found = {x.conv_id: x for x in chat.conversation_digests(examples).collect()}
    by_conversation = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conversation[conv].append((-1 if turn is None else turn, role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found.keys() == by_conversation.keys()
    for conv, said in by_conversation.items():
        said.sort()
        replies = "".join(text for _, role, text in said if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.loss_chars) == (len(said), len(replies))
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in said))
        assert row.loss_sha256 == digest(replies)
    full = chat.full_examples(examples).where("conv_id < 200").collect()
    assert len(full) == sum(row[2] == "assistant" for row in rows if row[0] is not None and row[0] < 200)
    for row in full:
        reply = chat.unescape(row.text[row.loss_start:row.loss_end])
        assert ("assistant", reply) in {x[1:] for x in by_conversation[row.conv_id]}
        assert row.text[row.loss_end:] == "</s>"


def test_examples_hold_their_whole_context(spark):
    """Made-up turns: every reply comes with all turns before it."""
    turns = spark.createDataFrame(
        [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"),
         (1, 4, "user", "e")], "conv_id long, turn int, role string, text string")
    first = "[INST]user\na[/INST]b</s>"
    second = first + "[INST]user\nc[/INST]d</s>"
    found = chat.reply_examples(turns).orderBy("example").collect()
    assert [(x.text, x.text[x.loss_start:x.loss_end], x.trainable) for x in found] == [
        (first, "b", True), (second, "d", True), (second + "[INST]user\ne[/INST]", "", False)]


def test_shards(spark):
    rows = documents(200) + [(1000 + k, "the same") for k in range(90)] + [(None, "no id")] * 2
    found = balanced_shards(frame(spark, rows), 8).collect()
    texts = dict(rows)
    sizes = Counter(x.shard for x in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    slots, homes = defaultdict(list), defaultdict(set)
    for row in found:
        text = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots[row.shard].append(row.slot)
        homes[text].add(row.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    split = {text for text, shards in homes.items() if len(shards) > 1}
    assert b"the same" in split and len(split) <= 7
    assert balanced_shards(frame(spark, rows).limit(0)).count() == 0
    assert balanced_shards(frame(spark, rows[:3])).count() == 3


def test_shards_keep_small_groups_beside_a_large_one(spark):
    """Seven cuts separate seven groups at most, though one text holds a third of the rows."""
    rows = [(k, f"text {k // 6}") for k in range(6000)] + [(k, "large") for k in range(6000, 9000)]
    texts, homes = dict(rows), defaultdict(set)
    for row in balanced_shards(frame(spark, rows), 8).collect():
        homes[texts[row.doc_id]].add(row.shard)
    assert sum(len(shards) > 1 for shards in homes.values()) <= 7


def test_linked_documents_meet(spark):
    """Families of different texts, one text with a third of the rows, and links that lead nowhere."""
    rows = [(k, f"text {k}") for k in range(4000)] + [(k, "large") for k in range(4000, 6000)]
    links = [(k - k % 5, k) for k in range(3000) if k % 5] + [(4000, 7), (3999, 9999), (None, 3)]
    random.Random(4).shuffle(rows)
    docs = frame(spark, rows)
    found = balanced_shards(docs, 8, spark.createDataFrame(links, "a long, b long")).collect()
    shard = {x.doc_id: x.shard for x in found}
    sizes = Counter(shard.values())
    assert len(found) == len(rows) and set(sizes.values()) == {750}
    assert len({shard[k] for k in range(4000, 6000)}) <= 4
    cut = sum(shard[a] != shard[b] for a, b in links[:2400])
    plain = {x.doc_id: x.shard for x in balanced_shards(docs, 8).collect()}
    before = sum(plain[a] != plain[b] for a, b in links[:2400])
    assert before > 1500 and cut < before / 4, (before, cut)


def test_links_by_the_longest_line(spark):
    line, other = "a" * 120, "b" * 130
    rows = [(1, f"x\n{line}"), (2, f"{line}\ny"), (3, line), (4, f"{line}\n{other}"), (5, "short"),
            (6, "short"), (7, None), (None, line), (8, other)]
    found = {tuple(x) for x in shared_line_links(frame(spark, rows)).collect()}
    assert found == {(1, 2), (1, 3), (4, 8)}
