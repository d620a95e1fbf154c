"""Verdicts over whole tables, and operators over tables without rows."""

import random

import pytest

from comptoir.llm import bpe, chat, contamination, lines, quality, queries, relevance, similar
from tests.llm.rows import WORDS, documents, frame


def repeated_words(words):
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    return len({m for k, run in enumerate(runs) if runs.count(run) > 1 for m in range(k, k + 5)})


def test_verdicts_need_the_fixed_limits_and_the_learned_rules(spark, workdir):
    """Texts full of symbols are labelled bad, which only a learned rule can know."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    rows = documents(60) + [(1000 + k, " ".join(word() + "##" * (k % 4 == 0) for _ in range(30)))
                            for k in range(300)]
    frame(spark, rows).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1000 + k, int(k % 4 > 0)) for k in range(200)],
                          "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    found = {x.doc_id: x for x in queries.quality_verdicts(spark, workdir).collect()}
    assert found.keys() == {doc for doc, _ in rows}
    for doc, text in rows:
        words = WORDS.findall(text or "")
        failed = len(words) < 10 or 100 * repeated_words(words) > 20 * len(words)
        assert found[doc].base_failed == failed and not (failed and found[doc].kept)
    assert all(found[1000 + k].kept == (k % 4 > 0) for k in range(300))


@pytest.mark.parametrize("result", [
    lambda docs, items: contamination.contaminated_passages(docs, items),
    lambda docs, items: lines.remove_repeated_lines(docs),
    lambda docs, items: bpe.encode(docs, bpe.read_ranks(queries.ranks_path())),
    lambda docs, items: relevance.cross_entropy_difference(docs, docs),
    lambda docs, items: similar.similar_documents(docs, sketch_bits=20),
    lambda docs, items: quality.text_statistics(docs),
], ids=["contamination", "lines", "tokens", "relevance", "near copies", "statistics"])
def test_no_documents(spark, result):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert result(frame(spark, [(1, "a")]).limit(0), items).collect() == []


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    examples = chat.reply_examples(turns)
    assert chat.conversation_digests(examples).collect() == chat.full_examples(examples).collect() == []
