"""Tokenization, contamination, language, relevance and quality over made-up texts."""

import math
import random
import re
from collections import Counter

import pytest
import tiktoken

from comptoir.llm import bpe, contamination, language, quality, queries, relevance
from tests.llm.rows import WORDS, documents, frame


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(queries.ranks_path())


def test_encoding_equals_tiktoken_and_decodes(spark, tokens):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={x: k for k, x in enumerate(tokens)})
    rng = random.Random(2)
    alphabets = ("aab", "er th in an", "éàüß漢字한 ", "\t \n", "0123 a", "<|endoftext|>'ll")
    rows = documents(40) + [(1000 + k, "".join(rng.choices(rng.choice(alphabets), k=80)))
                            for k in range(200)]
    encoded = bpe.encode(frame(spark, rows), tokens).cache()
    texts = dict(rows)
    for row in encoded.collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id] or "")
    for row in bpe.decode(encoded, tokens).collect():
        assert row.decoded.decode() == (texts[row.doc_id] or "")


def test_contamination_finds_copies_and_near_copies(spark):
    rng = random.Random(4)
    text = lambda size: [f"w{rng.randrange(5000)}" for _ in range(size)]
    items = {k: text(rng.randint(15, 60)) for k in range(20)} | {90: ["too", "short"]}
    rows, expected = [], set()
    for doc in range(60):
        words = text(80)
        if doc % 3 == 0:
            item = list(items[doc % 20])
            if doc % 2:
                item[-1] = "changed"
            words[30:30] = item
            expected.add((doc, doc % 20))
        rows.append((doc, " ".join(words).upper() if doc % 4 == 0 else "\n".join(words)))
    rows += [(70, None), (71, ""), (None, rows[0][1]), (72, " ".join(items[1][:6])), (73, "too short")]
    benchmark = spark.createDataFrame(
        [(k, " ".join(x)) for k, x in items.items()] + [(91, None), (None, "a b c d e f")],
        "item_id long, text string")
    found = contamination.contaminated_passages(frame(spark, rows), benchmark).collect()
    assert {(x.doc_id, x.item_id) for x in found} == expected
    assert all(x.start == 30 and x.n_words == len(items[x.item_id]) for x in found)


def test_contamination_of_repeated_ids(spark):
    """A doubled row is one document; of different texts with one id, each is searched."""
    item, other = (" ".join(f"{x}{k}" for k in range(30)) for x in "ab")
    rows = [(1, f"x {item} y")] * 2 + [(2, other), (2, f"x y {item}"), (2, other), (3, other)]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = contamination.contaminated_passages(frame(spark, rows), benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 1, 30, 1.0), (2, 7, 2, 30, 1.0)]


def test_every_text_of_an_item_is_searched_for(spark):
    item, other = (" ".join(f"{x}{k}" for k in range(30)) for x in "ab")
    docs = frame(spark, [(1, f"x {item} y"), (2, other), (3, f"{item} {other}")])
    benchmark = spark.createDataFrame([(7, item), (7, other), (7, other), (7, None)],
                                      "item_id long, text string")
    found = contamination.contaminated_passages(docs, benchmark).collect()
    assert sorted((x.doc_id, x.item_id, x.similarity) for x in found) == [(1, 7, 1.0), (2, 7, 1.0), (3, 7, 1.0)]


def test_recall_near_the_threshold(spark):
    """Copies with changed, missing and added words, against all windows of all documents."""
    rng = random.Random(11)
    text = lambda size: [f"w{rng.randrange(3000)}" for _ in range(size)]
    phrase = ["the", "same", "five", "or", "six", "words"]  # in every item and every document
    items = {k: phrase + text(rng.randint(40, 90)) for k in range(25)}
    rows = {}
    for doc in range(250):
        copy = list(items[doc % 25])
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = [[], ["new"]][rng.randint(0, 1)]
        rows[doc] = text(20) + copy + text(20) + phrase

    def shingles(words):
        return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))

    truth = set()
    for doc, words in rows.items():
        item = shingles(items[doc % 25])
        size = len(items[doc % 25])
        for start in range(len(words) - size + 1):
            window = shingles(words[start:start + size])
            shared = sum((window & item).values())
            if shared * 100 >= 80 * (sum((window | item).values())):
                truth.add((doc, doc % 25))
    found = contamination.contaminated_passages(
        frame(spark, [(k, " ".join(x)) for k, x in rows.items()]),
        spark.createDataFrame([(k, " ".join(x)) for k, x in items.items()], "item_id long, text string"))
    found = {(x.doc_id, x.item_id) for x in found.collect()}
    assert 100 < len(truth) < 240 and found <= truth
    assert len(found) >= 0.95 * len(truth), (len(found), len(truth))


def test_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    aside = queries.held_out(docs["doc_id"])
    model = language.train(docs.where(~aside))
    truth = {x.doc_id: x.lang for x in docs.where(aside & docs["lang"].isNotNull()).collect()}
    found = language.predict(docs.where(aside), model).collect()
    assert sum(x.lang_pred == truth.get(x.doc_id) for x in found) >= 0.97 * len(truth)
    assert all(0 <= x.score <= 1 for x in found)
    odd = language.predict(frame(spark, [(1, None), (2, ""), (None, "12 !"), (4, "é")]), model)
    assert [x.lang_pred for x in odd.collect()][:3] == ["und"] * 3
    nothing = language.train(docs.limit(0))
    assert {x.lang_pred for x in language.predict(docs.limit(3), nothing).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    """One document in 200 is of the third language, and the sample holds one in 40."""
    rng = random.Random(3)
    text = lambda letters: "".join(rng.choices(letters + "  ", k=120))
    kinds = {"one": "abcde", "two": "fghij", "rare": "klmno"}
    lang = lambda k: "rare" if k % 200 == 3 else ("one", "two")[k % 2]
    rows = [(k, text(kinds[lang(k)]), lang(k)) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, sample=100, least=15)
    assert model.languages == ["one", "rare", "two"]
    found = {x.doc_id: x.lang_pred for x in language.predict(docs, model).collect()}
    assert all(found[k] == lang(k) for k in range(4000))


def test_relevance_prefers_the_target(spark):
    rng = random.Random(6)
    text = lambda letters: "".join(rng.choices(letters, k=300))
    rows = [(k, text("abc " if k % 4 == 0 else "xyz ")) for k in range(80)] + [(90, None), (91, "")]
    target = frame(spark, [(k, "") for k in range(0, 40, 4)] * 2)
    found = {x.doc_id: x for x in relevance.cross_entropy_difference(
        frame(spark, rows), target, order=2).collect()}
    assert len(found) == len(rows) and found[90].difference is None
    assert all((found[k].difference < 0) == (k % 4 == 0) for k in range(80))
    same = relevance.cross_entropy_difference(frame(spark, rows), target.limit(0))
    assert {x.difference for x in same.collect()} == {0.0, None}


def relevance_by_hand(texts, target, order):
    """Losses from counts in plain dictionaries; a text of the target is not in its own model."""
    grams = {doc: Counter(text[k:k + size] for size in range(1, order + 1)
                          for k in range(len(text) - size + 1)) for doc, text in texts.items()}
    losses = []
    for chosen in (target, list(texts)):
        everything = sum((grams[doc] for doc in chosen), Counter())
        size_of_all = sum(len(texts[doc]) for doc in chosen)
        scale = sum(len(texts[doc]) for doc in target) / size_of_all
        losses.append({})
        for doc, text in texts.items():
            itself = chosen is target and doc in target
            counts = everything - grams[doc] if itself else everything
            total = size_of_all - len(text) * itself
            bits = 0
            for end in range(1, len(text) + 1):
                chance = 1 / 256
                for size in range(1, min(order, end) + 1):
                    context = counts[text[end - size:end - 1]] if size > 1 else total
                    chance = (counts[text[end - size:end]] * scale + 5 * chance) / (context * scale + 5)
                bits -= math.log2(chance)
            losses[-1][doc] = bits / len(text)
    return losses


def test_relevance_counts_every_ngram_exactly(spark, monkeypatch):
    """Random letters make so many different n-grams that a table of fixed size mixes them up."""
    monkeypatch.setattr(relevance, "_BLOCK_BYTES", 20_000, raising=False)
    rng = random.Random(9)
    texts = {k: "".join(chr(rng.randrange(32, 127)) for _ in range(3000)).encode() for k in range(60)}
    found = relevance.cross_entropy_difference(
        frame(spark, [(k, x.decode()) for k, x in texts.items()]), frame(spark, [(k, "") for k in range(9)]))
    target, background = relevance_by_hand(texts, range(9), 5)
    for row in found.collect():
        assert row.target_loss == pytest.approx(target[row.doc_id], abs=1e-9)
        assert row.background_loss == pytest.approx(background[row.doc_id], abs=1e-9)


def test_relevance_of_target_documents_is_unbiased(spark):
    """Like texts score alike inside and outside the target; a copy inside it still counts."""
    rng = random.Random(12)
    text = lambda: "".join(rng.choices("abcdefgh ", k=400))
    rows = [(k, text()) for k in range(60)] + [(70, "only one"), (71, None)]
    rows += [(72, rows[0][1])]
    score = lambda target: {x.doc_id: x for x in relevance.cross_entropy_difference(
        frame(spark, rows), frame(spark, [(k, "") for k in target])).collect()}
    found = score([*range(30), 71])
    mean = lambda ids: sum(found[k].target_loss for k in ids) / len(ids)
    assert abs(mean(range(1, 30)) - mean(range(30, 60))) < 0.05
    assert found[72].target_loss < mean(range(1, 30)) - 0.5
    assert score([0, 72])[0].target_loss < mean(range(1, 30)) - 0.5
    alone = score([70])
    assert alone[70].target_loss == pytest.approx(8) and alone[71].target_loss is None


def statistics_by_hand(text):
    text = text or ""
    words, lines = WORDS.findall(text), text.split("\n")
    full = [k for k, line in enumerate(lines) if WORDS.search(line)]
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    counts = Counter(runs)
    again = {m for k, run in enumerate(runs) if counts[run] > 1 for m in range(k, k + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(lines[k] in [lines[m] for m in full if m < k] for k in full), len(again))


def test_statistics(spark):
    rows = documents() + [(900, "a b\na b\n\na b\n a b"), (901, "a\n"), (902, "a\n"), (903, "#<>é*|")]
    found = {x.doc_id: tuple(x)[1:6] for x in quality.text_statistics(frame(spark, rows)).collect()}
    assert found == {doc: statistics_by_hand(text) for doc, text in rows}


def test_rules_are_learned_and_applied(spark):
    rng = random.Random(8)
    rows = []
    for k in range(600):
        words = ["".join(rng.choices("abcdef", k=4)) for _ in range(40)]
        if k % 5 == 0:
            words = [f"{word}###" for word in words]
        elif k % 5 == 1:
            words = words[:2] * 20
        rows.append((k, " ".join(words)))
    labels = spark.createDataFrame([(k, int(k % 5 > 1)) for k in range(600)],
                                   "doc_id long, quality int")
    counts = quality.text_statistics(frame(spark, rows))
    rules = quality.learn_rules(counts.join(labels, "doc_id"))
    assert 2 <= len(rules) <= 4 and all(str(condition) for rule in rules for condition in rule)
    judged = counts.select("doc_id", quality.verdict(rules).alias("kept")).collect()
    assert all(x.kept == (x.doc_id % 5 > 1) for x in judged)
    assert quality.learn_rules(counts.join(labels.where("quality = 1"), "doc_id")) == []
