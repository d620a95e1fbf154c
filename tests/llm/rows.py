"""Made-up documents for the tests of the text-corpus operators."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def documents(count: int = 150, seed: int = 5) -> list[tuple]:
    """Invented texts: random ones, copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdéßu", k=rng.randint(1, 5)))
    passage = [word() for _ in range(40)]
    texts = [[word() for _ in range(rng.randint(3, 120))] for _ in range(count)]
    for k in range(0, count, 7):
        texts[k] = texts[k] + passage + texts[k][:5]
    for k in range(3, count, 5):
        texts[k] = list(texts[k - 3])
        if k % 2:
            texts[k][rng.randrange(len(texts[k]))] = "changed"
    rows = [(k, "".join(x + rng.choice([" ", " ", "\n", "\t", "  "]) for x in text))
            for k, text in enumerate(texts)]
    return rows + [(count, None), (count + 1, ""), (count + 2, " \n\t "), (count + 3, "one two"),
                   (count + 4, "One Two"), (count + 5, "x" * 3000), (count + 6, "a b " * 900)]


def frame(spark, rows):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([(*row, "x", 1, True) for row in rows],
                                 "doc_id long, text string, bucket string, size int, shard boolean")
