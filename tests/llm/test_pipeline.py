"""The whole pipeline over made-up documents in two invented languages."""

import random

import corpus_pipeline
from comptoir.session import scratch_root
from comptoir.sources.files import list_status


def test_pipeline_keeps_clean_documents_only(spark, workdir):
    rng = random.Random(9)
    text = lambda letters, size=60: " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(size))
    rows = [(k, text("abcde" if k % 2 else "vwxyz"), "one" if k % 2 else "two") for k in range(120)]
    item = text("abcde", 30)
    clean = {row[0] for row in rows}
    rows += [(200, rows[5][1] + " more", "one"),                      # near copy
             (201, f"{text('abcde')} {item} {text('abcde')}", "one"),  # contains a benchmark item
             (202, "123 456 !", None), (203, None, None), (None, text("abcde"), "one"), rows[7], rows[7]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(
        f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{workdir}/benchmark.parquet")
    stored = lambda: {name.rsplit("-", 1)[0] for name, _, _ in list_status(spark, scratch_root(spark))
                      if name not in before}
    before = {name for name, _, _ in list_status(spark, scratch_root(spark))}
    result = corpus_pipeline.run(spark, workdir).collect()
    assert sorted(row.doc_id for row in result) == sorted(clean)
    assert stored() == {name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES}
    assert all(row.ids for row in result)
