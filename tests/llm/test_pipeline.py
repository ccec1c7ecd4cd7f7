"""All stages of the corpus pipeline together."""

import random

import corpus_pipeline


def test_pipeline_drops_bad_documents_and_copies(spark, odd_docs, tmp_path):
    # Made up: random prose, every fourth text full of marks, and one copy of each tenth.
    rng = random.Random(12)
    text = lambda good: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) + ("" if good else "$$$") for _ in range(40))
    texts = {100 + i: text(i % 4 > 0) for i in range(200)}
    texts |= {1000 + i: texts[i] + " " for i in range(101, 300, 10)}
    rows = [(i, t, "ab"[i % 2], "en", len(t), "x", True) for i, t in texts.items()]
    odd_docs.unionByName(spark.createDataFrame(rows, odd_docs.schema)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100, 300) if i % 3], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    bad = {i for i in range(100, 300) if i % 4 == 0}
    assert len(left & bad) <= 2
    assert len(left & (set(range(100, 300)) - bad)) > 100
    assert not any(i in left and 1000 + i in left for i in range(101, 300, 10))
