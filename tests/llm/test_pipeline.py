"""The corpus pipeline on a small table: each stage takes effect and clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline
from starforge.llm.tables import stored


def test_stages_take_effect(spark, scratch_dir):
    rng = random.Random(6)
    words = ["the", "water", "house", "of", "stone", "and", *[f"word{i}" for i in range(400)]]
    make = lambda n: " ".join(rng.choices(words, k=n))
    clean, shared, test = [make(120) for _ in range(20)], make(50), make(30)
    texts = [*clean, clean[0], clean[1].upper(), f"{make(60)} {shared} {make(40)}", f"{make(40)} {shared} {make(60)}",
             f"{make(50)} {test} {make(50)}", "$$$ !!!", None]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, test)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch_dir)
        assert after.schema.names == docs.schema.names and after.dtypes == docs.dtypes
        docs = spark.createDataFrame(after.collect(), docs.schema)
        left.append({r.doc_id for r in docs.collect()})
    everyone = set(range(len(texts)))
    assert left == [everyone - {25, 26}, everyone - {20, 21, 25, 26}, everyone - {20, 21, 25, 26}, everyone - {20, 21, 24, 25, 26}]
    of = {r.doc_id: r for r in docs.collect()}
    assert all(of[i].text == clean[i] for i in range(20))
    assert all(shared not in of[i].text and of[i].n_chars == len(of[i].text) for i in (22, 23))
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == left[-1]


def test_documents_delivered_twice_stay_once(spark, scratch_dir):
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"word{i}" for i in range(400)], k=80)) for _ in range(12)]
    rows = [(i if i < 8 else None, t, "en", "src", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, "some other words")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch_dir))
    assert sorted(r.text for r in docs.collect()) == sorted(texts)
