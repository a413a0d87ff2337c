"""Joining a large table to a few of its rows."""

from __future__ import annotations

from starforge.llm.tables import rows_with


def test_other_rows_are_dropped_before_the_shuffle(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").where("doc_id % 3 = 0").select("doc_id").distinct()
    found = rows_with(documents, "doc_id", labels)
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joined, marked = (next(i for i, line in enumerate(plan) if text in line) for text in ("rightHint=(strategy=shuffle_hash", "(_bits#"))
    assert joined < marked, "\n".join(plan)
    ids = {r.doc_id for r in labels.collect()}
    assert found.columns == ["doc_id", "text"]
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in documents.collect() if r.doc_id in ids}
