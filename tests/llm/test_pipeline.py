"""The whole pipeline over odd rows, and over no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hireflow.llm import packing


def test_stages_keep_foreign_columns_and_are_skipped_when_done(spark, odd_docs, tmp_path, monkeypatch):
    names = ["score", "predicted", "size", "draw", "target", "repeats", "content_key", "fp", "row"]
    docs = odd_docs.drop("size").withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:4])
    mixed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    assert mixed.columns == docs.columns and not mixed.isEmpty()
    assert mixed.where(" or ".join(f"{name} != '{name}' || doc_id" for name in names)).isEmpty()

    def fail(*_):
        raise AssertionError("a finished stage ran again")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, fail) for name, _ in corpus_pipeline.STAGES])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run").count() == mixed.count()


@pytest.mark.parametrize("empty", [False, True])
def test_stages_follow_each_other(spark, odd_docs, empty, tmp_path):
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    (docs.limit(0) if empty else docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() == empty
    assert {"doc_id", "start", "length", "sequence_id", "offset"} <= set(packed.columns)
    assert all(len(row.ids) == 4 * packing.CAPACITY for row in packed.select("ids").collect())
    assert packed.select("sequence_id").distinct().count() == packed.count()
