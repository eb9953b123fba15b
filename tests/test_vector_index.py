"""The stored vector index against exact search over the postings of each day."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from hireflow.operators.vector_index import VectorIndex


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def test_later_items_are_added_and_found_by_later_queries_only(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    topics = rng.normal(size=(30, 64))
    vectors = topics[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(size=(3000, 64))
    day = [dt.date(2026, 8, 1) + dt.timedelta(days=i // 300) for i in range(3000)]
    items = spark.createDataFrame([(f"j{i:04}", [float(x) for x in v], d) for i, (v, d) in enumerate(zip(vectors, day, strict=True))],
                                  "iid string, vec array<float>, day date")
    index = VectorIndex(spark, str(tmp_path))
    assert index.search(items.select(F.col("iid").alias("qid"), "vec", "day"), 5).isEmpty()
    assert index.add(items.where("day < '2026-08-06'")) == 1500
    monkeypatch.setattr(VectorIndex, "_fit", None)  # what comes later must not fit again
    assert index.add(items) == 1500 and index.add(items) == 0 and index.items().count() == 3000
    asked = [(i, day[i]) for i in range(0, 3000, 60)]
    queries = items.where(F.col("iid").isin([f"j{i:04}" for i, _ in asked])).select(F.col("iid").alias("qid"), "vec", "day")
    found = {}
    for row in index.search(queries, 10).collect():
        found.setdefault(row.qid, set()).add(row.iid)
    shares = []
    for i, d in asked:
        known = [j for j in range(3000) if day[j] < d]
        best = {f"j{known[j]:04}" for j in np.argsort(-_cosine(vectors[i:i + 1], vectors[known])[0])[:10]} if known else set()
        got = found.get(f"j{i:04}", set())
        assert all(day[int(j[1:])] < d for j in got)
        if best:
            shares.append(len(best & got) / len(best))
    assert np.mean(shares) >= 0.9
