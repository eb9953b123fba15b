"""Search, BM25 and vector top-k against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hireflow.operators import joins, recommend, search, vectors
from hireflow.operators.postings import search_text_column
from hireflow.sources.schemas import JOB_CATALOG
from hireflow.sources.tables import read_table


def cosine_topk_bruteforce(queries: pd.DataFrame, items: pd.DataFrame, k: int,
                           exclude_self: bool = False) -> pd.DataFrame:
    """Brute-force top-k on small pandas frames, one pair at a time."""
    rows = []
    for _, qr in queries.iterrows():
        qv = np.asarray(qr["vec"], dtype=np.float64)
        scored = []
        for _, ir in items.iterrows():
            if exclude_self and ir["iid"] == qr["qid"]:
                continue
            iv = np.asarray(ir["vec"], dtype=np.float64)
            cos = (qv @ iv) / (np.linalg.norm(qv) * np.linalg.norm(iv))
            scored.append((-round(float(cos), vectors.SCORE_DECIMALS), ir["iid"]))
        scored.sort()
        for r, (s, iid) in enumerate(scored[:k], 1):
            rows.append((qr["qid"], iid, -s, r))
    return pd.DataFrame(rows, columns=["qid", "iid", "score", "rank"])


def _vec_frames(spark, n_q, n_i, dim=8, seed=1, ties=True):
    rng = np.random.default_rng(seed)
    items = rng.standard_normal((n_i, dim))
    if ties:
        items[5] = items[4]          # identical vectors tie; the smaller id must win
        items[7] = items[6] * 3.0    # same direction, different length: tied cosine
    queries = rng.standard_normal((n_q, dim))
    qdf = pd.DataFrame({"qid": [f"q{i:03d}" for i in range(n_q)], "vec": [list(map(float, v)) for v in queries]})
    idf = pd.DataFrame({"iid": [f"i{i:03d}" for i in range(n_i)], "vec": [list(map(float, v)) for v in items]})
    return qdf, idf


@pytest.mark.parametrize("block_rows", [4096, 7])
def test_cosine_topk_equals_bruteforce(spark, block_rows):
    qdf, idf = _vec_frames(spark, 20, 60)
    q = spark.createDataFrame(qdf, "qid STRING, vec ARRAY<DOUBLE>")
    it = spark.createDataFrame(idf, "iid STRING, vec ARRAY<DOUBLE>")
    got = vectors.cosine_topk(q, it, 5, block_rows=block_rows).toPandas()
    exp = cosine_topk_bruteforce(qdf, idf, 5)
    g = got.sort_values(["qid", "rank"]).reset_index(drop=True)
    e = exp.sort_values(["qid", "rank"]).reset_index(drop=True)
    assert list(g["iid"]) == list(e["iid"])
    assert np.allclose(g["score"], e["score"])


def test_self_join_excludes_self(spark):
    _, idf = _vec_frames(spark, 1, 40)
    it = spark.createDataFrame(idf, "iid STRING, vec ARRAY<DOUBLE>")
    got = vectors.cosine_topk(it.select(F.col("iid").alias("qid"), "vec"), it, 3, exclude_self=True,
                              block_rows=9).toPandas()
    exp = cosine_topk_bruteforce(idf.rename(columns={"iid": "qid"}), idf, 3, exclude_self=True)
    assert (got["qid"] != got["iid"]).all()
    g = got.sort_values(["qid", "rank"])["iid"].tolist()
    assert g == exp.sort_values(["qid", "rank"])["iid"].tolist()


def test_cell_search_recall(spark):
    qdf, idf = _vec_frames(spark, 50, 400, dim=16, seed=3, ties=False)
    q = spark.createDataFrame(qdf, "qid STRING, vec ARRAY<DOUBLE>")
    it = spark.createDataFrame(idf, "iid STRING, vec ARRAY<DOUBLE>")
    approx = vectors.cosine_topk_approx(q, it, 5, block_rows=50).toPandas()
    exact = cosine_topk_bruteforce(qdf, idf, 5)
    hits = sum(len(set(approx[approx.qid == qid].iid) & set(grp.iid)) for qid, grp in exact.groupby("qid"))
    assert hits / (5 * len(qdf)) >= 0.9
    assert approx.groupby("qid").iid.nunique().eq(approx.groupby("qid").size()).all()


def test_share_of_compared_items_falls_with_their_number():
    plans = [vectors.cell_plan(n) for n in (300, 3_000, 100_000, 10_000_000)]
    shares = [searched / cells for cells, searched in plans]
    assert shares == sorted(shares, reverse=True) and shares[-1] < 0.05
    assert vectors.cell_plan(1) == (1, 1)


def test_equal_vectors_leave_only_the_smallest_ids(spark):
    it = spark.range(500).selectExpr("lpad(id, 3, '0') AS iid", "array(1.0D, 2.0D) AS vec")
    q = spark.createDataFrame([("q", [2.0, 4.0])], "qid STRING, vec ARRAY<DOUBLE>")
    for search_items in (vectors.cosine_topk, vectors.cosine_topk_approx):
        assert [r.iid for r in search_items(q, it, 3).orderBy("rank").collect()] == ["000", "001", "002"]


def test_approximate_request_search_recall(spark, sf001):
    requests, catalog, stored = (read_table(spark, sf001, t) for t in ("search_requests", "job_catalog", "text_vectors"))
    exact = recommend.vector_search(requests, catalog, stored, post_filter=False).toPandas()
    found = recommend.vector_search_ann(requests, catalog, stored).toPandas()
    assert not found.duplicated(["request_id", "job_id"]).any()
    both = exact.merge(found, on=["request_id", "job_id"]).groupby("request_id").size()
    assert (both.reindex(exact.request_id.unique(), fill_value=0) / exact.groupby("request_id").size()).mean() >= 0.9


def test_exact_search_skips_cells_out_of_reach(spark):
    rng = np.random.default_rng(5)
    middles = rng.standard_normal((12, 16))
    vecs = [(f"v{i:03}", (middles[i % 12] + 0.05 * rng.standard_normal(16)).tolist()) for i in range(360)]
    vecs += [(f"w{i}", vecs[i][1]) for i in range(12)]  # repeated vectors tie
    items = spark.createDataFrame(vecs, "iid string, vec array<double>")
    queries = items.withColumnRenamed("iid", "qid")
    frame = pd.DataFrame(vecs, columns=["iid", "vec"])
    expected = cosine_topk_bruteforce(frame.rename(columns={"iid": "qid"}), frame, 4, exclude_self=True)
    got = vectors.cosine_topk(queries, items, 4, exclude_self=True, block_rows=50).toPandas()
    best = lambda rows: sorted(zip(rows.qid, rows["rank"], rows.iid))
    assert best(got) == best(expected)

    centres = vectors._cell_centres(items, len(vecs), 12)
    cells = vectors._nearest_cells(items, "iid", centres, 1)
    fourth = spark.createDataFrame(expected[expected["rank"] == 4][["qid", "score"]]).withColumnRenamed("score", "least")
    used = cells.select("cell").distinct().count()
    assert vectors.cells_in_reach(queries.join(fourth, "qid"), cells, centres).count() < len(vecs) * used / 2
    assert vectors.cells_in_reach(queries.withColumn("least", F.lit(None).cast("double")), cells, centres).count() == len(vecs) * used


def test_large_request_side_is_split_into_blocks(spark):
    small = spark.range(40).select(F.col("id").cast("string").alias("word"))
    big = spark.range(200).select(F.col("id").cast("string").alias("text"))
    cond = F.contains("text", "word")
    whole = {tuple(r) for r in joins.theta_join(small, big, cond).select("word", "text").collect()}
    for limits in ({"max_broadcast_rows": 7}, {"max_broadcast_chars": 100}):
        got = joins.theta_join(small, big, cond, **limits).select("word", "text").collect()
        assert len(got) == len(whole) and {tuple(r) for r in got} == whole


TOKEN = re.compile(r"[^\W_]+")


def _tok(s):
    return TOKEN.findall(s.lower()) if s else []


def bm25_bruteforce(docs, keyword, k):
    fields = {"title": 3.0, "description": 1.0, "requirements": 1.0, "search_text": 1.0}
    q = _tok(keyword)
    best = {}
    for f, boost in fields.items():
        toks = {d["id"]: _tok(d[f]) for d in docs}
        toks = {i: t for i, t in toks.items() if t}
        n = len(toks)
        if not n:
            continue
        avg = sum(len(t) for t in toks.values()) / n
        for i, t in toks.items():
            s = 0.0
            for term in q:
                df = sum(1 for tt in toks.values() if term in tt)
                tf = t.count(term)
                if tf:
                    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                    s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avg))
            best[i] = max(best.get(i, 0.0), boost * s)
    comp = [d for d in docs if d["company"]]
    for d in comp:
        if d["company"] == keyword:
            df = sum(1 for x in comp if x["company"] == keyword)
            best[d["id"]] = max(best.get(d["id"], 0.0), 2 * math.log(1 + (len(comp) - df + 0.5) / (df + 0.5)))
    ranked = sorted(((-s, i) for i, s in best.items() if s > 0))[:k]
    return [(i, -s) for s, i in ranked]


def test_bm25_equals_bruteforce(spark):
    docs = [
        {"id": "a", "title": "Java 백엔드 개발자", "company": "네오", "description": "Java Spring 서버",
         "requirements": "Java 3년", "search_text": "Java 백엔드 개발자 Java Spring 서버"},
        {"id": "b", "title": "데이터 엔지니어", "company": "Java", "description": "Spark 파이프라인 java",
         "requirements": None, "search_text": "데이터 엔지니어 Spark"},
        {"id": "c", "title": "프론트엔드", "company": None, "description": "React TypeScript",
         "requirements": "React", "search_text": "프론트엔드 React"},
        {"id": "d", "title": "iOS 개발", "company": "네오", "description": "", "requirements": "Swift",
         "search_text": "iOS 개발 Swift"},
    ]
    ddf = spark.createDataFrame(pd.DataFrame(docs), "id STRING, title STRING, company STRING, description STRING, "
                                                   "requirements STRING, search_text STRING")
    reqs = [(1, "Java java 서버"), (2, "네오"), (3, "React Swift"), (4, "zzz")]
    rdf = spark.createDataFrame(reqs, "request_id BIGINT, keyword STRING")
    got = search.bm25(rdf, ddf, F.lit(3), 3).toPandas()
    for rid, kw in reqs:
        exp = bm25_bruteforce(docs, kw, 3)
        g = got[got.request_id == rid].sort_values("rank")
        assert list(g.job_id) == [i for i, _ in exp]
        assert np.allclose(list(g.score), [s for _, s in exp])


@pytest.mark.parametrize("broadcast", [0, 10_000])
def test_many_keywords_find_the_same_postings(spark, sf0001, monkeypatch, broadcast):
    monkeypatch.setattr(search, "BROADCAST_KEYWORDS", broadcast)
    monkeypatch.setattr(search, "SCORED_POSTINGS", 20)
    docs = [r.asDict() for r in read_table(spark, sf0001, "job_catalog").select("id", "title", "company", "description", "requirements",
                                                                              search_text_column().alias("search_text")).collect()]
    keywords = ["개발자 데이터", "데이터 데이터 api", docs[0]["company"]]
    requests = spark.createDataFrame(list(enumerate(keywords)), "request_id long, keyword string")
    found = search.bm25(requests, spark.createDataFrame(docs, "id string, title string, company string, description string, requirements string, "
                                                              "search_text string"), F.lit(5), 5).orderBy("request_id", "rank").collect()
    for n, keyword in enumerate(keywords):
        assert np.allclose([r.score for r in found if r.request_id == n], [s for _, s in bm25_bruteforce(docs, keyword, 5)])


def test_catalog_pattern_wildcards(spark):
    t = dt.datetime(2026, 8, 1)
    rows = [("a", "10%_할인 이벤트", "A"), ("b", "10% 할인", "B"), ("c", "Backend\\Dev", "C")]
    cat = spark.createDataFrame([(i, ti, co, None, None, None, None, None, None, "d", None, None, None, None, None,
                                  "dummy", None, 0, t + dt.timedelta(hours=n), t) for n, (i, ti, co) in enumerate(rows)],
                                JOB_CATALOG)
    req = spark.createDataFrame([(1, "catalog", "10%_할", None), (2, "catalog", "backend\\d", None),
                                 (3, "catalog", None, None)],
                                "request_id BIGINT, kind STRING, keyword STRING, location STRING") \
        .select("*", *[F.lit(None).cast("string").alias(c) for c in ["job_type", "career_type", "education"]],
                F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("size"))
    out = search.catalog_search(req, cat).collect()
    by = {}
    for r in out:
        by.setdefault(r["request_id"], []).append(r["job_id"])
    assert by[1] == ["b", "a"]          # '%' and '_' are wildcards: '10% 할인' matches too
    assert by[2] == ["c"]               # a backslash is literal
    assert by[3] == ["c", "b", "a"] and out[-1]["total"] == 3


def test_relevance_search_moves_only_the_best_postings(spark, monkeypatch):
    monkeypatch.setattr(search, "SCORED_POSTINGS", 100)  # several blocks
    docs = spark.range(400).selectExpr("lpad(id, 3, '0') AS id", "concat('java ', repeat('x ', int(id % 7))) AS title", "NULL AS company",
                                       "'java' AS description", "NULL AS requirements", "'java' AS search_text")
    requests = spark.range(300).selectExpr("id AS request_id", "concat('java w', id) AS keyword")
    found = search.bm25(requests, docs, F.lit(2), 2).collect()
    assert {(r.request_id, r["rank"], r.job_id) for r in found} == {(i, n + 1, d) for i in range(300) for n, d in enumerate(["000", "007"])}
    scored = search.meeting_blocks(requests, "request_id", 2, docs, "id", 3).applyInPandas(
        lambda q, d: pd.DataFrame({"pairs": [len(q) * len(d)]}), "pairs long").agg(F.sum("pairs")).first()[0]
    assert scored == 300 * 400


def test_exact_search_sends_each_query_to_few_cells(spark, monkeypatch):
    sent, search_cells = [], vectors.search_cells
    monkeypatch.setattr(vectors, "search_cells", lambda q, *a, **kw: sent.append(q.count()) or search_cells(q, *a, **kw))
    _, idf = _vec_frames(spark, 1, 640, dim=16, seed=9)
    items = spark.createDataFrame(idf, "iid STRING, vec ARRAY<DOUBLE>")
    vectors.cosine_topk(items.withColumnRenamed("iid", "qid"), items, 3, exclude_self=True, block_rows=10)
    assert sum(sent) <= 4 * len(idf)  # vectors without clusters, so that no cell can be skipped


def test_approximate_search_sends_each_query_once_to_a_region(spark, monkeypatch):
    sent, search_cells = [], vectors.search_cells
    monkeypatch.setattr(vectors, "search_cells", lambda q, *a, **kw: sent.append(q.count()) or search_cells(q, *a, **kw))
    monkeypatch.setattr(vectors, "MIN_REGIONS", 3)
    monkeypatch.setattr(vectors, "cell_plan", lambda items: (12, 12))  # every cell, so that the result is exact
    _, idf = _vec_frames(spark, 1, 300, dim=16, seed=4)
    items = spark.createDataFrame(idf, "iid STRING, vec ARRAY<DOUBLE>")
    found = vectors.cosine_topk_approx(items.withColumnRenamed("iid", "qid"), items, 3, exclude_self=True).toPandas()
    exact = cosine_topk_bruteforce(idf.rename(columns={"iid": "qid"}), idf, 3, exclude_self=True)
    assert found.sort_values(["qid", "rank"])["iid"].tolist() == exact.sort_values(["qid", "rank"])["iid"].tolist()
    assert sum(sent) <= 3 * len(idf)


def test_many_cells_are_searched_in_a_large_table():
    cells, searched = vectors.cell_plan(300_000)
    assert searched >= 0.08 * cells  # a share of 0.06 found less than 90 % of the best items


def test_vectors_are_moved_once_to_their_cells(spark):
    _, idf = _vec_frames(spark, 1, 60)
    items = spark.createDataFrame(idf, "iid STRING, vec ARRAY<DOUBLE>")
    cells = vectors._nearest_cells(items, "iid", np.eye(8), 3)
    assert cells.count() == 3 * len(idf)
    queries = vectors._nearest_cells(items.selectExpr("iid AS qid", "vec AS vec"), "qid", np.eye(8), 1)
    found = vectors.search_cells(queries, cells, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2  # the cells' sizes come to the vectors
