"""Career documents, reply parsing, chat assembly and page extraction."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hireflow.operators import pages
from hireflow.plans import documents as document_jobs
from hireflow.sources.schemas import CAREER_DOCUMENTS, JOB_CATALOG, MODEL_REPLIES, SEARCH_REQUESTS


T = dt.datetime(2026, 8, 1)


def replies(spark, rows):
    return spark.createDataFrame([(i, task, ref, None, "m", text, 10, T + dt.timedelta(minutes=i))
                                  for i, (task, ref, text) in enumerate(rows)], MODEL_REPLIES)


def docs(spark, ids):
    return spark.createDataFrame([(i, "u1", "resume", "t", "text", "old summary", 50.0, None, T, T) for i in ids],
                                 CAREER_DOCUMENTS)


def _catalog(spark):
    rows = [("j1", "백엔드 개발자", "네오", "Java", T), ("j2", "데이터 분석", "알파", "SQL", T + dt.timedelta(hours=1)),
            ("j3", "디자이너", None, None, T + dt.timedelta(hours=2))]
    return spark.createDataFrame([(i, ti, co, "서울", "개발", None, "경력", None, None, de, "R" * 700, None, None,
                                   None, None, "dummy", None, 0, c, c) for i, ti, co, de, c in rows], JOB_CATALOG)


def _chat(spark, keyword, history):
    return spark.createDataFrame([(1, "u", "chat", keyword, None, None, None, None, None, None, None, None, None,
                                   history, T)], SEARCH_REQUESTS)


def test_visible_text(spark):
    html = ("<html><head><title>T</title><script>var t='</p>';</script></head><BODY><Nav>menu</Nav>"
            "<!-- hidden --><p>Hello&nbsp;&amp; <b>world</b> &#54620;</p><footer>f</footer>\n\n<div>end</div>"
            "<style>p{}</style></body></html>")
    df = spark.createDataFrame([(1, "http://a", html), (2, "http://b", "<body><script>x</script></body>")],
                               "page_id BIGINT, url STRING, html STRING")
    out = {r["page_id"]: r["text"] for r in pages.page_visible_text(df).collect()}
    assert out == {1: "Hello & world 한 end"}


def test_job_links(spark):
    html = ('<a href="/jobs/1">a</a><a href=\'https://www.ex.com/Position/2?x=1&amp;y=2\'>b</a>'
            '<a href="https://other.com/jobs/3">c</a><a href="/jobs/1">dup</a><a href="/about">no</a>'
            '<a href="mailto:jobs@ex.com">m</a><a href="https://www.ex.com/list">self</a>')
    df = spark.createDataFrame([(1, "https://www.ex.com/list", html)], "page_id BIGINT, url STRING, html STRING")
    out = [(r["pos"], r["link"]) for r in pages.page_job_links(df).orderBy("pos").collect()]
    assert out == [(1, "https://www.ex.com/jobs/1"), (2, "https://www.ex.com/Position/2?x=1&y=2")]
    assert F is not None


def test_page_batches_are_limited_by_size(spark, sf0001):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(limit, str(64 << 20))
    for job in (document_jobs.page_visible_text, document_jobs.page_job_links):
        job(spark, sf0001)
        assert int(spark.conf.get(limit)) <= 8 << 20
        spark.conf.unset(limit)
