"""Import scan, normalisers, ids and merges."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

import pytest
from pyspark.sql import functions as F

from hireflow.operators import postings
from hireflow.plans import catalog as catalog_jobs
from hireflow.sources.schemas import JOB_CATALOG, RAW_POSTINGS
from tests.conftest import assert_same_rows

SQL_CASES = [
    (catalog_jobs.assign_stable_ids, postings.ASSIGN_STABLE_IDS_SQL),
    (catalog_jobs.repair_placeholder_ids, postings.REPAIR_PLACEHOLDER_IDS_SQL),
    (catalog_jobs.compose_search_text, postings.COMPOSE_SEARCH_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), folder, sql)


def py_uuid(text: str) -> str:
    return str(uuid.UUID(hashlib.md5(text.encode("utf-8")).hexdigest()))


def test_stable_id_matches_python_uuid(spark):
    df = spark.createDataFrame([("백엔드 개발자", " 회사A "), (None, "B")], "t STRING, c STRING")
    got = [r[0] for r in df.select(postings.stable_id("dummy", postings.dummy_key(F.col("t"), F.col("c")))).collect()]
    assert got == [py_uuid("dummy::백엔드 개발자회사A"), py_uuid("dummy::NoneB")]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_POSTINGS)


def posting(title, company="회사", job_id=None, skills=None, sal=(40000000, 52000000, "연봉"), steps=None,
            reqs=None, mid="백엔드", sido="서울", sigungu="강남구", line=1):
    return {
        "job_id": job_id, "company": {"name": company}, "skills": skills,
        "position": {"title": title, "job_category": {"large": "IT", "mid": mid, "small": None},
                     "career": {"type": "경력"}, "education": {"type": " 학사 "}},
        "work_condition": {"location": {"sido": sido, "sigungu": sigungu},
                           "salary": {"type": sal[2], "min": sal[0], "max": sal[1]}},
        "detail": {"main_tasks": ["설계", ""], "requirements": reqs, "preferred": None, "benefits": []},
        "recruitment_process": {"steps": steps}, "dates": {"posted_at": "2026-08-01", "deadline": ""},
        "stats": None, "source_file": "f.json", "site": "s", "file_category": "백엔드", "line_no": line,
    }


def test_normalize_postings_rules(spark):
    rows = [posting(" 백엔드 개발자 ", skills=["Java", "", "Spring"], reqs=["3년 이상"],
                    steps=[{"step": 1, "name": "서류"}, {"step": 2, "name": ""}, {"step": 3, "name": "면접"}]),
            posting("  ", line=2), posting("데이터", sal=(0, 5, "연봉"), mid="", sigungu=None, line=3)]
    out = {r["line_no"]: r for r in postings.normalize_postings(_raw(spark, rows)).collect()}
    assert set(out) == {1, 3}
    a = out[1]
    assert a["title"] == "백엔드 개발자" and a["salary"] == "연봉 4000~5200만원"
    assert a["requirements"] == "- 3년 이상\n\n기술스택: Java, Spring"
    assert a["process"] == "서류 → 면접" and a["description"] == "- 설계" and a["education"] == "학사"
    assert a["deadline"] == "2026-08-01" and a["location"] == "서울 강남구" and a["view_count"] == 0
    assert a["id"] == py_uuid("dummy::백엔드 개발자회사")
    b = out[3]
    assert b["salary"] == "연봉" and b["job_type"] == "IT" and b["location"] == "서울" and b["benefits"] is None


def _catalog(spark, rows):
    t = dt.datetime(2026, 8, 1)
    full = [(i, ti, co, None, None, None, None, None, None, "d", None, None, None, None, None, "dummy", None, 0, t, t)
            for i, ti, co in rows]
    return spark.createDataFrame(full, JOB_CATALOG)


def test_import_job_counts(spark, sf001):
    r = catalog_jobs.posting_import_job(spark, sf001).collect()[0]
    assert r["parsed"] == r["imported"] and r["files"] > 0 and r["skipped"] > 0
