"""Jobs whose results are simplest to state over the given tables."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireflow.operators import popularity
from hireflow.plans import catalog, models
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize(("job", "sql"), [
    (models.popularity_by_category, popularity.POPULARITY_BY_CATEGORY_SQL),
    (models.top_popular_postings, popularity.TOP_POPULAR_POSTINGS_SQL),
])
def test_dashboards_equal_their_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_known_companies_come_from_catalog_and_generated_files(spark, sf001):
    found = [r.company_name for r in catalog.known_companies(spark, sf001).collect()]
    records = [r for r in catalog.scan_jsonl_tolerant(spark, sf001).where("ok AND file_name LIKE 'dummy-jobs-%'").collect()]
    companies = [json.loads(r.record).get("company") for r in records]
    named = {c.get("name") if isinstance(c, dict) else c for c in companies}
    named |= {r[0] for r in duck(sf001).execute("SELECT DISTINCT company FROM job_catalog").fetchall()}
    assert len(found) == len(set(found)) and set(found) == named - {None, ""}


def test_cluster_profiles_and_dashboard_cover_every_user(spark, sf0001):
    users = models.user_features(spark, sf0001).count()
    for job in (models.cluster_profiles, models.segment_dashboard):
        rows = job(spark, sf0001)
        counts = [c for c, kind in rows.dtypes if kind in ("bigint", "int") and c in ("users", "user_count", "size")]
        assert counts and rows.agg(F.sum(counts[0])).first()[0] == users
