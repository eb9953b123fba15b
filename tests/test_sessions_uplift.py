"""Search demand, postings viewed together, and the uplift of AI recommendations."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from hireflow.operators import sessions, uplift
from hireflow.plans import behaviour
from hireflow.sources.schemas import BEHAVIOR_EVENTS
from hireflow.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_search_demand_equals_plain_python(spark, sf001, odd):
    for folder in (sf001, odd):
        used, empty, applied = defaultdict(set), defaultdict(set), set()
        for r in read_table(spark, folder, "session_logs").select("session_id", "event_type", "keyword", "result_count").collect():
            if r.session_id is not None and r.event_type == "apply_click":
                applied.add(r.session_id)
            if r.session_id is not None and r.event_type == "search" and r.keyword is not None:
                term = " ".join(unicodedata.normalize("NFKC", r.keyword).lower().split())
                used[term].add(r.session_id)
                if r.result_count == 0:
                    empty[term].add(r.session_id)
        used.pop("", None)
        got = {r.term: (r.sessions, r.no_result, r.applied) for r in behaviour.search_demand_report(spark, folder).collect()}
        assert got == {t: (len(s), len(empty[t]), len(s & applied)) for t, s in used.items()}


def test_search_terms_are_normalised(spark):
    rows = [("s", "search", " Ｊａｖａ　 DEV ", 0), ("s", "search", "java dev", None), ("t", "search", "JAVA dev", 3), ("t", "apply_click", None, None),
            ("u", "search", " \t", 0), (None, "search", "java dev", 0), ("t", "search", None, 0)]
    made = spark.createDataFrame(rows * 2, "session_id string, event_type string, keyword string, result_count int")
    assert [tuple(r) for r in sessions.search_demand(made).collect()] == [("java dev", 2, 1, 1, 50.0)]


@pytest.mark.parametrize("crowded", [0, 2, 4, sessions.CROWDED])
def test_co_viewed_is_the_same_however_sessions_are_counted(spark, sf001, odd, crowded):
    for folder in (sf001, odd):
        assert_same_rows(sessions.co_viewed(read_table(spark, folder, "session_logs"), crowded=crowded), folder, sessions.CO_VIEWED_SQL)


def test_uplift_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(behaviour.ai_uplift_report(spark, folder), folder, uplift.AI_UPLIFT_SQL)


def test_uplift_without_a_side_or_a_second_user(spark):
    def event(kind, view, user, ai, category):
        return ("e", view, kind, user, "j", ai, None, None, category, None, None)

    rows = [event("job_detail_view", "1", "u", True, "x"), event("job_detail_view", None, "v", True, "x"), event("apply_click", "1", "u", True, "x"),
            event("job_detail_view", "2", "u", True, None), event("job_detail_view", "3", "u", False, None)]
    got = {(r.scope, r.category): r for r in uplift.ai_uplift(spark.createDataFrame(rows, BEHAVIOR_EVENTS)).collect()}
    assert got["category", "x"][2:] == (2, 0, 0.5, None, None, None, None, None, "indistinguishable")
    assert got["category", None][2:] == (1, 1, 0.0, 0.0, 0.0, None, None, None, "indistinguishable")
    assert uplift.ai_uplift(spark.createDataFrame([], BEHAVIOR_EVENTS)).isEmpty()
