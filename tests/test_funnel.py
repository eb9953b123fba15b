"""Behaviour-funnel reports: parity with SQL over the data folders and small hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from hireflow.operators import funnel
from hireflow.plans import behaviour
from hireflow.sources.schemas import BEHAVIOR_EVENTS
from hireflow.sources.tables import EmptyInputError
from tests.conftest import assert_same_rows

CASES = [
    (behaviour.funnel_event_counts, funnel.FUNNEL_EVENT_COUNTS_SQL),
    (behaviour.funnel_conversion_report, funnel.FUNNEL_CONVERSION_SQL),
    (behaviour.region_conversion_report, funnel.REGION_CONVERSION_SQL),
    (behaviour.dwell_time_report, funnel.DWELL_TIME_SQL),
    (behaviour.match_score_conversion_report, funnel.MATCH_SCORE_CONVERSION_SQL),
    (behaviour.daily_conversion_report, funnel.DAILY_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), folder, sql)


def _events(spark, rows):
    return spark.createDataFrame(rows, BEHAVIOR_EVENTS)


def ev(eid, etype, ai, vid=None, score=None, region=None, dur=None, ts="2026-08-01T10:00:00", user="u1"):
    return (eid, vid, etype, user, "j1", ai, score, region, None, dur, ts)


def test_conversion_nulls_and_half_up(spark):
    rows = [ev("1", "job_detail_view", True), ev("2", "job_detail_view", True), ev("3", "job_detail_view", True),
            ev("4", "job_detail_view", True), ev("5", "job_detail_view", True), ev("6", "job_detail_view", True),
            ev("7", "job_detail_view", True), ev("8", "job_detail_view", True),
            ev("9", "bookmark", True),  # 1/8 = 12.5%
            ev("10", "job_detail_view", None), ev("11", "apply_click", False)]
    out = {r["ai_group"]: r for r in funnel.funnel_conversion(_events(spark, rows)).collect()}
    assert out["ai"]["views"] == 8 and out["ai"]["bookmarks"] == 1 and out["ai"]["applies"] is None
    assert out["ai"]["bookmark_rate"] == 12.5 and out["ai"]["apply_rate"] is None
    assert out["unclassified"]["views"] == 1
    assert out["normal"]["views"] is None and out["normal"]["apply_rate"] is None


def test_rate_rounds_half_up(spark):
    # 1 of 16 views applied: 6.25% rounds half-up to 6.3
    rows = [ev(str(i), "job_detail_view", True) for i in range(16)] + [ev("a", "apply_click", True)]
    r = funnel.funnel_conversion(_events(spark, rows)).collect()[0]
    assert r["apply_rate"] == 6.3


def test_match_score_links_by_view_id_only(spark):
    rows = [ev("v1", "job_detail_view", True, vid="A", score=0.71),
            ev("v1", "job_detail_view", True, vid="A", score=0.71),  # repeated line counts twice
            ev("v2", "job_detail_view", True, vid="B", score=0.75),
            ev("v3", "job_detail_view", True, vid=None, score=0.79),
            ev("a1", "apply_click", True, vid="A"), ev("a2", "apply_click", True, vid="A"),
            ev("a3", "apply_click", True, vid=None), ev("v4", "job_detail_view", True, vid="C", score=None)]
    out = {r["score_bucket"]: r for r in funnel.match_score_conversion(_events(spark, rows)).collect()}
    assert out["0.7~0.8"]["views"] == 4 and out["0.7~0.8"]["applied_views"] == 2
    assert out["0.7~0.8"]["apply_rate"] == 50.0
    assert out[None]["views"] == 1 and out[None]["applied_views"] == 0


def test_match_score_requires_view_id(spark):
    df = _events(spark, [ev("1", "job_detail_view", True)]).drop("view_id")
    with pytest.raises(ValueError):
        funnel.match_score_conversion(df)


def test_dwell_time(spark):
    rows = [ev("1", "job_detail_view", False, dur=10), ev("2", "job_detail_view", False, dur=15),
            ev("3", "job_detail_view", False, dur=None), ev("4", "bookmark", False, dur=99)]
    r = funnel.dwell_time(_events(spark, rows)).collect()[0]
    assert (r["ai_group"], r["views"], r["avg_seconds"], r["min_seconds"], r["max_seconds"]) == \
        ("normal", 2, 12.5, 10, 15)


def test_empty_events_fail(spark, tmp_path):
    path = tmp_path / "empty"
    _events(spark, []).write.parquet(str(path / "behavior_events.parquet"))
    with pytest.raises(EmptyInputError):
        behaviour.funnel_conversion_report(spark, str(path))


def test_full_run_writes_all_reports(spark, sf0001):
    summary = {r["report"]: r["rows"] for r in behaviour.ai_vs_normal_full_run(spark, sf0001).collect()}
    assert set(summary) == {"funnel_event_counts", "funnel_conversion", "region_conversion", "dwell_time",
                            "match_score_conversion", "daily_conversion"}
    assert all(n > 0 for n in summary.values())


def test_report_written_as_json(spark, sf0001):
    from hireflow.plans.base import out_path
    behaviour.dwell_time_report(spark, sf0001)
    back = spark.read.json(out_path(spark, "reports", "dwell_time"))
    assert back.count() == funnel.dwell_time(behaviour.load_events(spark, sf0001)).count()
    assert Row is not None
