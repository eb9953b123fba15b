"""Market reports, validation and audits: SQL parity and hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hireflow.operators import market, quality
from hireflow.plans import market as market_jobs
from hireflow.plans import quality as quality_jobs
from hireflow.sources.schemas import BEHAVIOR_EVENTS
from tests.conftest import assert_same_rows

MARKET = [
    (market_jobs.postings_by_category_report, market.POSTINGS_BY_CATEGORY_SQL),
    (market_jobs.top_skills_report, market.TOP_SKILLS_SQL),
    (market_jobs.salary_by_category_report, market.SALARY_BY_CATEGORY_SQL),
    (market_jobs.region_share_report, market.REGION_SHARE_SQL),
    (market_jobs.career_by_company_size_report, market.CAREER_BY_COMPANY_SIZE_SQL),
    (market_jobs.daily_postings_report, market.DAILY_POSTINGS_SQL),
    (market_jobs.postings_by_company, market.POSTINGS_BY_COMPANY_SQL),
    (market_jobs.source_daily_counts, market.SOURCE_DAILY_COUNTS_SQL),
    (market_jobs.posting_landing, market.POSTING_LANDING_SQL),
]

QUALITY = [
    (quality_jobs.validate_event_types, quality.VALIDATE_EVENT_TYPES_SQL),
    (quality_jobs.conform_events, quality.CONFORM_EVENTS_SQL),
    (quality_jobs.funnel_integrity, quality.FUNNEL_INTEGRITY_SQL),
    (quality_jobs.join_fanout_audit, quality.JOIN_FANOUT_AUDIT_SQL),
    (quality_jobs.conversion_drift, quality.CONVERSION_DRIFT_SQL),
    (quality_jobs.embedding_coverage, quality.EMBEDDING_COVERAGE_SQL),
    (quality_jobs.events_table_load, quality.EVENTS_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", MARKET + QUALITY, ids=[c[0].__name__ for c in MARKET + QUALITY])
def test_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), folder, sql)


def test_top_skills_counts_repeats_and_skips_empty(spark):
    rows = [(["Python", "Python", "", None],), (None,), (["python", "Go"],)]
    df = spark.createDataFrame(rows, "skills ARRAY<STRING>")
    got = [(r["skill"], r["mentions"]) for r in market.top_skills(df).collect()]
    assert got == [("Python", 2), ("Go", 1), ("python", 1)]


def _logs(spark, rows):
    base = spark.createDataFrame(rows, "event_id STRING, timestamp STRING, session_id STRING, user_id STRING, "
                                       "event_type STRING, batch_id BIGINT")
    return base.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))


@pytest.mark.parametrize("ts,ok", [
    ("2026-08-24", True), ("2026-08-24T12:00:00", True), ("2026-08-24T12:00:00Z", True),
    ("2026-08-24 12:00", True), ("2026-08-24T12", True), ("2026-08-24T12:00:00.123", True),
    ("2026-08-24T12:00:00.123456+09:00", True), ("2026-08-24T12:00:00-05:30", True),
    ("2026/08/24 12:00:00", False), ("2026-8-4 1:2:3", False), ("", False), ("2026-08-24T25:00:00", False),
    ("2026-02-30", False), ("2026-08-24T12:00:00.12", False), ("junk", False),
])
def test_iso_timestamps(spark, ts, ok):
    df = _logs(spark, [("e1", ts, "s", "u", "view", 1)])
    r = quality.validate_events(df).collect()[0]
    assert r["valid"] is ok
    assert r["reasons"] == ([] if ok else ["bad_timestamp"])


def test_missing_fields_and_batch_verdict(spark):
    df = _logs(spark, [("e1", "2026-08-24", "s", "u", "view", 1), (None, None, "", "u", None, 1),
                       ("e3", "2026-08-24", "s", "u", "view", 2)])
    rows = {(r["batch_id"], r["event_id"]): r for r in quality.validate_events(df).collect()}
    assert rows[(1, None)]["reasons"] == ["missing_event_id", "missing_timestamp", "missing_event_type"]
    assert rows[(1, "e1")]["batch_valid"] is False
    assert rows[(2, "e3")]["batch_valid"] is True


def test_funnel_integrity_small(spark):
    rows = [("1", "A", "job_detail_view"), ("2", "A", "job_detail_view"), ("3", "A", "apply_click"),
            ("4", "A", "apply_click"), ("5", "B", "bookmark"), ("6", None, "job_detail_view"),
            ("7", "", "apply_click")]
    df = spark.createDataFrame([(e, v, t, "u", "j", True, None, None, None, None, None) for e, v, t in rows],
                               BEHAVIOR_EVENTS)
    r = quality.funnel_integrity(df).collect()[0].asDict()
    assert r == {"events": 7, "missing_view_id": 2, "duplicate_views": 1, "orphan_followons": 1,
                 "multi_apply_views": 1}


def test_gate_fails_on_empty_input(spark, tmp_path):
    from hireflow.plans import behaviour
    from hireflow.sources.schemas import RAW_POSTINGS
    from hireflow.sources.tables import EmptyInputError
    root = str(tmp_path)
    spark.createDataFrame([("e", None, "bookmark", "u", "j", None, None, None, None, None, None)],
                          BEHAVIOR_EVENTS).write.parquet(f"{root}/behavior_events.parquet")
    spark.createDataFrame([], RAW_POSTINGS).write.parquet(f"{root}/raw_postings.parquet")
    with pytest.raises(EmptyInputError):
        behaviour.input_gate_check(spark, root)
