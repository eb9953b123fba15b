"""File sources: event JSON lines and whole-file posting exports."""

from __future__ import annotations

import json

import pytest

from hireflow.plans import quality as quality_jobs
from hireflow.sources import files
from hireflow.sources.tables import EmptyInputError
from tests.conftest import assert_same_rows


def test_event_jsonl_round_trip(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(quality_jobs.events_jsonl_roundtrip(spark, folder), folder, "SELECT * FROM behavior_events")


def test_no_event_files_is_an_error(spark, tmp_path):
    (tmp_path / "other.txt").write_text("x")
    with pytest.raises(EmptyInputError):
        files.read_event_logs(spark, str(tmp_path))


def test_posting_envelopes(spark, tmp_path):
    # made-up export files: an envelope with a category and a bare list
    env = {"site": "s1", "category": "백엔드", "analyzed_at": "x",
           "jobs": [{"job_id": "a", "position": {"title": "A"}, "skills": ["Go"]},
                    {"job_id": "b", "company": {"name": "B"}}]}
    (tmp_path / "dummy_jobs_20260815.json").write_text(json.dumps(env, ensure_ascii=False, indent=2))
    (tmp_path / "old_jobs.json").write_text(json.dumps([{"job_id": "c"}]))
    rows = {r["job_id"]: r for r in files.read_posting_envelopes(spark, str(tmp_path)).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"]["file_category"] == "백엔드" and rows["a"]["position"]["title"] == "A"
    assert rows["a"]["skills"] == ["Go"] and rows["b"]["company"]["name"] == "B" and rows["b"]["line_no"] == 2
    assert rows["c"]["file_category"] is None and rows["c"]["source_file"] == "old_jobs.json"
