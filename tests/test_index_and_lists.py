"""The stored search index, its check against the catalog, list refreshes and the nightly run."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from pathlib import Path

import pytest

from hireflow.operators import clicks, search
from hireflow.plans import behaviour, catalog, nightly
from hireflow.sources.tables import EmptyInputError, read_table
from tests.conftest import assert_same_rows


def _folder(spark, tmp_path, source, **tables):
    """A data folder with the given tables, and links to those of ``source`` for the rest."""
    for file in Path(source).iterdir():
        if file.stem not in tables:
            (tmp_path / file.name).symlink_to(file)
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_clicks_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(behaviour.recommendation_click_report(spark, folder), folder, clicks.RECOMMENDATION_CLICKS_SQL)


def test_no_drift_without_an_import(spark, sf001):
    cat = read_table(spark, sf001, "job_catalog")
    assert search.index_drift(cat, search.index_documents(cat)).isEmpty()
    assert {r.status for r in search.index_drift(cat.limit(0), cat).collect()} == {"orphan"}


def test_nightly_run_reports_failures_and_goes_on(spark, tmp_path, sf0001, monkeypatch):
    def fails(spark, root):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(nightly, "TASKS", {"broken": fails, "behavior_3": behaviour.dwell_time_report})
    rows = dict(map(tuple, nightly.nightly_analysis_run(spark, sf0001).collect()))
    assert set(rows) == {"input_events", "input_postings", "broken", "behavior_3"}
    assert rows["broken"] is None and rows["behavior_3"] > 0
    assert rows["input_events"] == read_table(spark, sf0001, "behavior_events").count()
    monkeypatch.setattr(nightly, "build_session", lambda: spark)
    assert nightly.main(sf0001) == 1
    empty = _folder(spark, tmp_path, sf0001, raw_postings=read_table(spark, sf0001, "raw_postings").limit(0))
    with pytest.raises(EmptyInputError):
        nightly.nightly_analysis_run(spark, empty)
