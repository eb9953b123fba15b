"""Property checks with generated rows: aggregates against a brute force, merges are idempotent."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hireflow.operators import funnel
from hireflow.sources.schemas import BEHAVIOR_EVENTS

EVENT = st.tuples(
    st.sampled_from(["job_detail_view", "bookmark", "apply_click", "click", "VIEW"]),
    st.sampled_from([True, False, None]),
    st.sampled_from(["서울", "서울 ", None, "부산"]),
    st.one_of(st.none(), st.integers(min_value=1, max_value=720)),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _events(spark, rows):
    full = [(str(i), None, t, "u", "j", ai, None, reg, None, dur, "2026-08-01T00:00:00")
            for i, (t, ai, reg, dur) in enumerate(rows)]
    return spark.createDataFrame(full, BEHAVIOR_EVENTS)


def _half_up(num, den):
    return None if num is None or not den else (num * 2000 + den) // (2 * den) / 10


@SETTINGS
@given(rows=st.lists(EVENT, min_size=1, max_size=40))
def test_funnel_conversion_brute_force(spark, rows):
    got = {r["ai_group"]: r.asDict() for r in funnel.funnel_conversion(_events(spark, rows)).collect()}
    df = pd.DataFrame(rows, columns=["t", "ai", "region", "dur"])
    df = df[df.t.isin(["job_detail_view", "bookmark", "apply_click"])]
    expected = {}
    for ai, grp in df.groupby(df.ai.astype(object).where(df.ai.notna(), "null"), dropna=False):
        label = {True: "ai", False: "normal", "null": "unclassified"}[ai]
        counts = {t: int((grp.t == t).sum()) or None for t in ["job_detail_view", "bookmark", "apply_click"]}
        v, b, a = counts["job_detail_view"], counts["bookmark"], counts["apply_click"]
        expected[label] = {"ai_group": label, "views": v, "bookmarks": b, "applies": a,
                           "bookmark_rate": _half_up(b, v), "apply_rate": _half_up(a, v)}
    assert got == expected


@SETTINGS
@given(rows=st.lists(EVENT, min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    ev = _events(spark, rows)
    a = sorted(map(tuple, funnel.daily_conversion(ev).collect()), key=str)
    b = sorted(map(tuple, funnel.daily_conversion(ev.repartition(parts)).collect()), key=str)
    assert a == b


PATCH = st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.one_of(st.none(), st.sampled_from(["", "백엔드", "AI"])),
                  st.integers(min_value=0, max_value=3))
