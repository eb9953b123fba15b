"""Pattern joins by character pairs, and paging by day, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from hireflow.operators import joins, search

PATTERNS = ["서울", "서울%구", "개발", "Dev", "a_c", "%", "_", "x", "", None, "10%_할", "😀b", "c\\d", "없는말", "b\nc", "ab"]
TEXTS = ["서울 강남구", "서 울", "백엔드 개발자", "DEVOPS", "abc", "aBBc", "10% 할인", "a😀B", "C\\D", "", None, "ab\nc", "ab"]


def like(text: str | None, pattern: str | None) -> bool:
    if not pattern:
        return True
    parts = [".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern.lower()]
    return text is not None and re.search("".join(parts), text.lower(), re.S) is not None


def pattern_pairs(spark, patterns, **limits):
    searches = spark.createDataFrame([(p, q) for p in patterns for q in (None, "개발", "ab")], "p string, q string")
    rows = spark.createDataFrame([(i, a, TEXTS[-i]) for i, a in enumerate(TEXTS)], "id int, a string, b string")
    looked_for = [(F.col("p"), [F.col("a"), F.col("b")]), (F.col("q"), [F.col("b")])]
    cond = F.lit(True)
    for pattern, texts in looked_for:
        held = F.lit(False)
        for text in texts:
            held |= F.coalesce(search.ilike_contains(text, pattern), F.lit(False))
        cond &= pattern.isNull() | (pattern == "") | held
    return joins.pattern_join(searches, rows, looked_for, cond, **limits)


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_rows": 5}])
def test_pattern_join_equals_comparing_everything(spark, limits):
    got = [(r.p, r.q, r.id) for r in pattern_pairs(spark, PATTERNS, **limits).collect()]
    expected = {(p, q, i) for p in PATTERNS for q in (None, "개발", "ab") for i, a in enumerate(TEXTS)
                if (like(a, p) or like(TEXTS[-i], p)) and like(TEXTS[-i], q)}
    assert len(got) == len(set(got)) and set(got) == expected


def test_patterns_with_plain_characters_need_no_nested_loop(spark):
    searches = spark.createDataFrame([("backend",), ("서울",), ("10%할인",)], "p string")
    rows = spark.createDataFrame([("Backend dev",), ("서울",)], "a string")
    found = joins.pattern_join(searches, rows, [(F.col("p"), [F.col("a")])], search.ilike_contains(F.col("a"), F.col("p")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert {r.p for r in found.collect()} == {"backend", "서울"}


@pytest.mark.parametrize("with_until", [False, True])
def test_pages_equal_slices_of_the_sorted_matches(spark, with_until):
    rng = random.Random(3)
    start = dt.datetime(2026, 8, 1)
    hours = [None, *range(0, 100, 5)]
    matches = [(s, f"j{i}", None if (h := rng.choice(hours)) is None else start + dt.timedelta(hours=h)) for s in "ab" for i in range(60)]
    requests = [(n, rng.choice("abc"), rng.randint(1, 6), rng.choice([0, 1, 7, 25, 1000]), start + dt.timedelta(hours=rng.choice(range(-5, 110, 5))))
                for n in range(80)]
    columns = ["request_id", "search", "page", "size"] + ["until"] * with_until
    asked = spark.createDataFrame(requests, "request_id long, search string, page int, size int, until timestamp_ntz").select(*columns)
    found = search.page_rows(spark.createDataFrame(matches, "search string, job_id string, created_at timestamp_ntz"), asked)
    expected = []
    for n, s, page, size, until in requests:
        seen = [m for m in matches if m[0] == s and not (with_until and m[2] and m[2] > until)]
        seen.sort(key=lambda m: (m[2] is None, -(m[2] - start).total_seconds() if m[2] else 0, m[1]))
        expected += [(n, m[1], rank, len(seen)) for rank, m in enumerate(seen, 1) if (page - 1) * size < rank <= page * size]
    assert sorted((r.request_id, r.job_id, r["rank"], r.total) for r in found.collect()) == sorted(expected)


def test_keyword_matches_are_counted_where_they_arise(spark):
    catalog = spark.sql("""SELECT CAST(id AS string) AS id, timestamp_ntz'2026-08-01 10:00:00' + make_dt_interval(0, 0, int(id)) AS created_at, 'Neo' AS company, 'Seoul' AS location,
                                  'IT' AS job_type, NULL AS career_type FROM range(6)""")
    index = spark.sql("SELECT CAST(id AS string) AS doc_id, 'title' AS field, explode(array('java', 'spark')) AS term FROM range(4)")
    searches = spark.createDataFrame([("tokens", "Java Spark", None), ("company", "Neo", None), ("all", None, None), ("place", None, "Seoul"),
                                      ("elsewhere", "java", "Busan")], "search string, keyword string, location string")
    searches = searches.selectExpr("*", "CAST(NULL AS string) AS job_type", "CAST(NULL AS string) AS career_type")
    matches = search._keyword_matches(searches, catalog, index)
    counts = matches.groupBy("search", "_hour").count()
    assert {r["search"]: r["count"] for r in counts.collect()} == {"tokens": 4, "company": 6, "all": 6, "place": 6}
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles(matches.groupBy("search", "_hour").count()) == shuffles(search._keyword_matches(searches, catalog, index))


def test_only_rows_that_may_have_a_partner_are_moved(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") > 0, F.col("id")).alias("n"))
    keys = spark.createDataFrame([(5,), (77,), (20_000,), (None,)], "key long")
    likely = {r.n for r in joins.likely_rows(rows, F.col("n"), keys).collect()}
    assert {5, 77} <= likely and len(likely) < 20
    left = [r.n for r in joins.without_keys(rows, "n", keys).collect()]
    assert len(left) == 9_998 and set(left) == {None, *range(1, 10_000)} - {5, 77}
