"""Tables that change in place, import folders, deep pages and the crawl over fetched pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hireflow.functions.markup import read_page
from hireflow.operators import pages, search
from hireflow.sources.buckets import BucketTable, OutdatedVersionError


def test_a_change_rewrites_only_its_buckets(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), "id", buckets=16)
    assert table.version() == 0
    first = table.replace(spark.createDataFrame([(str(i), i) for i in range(200)], "id string, n long"))
    keys = spark.createDataFrame([("7",), ("11",)], "id string")
    second = table.change(keys, lambda old: old.withColumn("n", F.when(F.col("id").isin("7", "11"), -1).otherwise(F.col("n")).cast("long")))
    before, after = table.folders(first), table.folders(second)
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    assert {r.id: r.n for r in table.read().collect()} == {str(i): -1 if i in (7, 11) else i for i in range(200)}
    assert table.read(first).agg(F.min("n")).first()[0] == 0
    with pytest.raises(OutdatedVersionError):
        table.change(keys, lambda old: old.limit(0), base=first)
    assert table.version() == second and table.read().count() == 200
    table.change(spark.range(200).select(F.col("id").cast("string")), lambda old: old.limit(0))
    assert table.read().isEmpty() and table.read().columns == ["id", "n"]


def test_a_page_beyond_all_matches_leaves_other_requests_alone(spark):
    matches = (spark.createDataFrame([(str(r), f"j{i:02}") for r in (1, 2, 3) for i in range(30)], "search string, job_id string")
                    .withColumn("created_at", F.lit(dt.datetime(2026, 8, 1)).cast("timestamp_ntz")))
    requests = (spark.createDataFrame([(1, 2, 20), (2, 30_000_000, 100), (3, 1, 5), (4, 1, 5)], "request_id long, page int, size int")
                     .withColumn("search", F.col("request_id").cast("string")))
    found = search.page_rows(matches, requests)
    rows = sorted((r.request_id, r["rank"], r.job_id, r.total) for r in found.collect())
    assert rows == [(1, n, f"j{n - 1:02}", 30) for n in range(21, 31)] + [(3, n, f"j{n - 1:02}", 30) for n in range(1, 6)]


@pytest.mark.parametrize(("page", "text", "links"), [
    ("<nav><nav>a</nav>left over</nav>b", "b", []),
    ("<p>one</p><p>two</p>", "one two", []),
    ("<b>on</b>e &amp; t&#119;o", "one & two", []),
    ('<a data-href="/other" href="/jobs/1">x</a><!-- <a href="/jobs/2"> -->', "x", ["/jobs/1"]),
    ("<A\n class=x HREF = '/a?b&amp;c'>x</A><script>'<a href=\"/no\">'</script>", "x", ["/a?b&c"]),
    ("<title>no</title><body class='>'>in<HEADER>h<a href=/job>l</a></header> body</body>after", "in body", ["/job"]),
    ("<div><footer>never closed</div>seen", "seen", []),
    ("", "", []), ("1 < 2 <", "1 < 2 <", []),
])
def test_tags_are_scanned_as_elements(page, text, links):
    assert read_page(page) == (text, links)


def test_crawl_from_career_pages_to_postings(spark):
    # made-up pages and replies
    site, at = "http://x.test", dt.datetime(2026, 8, 1)
    fields = json.dumps({"job_title": "dev", "region": "Seoul"})
    rows = [(1, 5, "old name", f"{site}/list", '<a href="/jobs/9">', None), (2, 5, "new name", f"{site}/list", '<a href="/jobs/1"><a href=/jobs/2><a href=/jobs/3>', None),
            (3, 6, "twin", f"{site}/list", None, None), (4, None, None, f"{site}/jobs/1", "text", f"Here: {fields}"), (5, None, None, f"{site}/jobs/2", "<nav>x</nav>", fields),
            (6, None, None, f"{site}/jobs/3", "text", "sorry"), (7, 7, "by model", f"{site}/other", "<a href=/about>", json.dumps({"links": [f"{site}/p/1", None, f"{site}/p/1"]})),
            (8, None, None, f"{site}/p/1", "text", "{}"), (9, None, None, f"{site}/p/1", "text", '{"x": 1}'), (10, None, None, f"{site}/p/1", None, fields)]
    fetched = spark.createDataFrame([(*r, at + dt.timedelta(hours=r[0])) for r in rows],
                                    "page_id long, company_id long, company_name string, url string, html string, model_reply string, fetched_at timestamp_ntz")
    companies, postings = pages.crawl_postings(fetched)
    assert {tuple(r) for r in companies.collect()} == {(5, "new name", f"{site}/list"), (6, "twin", f"{site}/list"), (7, "by model", f"{site}/other")}
    assert sorted((r.company_id, r.company_url, r.job_title) for r in postings.collect()) == [
        (5, f"{site}/jobs/1", "dev"), (6, f"{site}/jobs/1", "dev"), (7, f"{site}/p/1", None)]
