"""Fetched careers pages: visible text, job-posting links, and the crawl from one to the other.

Tags are scanned in Python, batched through Arrow, because elements nest;
everything else is array expressions and joins inside Spark.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from hireflow.functions.markup import read_page
from hireflow.operators.documents import PAGE_FIELDS, page_reply_fields, page_reply_links, reply_object
from hireflow.sources.tables import spread

# Words that mark a link as a job posting or job list (matched in the lower-cased link).
JOB_LINK_KEYWORDS = ["job", "jobs", "recruit", "career", "position", "posting", "opening", "공고", "채용", "jd"]
MAX_LINKS = 30


def _resolved(base: str, href: str) -> str | None:
    try:
        return urljoin(base, href)
    except ValueError:  # such as an unclosed bracket in the host
        return None


@pandas_udf(ArrayType(StringType()))
def page_links(pages: pd.Series, base: pd.Series) -> pd.Series:
    """Each page's links, resolved against its URL as a browser does; malformed ones are dropped."""
    return pd.Series([[link for h in read_page(page or "")[1] if (link := _resolved(url or "", h)) is not None]
                      for page, url in zip(pages, base, strict=True)], dtype=object)


@pandas_udf(StringType())
def visible_text(pages: pd.Series) -> pd.Series:
    """Body text without hidden elements, comments and tags; NULL stays NULL."""
    return pages.map(lambda page: None if page is None else read_page(page)[0])


def page_visible_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of pages whose visible text is non-empty."""
    return (spread(pages).select("page_id", "url", visible_text(F.col("html")).alias("text"))
            .filter(F.col("text").isNotNull() & (F.col("text") != "")))


def job_links(page: Column, url: Column, keywords: list[str] | None = None, max_links: int = MAX_LINKS) -> Column:
    """Same-host links that hold a job keyword, in first-seen order, at most ``max_links``."""
    host = F.try_parse_url(url, F.lit("HOST"))

    def wanted(link: Column) -> Column:
        return (link.startswith("http") & F.coalesce(link.contains(host), F.lit(False)) & (link != url)
                & F.exists(F.array(*map(F.lit, keywords or JOB_LINK_KEYWORDS)), lambda word: F.lower(link).contains(word)))

    return F.slice(F.array_distinct(F.filter(page_links(page, url), wanted)), 1, max_links)


def page_job_links(pages: DataFrame, keywords: list[str] | None = None, max_links: int = MAX_LINKS) -> DataFrame:
    """One row (page_id, pos, link) per job link of each page."""
    links = job_links(F.col("html"), F.col("url"), keywords, max_links)
    return (spread(pages).select("page_id", F.posexplode(links).alias("p0", "link"))
            .select("page_id", (F.col("p0") + 1).cast("int").alias("pos"), "link"))


def crawl_postings(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Companies with their career page, and the postings that those pages lead to.

    ``fetched`` holds every page that was fetched, with the language model's
    reply to it.  A page is the latest one of its address that has content.
    Returned are (company_id, company_name, url) and one row per company and
    posting: company_id, company_name, company_url and the posting's fields.
    The model's links serve where a career page has none that looks like a
    posting.  Companies on one site each get its postings.
    """
    newest = F.struct("fetched_at", "page_id")
    companies = (fetched.where("company_id IS NOT NULL").groupBy("company_id")
                        .agg(F.max(F.struct("fetched_at", "page_id", "company_name", "url")).alias("last"))
                        .select("company_id", "last.company_name", "last.url"))
    latest = (fetched.where("html IS NOT NULL AND url IS NOT NULL").groupBy("url")
                     .agg(F.max_by(F.struct("html", "model_reply"), newest).alias("page"))
                     .select("url", "page.html", reply_object(F.col("page.model_reply")).alias("reply")))
    own = job_links(F.col("html"), F.col("url"))
    named = F.slice(F.coalesce(page_reply_links(F.col("reply")), F.array().cast("array<string>")), 1, MAX_LINKS)
    lists = (spread(latest.join(companies.select("url").distinct(), "url", "left_semi")).select("url", own.alias("own"), named.alias("named"))
             .select("url", F.explode(F.array_distinct(F.when(F.size("own") > 0, F.col("own")).otherwise(F.col("named")))).alias("company_url")))
    wanted = latest.join(lists.select(F.col("company_url").alias("url")).distinct(), "url", "left_semi")
    postings = (spread(wanted).select(F.col("url").alias("company_url"), visible_text("html").alias("text"),
                                      page_reply_fields(F.col("reply")).alias("fields"))
                .where("text != '' AND fields IS NOT NULL").select("company_url", *[f"fields.{f}" for f in PAGE_FIELDS]))
    return companies, (companies.join(lists, "url").join(postings, "company_url")
                       .select("company_id", "company_name", "company_url", *PAGE_FIELDS))
