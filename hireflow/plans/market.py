"""Nightly market jobs over raw postings and catalog statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.operators import market
from hireflow.plans.base import out_path, publish_report, table
from hireflow.sources.sinks import append_partitioned_json, materialize
from hireflow.sources.tables import require_rows


def load_postings(spark: SparkSession, root: str) -> DataFrame:
    """Raw postings with the declared nested schema; no rows is an error."""
    return require_rows(table(spark, root, "raw_postings"), "raw_postings")


def postings_by_category_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, market.postings_by_category(load_postings(spark, root)),
                          "postings_by_category")


def top_skills_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, market.top_skills(load_postings(spark, root)), "top_skills")


def salary_by_category_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, market.salary_by_category(load_postings(spark, root)),
                          "salary_by_category")


def region_share_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, market.region_share(load_postings(spark, root)), "region_share")


def career_by_company_size_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, market.career_by_company_size(load_postings(spark, root)),
                          "career_by_company_size")


def daily_postings_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, market.daily_postings(load_postings(spark, root)), "daily_postings")


def postings_by_company(spark: SparkSession, root: str) -> DataFrame:
    return market.postings_by_company(table(spark, root, "job_catalog"))


def source_daily_counts(spark: SparkSession, root: str, day: str = "2026-08-15") -> DataFrame:
    return market.source_daily_counts(table(spark, root, "raw_postings"), day)


def posting_landing(spark: SparkSession, root: str) -> DataFrame:
    """Append raw postings under (file_category, day) folders and report rows per partition.

    The rows are computed once, appended (earlier files are never removed),
    and the per-partition counts come from the same computed rows.
    """
    rows = materialize(market.posting_partitions(table(spark, root, "raw_postings")))
    append_partitioned_json(rows, out_path(spark, "landing", "postings"), ["file_category", "day"])
    return market.landing_counts(rows.drop("day"))


_MARKET_COLUMNS = ["position", "skills", "work_condition", "company", "dates"]


def market_full_run(spark: SparkSession, root: str) -> DataFrame:
    """Read the posting files once and write all six market reports.

    The nested columns the reports need are checkpointed once; each report
    reads that copy.  Returns one row per report with its row count.
    """
    postings = materialize(load_postings(spark, root).select(*_MARKET_COLUMNS))
    reports = {
        "postings_by_category": market.postings_by_category(postings),
        "top_skills": market.top_skills(postings),
        "salary_by_category": market.salary_by_category(postings),
        "region_share": market.region_share(postings),
        "career_by_company_size": market.career_by_company_size(postings),
        "daily_postings": market.daily_postings(postings),
    }
    summary = None
    for name, df in reports.items():
        done = publish_report(spark, df, name)
        row = done.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary
