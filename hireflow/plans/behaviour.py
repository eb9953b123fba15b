"""Nightly behaviour jobs: the input gate and the five funnel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.operators import clicks, funnel, quality, sessions, uplift
from hireflow.plans.base import publish_report, table
from hireflow.sources.sinks import materialize
from hireflow.sources.tables import require_rows


def load_events(spark: SparkSession, root: str) -> DataFrame:
    """All behaviour-event rows with the declared schema; no rows is an error."""
    return require_rows(table(spark, root, "behavior_events"), "behavior_events")


def input_gate_check(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows per nightly input; raises after computing when an input is empty."""
    result = materialize(quality.input_gate(table(spark, root, "behavior_events"),
                                            table(spark, root, "raw_postings")))
    quality.enforce_gate(result)
    return result


def funnel_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    events = load_events(spark, root)
    publish_report(spark, funnel.funnel_event_counts(events), "funnel_event_counts")
    return publish_report(spark, funnel.funnel_conversion(events), "funnel_conversion")


def funnel_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, funnel.funnel_event_counts(load_events(spark, root)),
                          "funnel_event_counts")


def region_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, funnel.region_conversion(load_events(spark, root)),
                          "region_conversion")


def dwell_time_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, funnel.dwell_time(load_events(spark, root)), "dwell_time")


def match_score_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, funnel.match_score_conversion(load_events(spark, root)),
                          "match_score_conversion")


def daily_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, funnel.daily_conversion(load_events(spark, root)),
                          "daily_conversion")


def recommendation_click_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, clicks.recommendation_clicks(table(spark, root, "session_logs")), "recommendation_clicks")


def search_demand_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, sessions.search_demand(table(spark, root, "session_logs")), "search_demand")


def co_viewed_postings(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, sessions.co_viewed(table(spark, root, "session_logs")), "co_viewed_postings")


def ai_uplift_report(spark: SparkSession, root: str) -> DataFrame:
    return publish_report(spark, uplift.ai_uplift(table(spark, root, "behavior_events")), "ai_uplift")


_FUNNEL_COLUMNS = ["event_type", "is_ai_recommended", "region", "session_duration", "view_id",
                   "match_score", "timestamp"]


def ai_vs_normal_full_run(spark: SparkSession, root: str) -> DataFrame:
    """Gate the inputs, then write all behaviour reports from one read of the events.

    The funnel rows are projected to the seven columns the reports use and
    checkpointed once; every report then reads that compact copy instead of
    the raw log.  Returns one row per written report with its row count.
    """
    input_gate_check(spark, root)
    events = load_events(spark, root)
    compact = materialize(events.filter(F.col("event_type").isin(funnel.FUNNEL_TYPES))
                          .select(*_FUNNEL_COLUMNS))
    reports = {
        "funnel_event_counts": funnel.funnel_event_counts(compact),
        "funnel_conversion": funnel.funnel_conversion(compact),
        "region_conversion": funnel.region_conversion(compact),
        "dwell_time": funnel.dwell_time(compact),
        "match_score_conversion": funnel.match_score_conversion(compact),
        "daily_conversion": funnel.daily_conversion(compact),
    }
    summary = None
    for name, df in reports.items():
        done = publish_report(spark, df, name)
        row = done.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary
