"""Behaviour-funnel reports: views, bookmarks and applications by AI flag.

Every report filters the event log to the funnel types and aggregates once;
the aggregates are partial (map-side) so a user or posting that holds a large
share of the rows never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.functions.numeric import mean_half_up, ratio_pct_half_up
from hireflow.operators.common import (APPLY, BOOKMARK, FUNNEL_TYPES, VIEW, ai_group,
                                        count_where, spread_null_key)
from hireflow.sources.tables import require_columns

__all__ = ["FUNNEL_TYPES", "funnel_event_counts", "funnel_conversion", "region_conversion",
           "dwell_time", "match_score_conversion", "daily_conversion"]

_AI_GROUP_SQL = ("CASE WHEN is_ai_recommended THEN 'ai' WHEN NOT is_ai_recommended THEN 'normal' "
                 "ELSE 'unclassified' END")


def _pct_sql(num: str, den: str) -> str:
    return (f"CASE WHEN {num} IS NOT NULL AND {den} > 0 THEN "
            f"CAST(({num} * 2000 + {den}) // (2 * {den}) AS DOUBLE) / 10 END")


def funnel_event_counts(events: DataFrame) -> DataFrame:
    """Number of funnel events per AI-flag group and event type."""
    return (events.filter(F.col("event_type").isin(FUNNEL_TYPES))
            .groupBy("is_ai_recommended", "event_type").agg(F.count(F.lit(1)).alias("events"))
            .select(ai_group(F.col("is_ai_recommended")).alias("ai_group"), "event_type", "events")
            .orderBy("ai_group", "event_type"))


FUNNEL_EVENT_COUNTS_SQL = f"""
SELECT {_AI_GROUP_SQL} AS ai_group, event_type, COUNT(*) AS events
FROM behavior_events
WHERE event_type IN ('job_detail_view', 'bookmark', 'apply_click')
GROUP BY 1, 2 ORDER BY 1, 2
"""


def funnel_conversion(events: DataFrame) -> DataFrame:
    """Views, bookmarks, applications and their rates per AI-flag group.

    One conditional aggregate replaces a pivot: counts stay NULL for a group
    without that event type, and the rates follow.
    """
    et = F.col("event_type")
    agg = (events.filter(et.isin(FUNNEL_TYPES))
           .groupBy("is_ai_recommended")
           .agg(count_where(et == VIEW).alias("views"),
                count_where(et == BOOKMARK).alias("bookmarks"),
                count_where(et == APPLY).alias("applies")))
    return (agg.select(
        ai_group(F.col("is_ai_recommended")).alias("ai_group"), "views", "bookmarks", "applies",
        ratio_pct_half_up(F.col("bookmarks"), F.col("views")).alias("bookmark_rate"),
        ratio_pct_half_up(F.col("applies"), F.col("views")).alias("apply_rate"))
        .orderBy("ai_group"))


FUNNEL_CONVERSION_SQL = f"""
WITH g AS (
  SELECT is_ai_recommended,
         CAST(SUM(CASE WHEN event_type = 'job_detail_view' THEN 1 END) AS BIGINT) AS views,
         CAST(SUM(CASE WHEN event_type = 'bookmark' THEN 1 END) AS BIGINT) AS bookmarks,
         CAST(SUM(CASE WHEN event_type = 'apply_click' THEN 1 END) AS BIGINT) AS applies
  FROM behavior_events
  WHERE event_type IN ('job_detail_view', 'bookmark', 'apply_click')
  GROUP BY 1)
SELECT {_AI_GROUP_SQL} AS ai_group, views, bookmarks, applies,
       {_pct_sql('bookmarks', 'views')} AS bookmark_rate,
       {_pct_sql('applies', 'views')} AS apply_rate
FROM g ORDER BY 1
"""


def region_conversion(events: DataFrame) -> DataFrame:
    """AI-recommended rows only: views, applications and rate per raw region text."""
    et = F.col("event_type")
    agg = (events.filter((F.col("is_ai_recommended") == F.lit(True)) & et.isin(VIEW, APPLY))
           .groupBy("region")
           .agg(count_where(et == VIEW).alias("views"), count_where(et == APPLY).alias("applies")))
    return (agg.withColumn("apply_rate", ratio_pct_half_up(F.col("applies"), F.col("views")))
            .orderBy(F.col("apply_rate").desc_nulls_last(), F.col("region").asc_nulls_last()))


REGION_CONVERSION_SQL = f"""
WITH g AS (
  SELECT region,
         CAST(SUM(CASE WHEN event_type = 'job_detail_view' THEN 1 END) AS BIGINT) AS views,
         CAST(SUM(CASE WHEN event_type = 'apply_click' THEN 1 END) AS BIGINT) AS applies
  FROM behavior_events
  WHERE is_ai_recommended AND event_type IN ('job_detail_view', 'apply_click')
  GROUP BY 1)
SELECT region, views, applies, {_pct_sql('applies', 'views')} AS apply_rate
FROM g ORDER BY apply_rate DESC NULLS LAST, region NULLS LAST
"""


def dwell_time(events: DataFrame) -> DataFrame:
    """Views with a duration: count, mean (half-up, one decimal), min and max seconds."""
    d = F.col("session_duration")
    return (events.filter((F.col("event_type") == VIEW) & d.isNotNull())
            .groupBy("is_ai_recommended")
            .agg(F.count(F.lit(1)).alias("views"), mean_half_up(d, 1).alias("avg_seconds"),
                 F.min(d).alias("min_seconds"), F.max(d).alias("max_seconds"))
            .select(ai_group(F.col("is_ai_recommended")).alias("ai_group"), "views",
                    "avg_seconds", "min_seconds", "max_seconds")
            .orderBy("ai_group"))


DWELL_TIME_SQL = f"""
SELECT {_AI_GROUP_SQL} AS ai_group, COUNT(*) AS views,
       CAST(SIGN(SUM(session_duration)) * ((ABS(SUM(session_duration)) * 20 + COUNT(*)) // (2 * COUNT(*))) AS DOUBLE) / 10
         AS avg_seconds,
       MIN(session_duration) AS min_seconds, MAX(session_duration) AS max_seconds
FROM behavior_events
WHERE event_type = 'job_detail_view' AND session_duration IS NOT NULL
GROUP BY is_ai_recommended ORDER BY 1
"""


def match_score_conversion(events: DataFrame) -> DataFrame:
    """AI views by match-score band of width 0.1, and how many led to an application.

    Views are linked to applications by ``view_id`` only; several
    applications of one view count once.  A NULL ``view_id`` never links, and
    such rows are spread over distinct join keys instead of one hot partition.
    """
    require_columns(events, ["view_id"], "match_score_conversion")
    ai = F.col("is_ai_recommended") == F.lit(True)
    views = (events.filter((F.col("event_type") == VIEW) & ai)
             .select(spread_null_key(F.col("view_id"), F.monotonically_increasing_id()).alias("link"),
                     F.floor(F.col("match_score") * 10).alias("bucket")))
    applied = (events.filter((F.col("event_type") == APPLY) & ai & F.col("view_id").isNotNull())
               .select(F.col("view_id").alias("link")).distinct()
               .withColumn("applied", F.lit(1)))
    joined = views.join(applied, "link", "left")
    agg = (joined.groupBy("bucket")
           .agg(F.count(F.lit(1)).alias("views"),
                F.count("applied").alias("applied_views")))
    label = F.format_string("%.1f~%.1f", F.col("bucket") / 10, (F.col("bucket") + 1) / 10)
    return (agg.select(F.when(F.col("bucket").isNotNull(), label).alias("score_bucket"),
                       "views", "applied_views",
                       ratio_pct_half_up(F.col("applied_views"), F.col("views")).alias("apply_rate"),
                       "bucket")
            .orderBy(F.col("bucket").asc_nulls_last()).drop("bucket"))


MATCH_SCORE_CONVERSION_SQL = f"""
WITH v AS (
  SELECT view_id, CAST(FLOOR(match_score * 10) AS BIGINT) AS bucket
  FROM behavior_events WHERE event_type = 'job_detail_view' AND is_ai_recommended),
a AS (
  SELECT DISTINCT view_id FROM behavior_events
  WHERE event_type = 'apply_click' AND is_ai_recommended AND view_id IS NOT NULL),
g AS (
  SELECT bucket, COUNT(*) AS views, COUNT(a.view_id) AS applied_views
  FROM v LEFT JOIN a ON v.view_id = a.view_id GROUP BY bucket)
SELECT CASE WHEN bucket IS NOT NULL THEN printf('%.1f~%.1f', bucket / 10.0, (bucket + 1) / 10.0) END
         AS score_bucket,
       views, applied_views, {_pct_sql('applied_views', 'views')} AS apply_rate
FROM g ORDER BY bucket NULLS LAST
"""


def daily_conversion(events: DataFrame) -> DataFrame:
    """Views, applications and rate per day (first 10 characters of the text) and AI flag."""
    et = F.col("event_type")
    agg = (events.filter(et.isin(VIEW, APPLY))
           .groupBy(F.substring("timestamp", 1, 10).alias("day"), "is_ai_recommended")
           .agg(count_where(et == VIEW).alias("views"), count_where(et == APPLY).alias("applies")))
    return (agg.select("day", ai_group(F.col("is_ai_recommended")).alias("ai_group"), "views", "applies",
                       ratio_pct_half_up(F.col("applies"), F.col("views")).alias("apply_rate"))
            .orderBy(F.col("day").asc_nulls_last(), "ai_group"))


DAILY_CONVERSION_SQL = f"""
WITH g AS (
  SELECT substr("timestamp", 1, 10) AS day, is_ai_recommended,
         CAST(SUM(CASE WHEN event_type = 'job_detail_view' THEN 1 END) AS BIGINT) AS views,
         CAST(SUM(CASE WHEN event_type = 'apply_click' THEN 1 END) AS BIGINT) AS applies
  FROM behavior_events WHERE event_type IN ('job_detail_view', 'apply_click')
  GROUP BY 1, 2)
SELECT day, {_AI_GROUP_SQL} AS ai_group, views, applies, {_pct_sql('applies', 'views')} AS apply_rate
FROM g ORDER BY day NULLS LAST, ai_group
"""
