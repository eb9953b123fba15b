"""What users do with the recommendations that a session shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.functions.numeric import ratio_pct_half_up
from hireflow.operators.common import APPLY, BOOKMARK, VIEW

_ACTIONS = {"viewed": VIEW, "bookmarked": BOOKMARK, "applied": APPLY}


def recommendation_clicks(sessions: DataFrame) -> DataFrame:
    """Shown, opened, bookmarked and applied-to recommendations per model version and list position.

    A posting shown twice at one position of a session counts once, as do
    repeated actions.  An action belongs to every position at which its
    session showed the posting.  Both sides are reduced to distinct rows
    before they meet, so busy sessions don't multiply.
    """
    known = sessions.where("session_id IS NOT NULL")
    shown = (known.where("event_type = 'recommendation_shown'")
             .select("session_id", "model_version", F.explode("recommended_jobs").alias("e"))
             .select("session_id", "model_version", F.col("e.rank").alias("rank"), F.col("e.job_id").alias("job_id"))
             .where("job_id IS NOT NULL").distinct())
    done = (known.where(F.col("event_type").isin(*_ACTIONS.values()) & F.col("job_id").isNotNull())
            .groupBy("session_id", "job_id")
            .agg(*[F.max((F.col("event_type") == event).cast("int")).alias(name) for name, event in _ACTIONS.items()]))
    counts = (shown.join(done, ["session_id", "job_id"], "left").groupBy("model_version", "rank")
              .agg(F.count(F.lit(1)).alias("shown"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _ACTIONS]))
    return counts.select("*", ratio_pct_half_up(F.col("viewed"), F.col("shown")).alias("click_rate"),
                         ratio_pct_half_up(F.col("applied"), F.col("shown")).alias("apply_rate"))


RECOMMENDATION_CLICKS_SQL = """
WITH e AS (
  SELECT session_id, model_version, UNNEST(recommended_jobs) AS e FROM session_logs
  WHERE event_type = 'recommendation_shown' AND session_id IS NOT NULL),
x AS (SELECT DISTINCT session_id, model_version, e.rank AS rank, e.job_id AS job_id FROM e WHERE e.job_id IS NOT NULL),
f AS (
  SELECT model_version, rank,
    EXISTS (SELECT 1 FROM session_logs s WHERE s.session_id = x.session_id AND s.job_id = x.job_id
            AND s.event_type = 'job_detail_view') AS v,
    EXISTS (SELECT 1 FROM session_logs s WHERE s.session_id = x.session_id AND s.job_id = x.job_id
            AND s.event_type = 'bookmark') AS b,
    EXISTS (SELECT 1 FROM session_logs s WHERE s.session_id = x.session_id AND s.job_id = x.job_id
            AND s.event_type = 'apply_click') AS a
  FROM x),
c AS (SELECT model_version, rank, COUNT(*) AS shown, COUNT(*) FILTER (WHERE v) AS viewed,
             COUNT(*) FILTER (WHERE b) AS bookmarked, COUNT(*) FILTER (WHERE a) AS applied
      FROM f GROUP BY model_version, rank)
SELECT *, CAST((viewed * 2000 + shown) // (shown * 2) AS DOUBLE) / 10 AS click_rate,
       CAST((applied * 2000 + shown) // (shown * 2) AS DOUBLE) / 10 AS apply_rate
FROM c
"""
