"""Whether AI-recommended postings convert better, with an interval that respects users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.operators.common import APPLY, VIEW, spread_null_key

#: Standard errors on each side of a 95 % interval.
_WIDTH = 1.96


def ai_uplift(events: DataFrame) -> DataFrame:
    """Application rates of AI-recommended and other views, and their difference, over all views and per category.

    Views of one user depend on each other, so the standard error is taken
    over the users' shares in the difference instead of over single views.
    Whatever would divide by zero is NULL and leaves the verdict open.
    """
    views = (events.where((F.col("event_type") == VIEW) & F.col("is_ai_recommended").isNotNull())
             .select(spread_null_key(F.col("view_id"), F.monotonically_increasing_id()).alias("link"), "user_id", "category",
                     F.col("is_ai_recommended").cast("long").alias("ai")))
    applied = (events.where((F.col("event_type") == APPLY) & F.col("view_id").isNotNull())
               .select(F.col("view_id").alias("link"), F.lit(1).alias("hit")).distinct())
    hit, ai = F.coalesce("hit", F.lit(0)), F.col("ai")
    users = (views.join(applied, "link", "left").groupBy("category", "user_id")
             .agg(F.sum(ai).alias("v"), F.sum(ai * hit).alias("a"), F.sum(1 - ai).alias("w"), F.sum((1 - ai) * hit).alias("b")))
    overall = (users.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in "vawb"])
               .select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("category"), *"vawb"))
    users = overall.unionByName(users.select(F.lit("category").alias("scope"), "category", *"vawb")).checkpoint()

    totals = users.groupBy("scope", "category").agg(F.sum("v").alias("ai_views"), F.sum("w").alias("normal_views"),
                                                    F.try_divide(F.sum("a"), F.sum("v")).alias("ai_rate"),
                                                    F.try_divide(F.sum("b"), F.sum("w")).alias("normal_rate"), F.count(F.lit(1)).alias("n"))
    same = (F.col("u.scope") == F.col("t.scope")) & F.col("u.category").eqNullSafe(F.col("t.category"))
    z = (F.try_divide(F.col("a") - F.col("ai_rate") * F.col("v"), F.col("ai_views"))
         - F.try_divide(F.col("b") - F.col("normal_rate") * F.col("w"), F.col("normal_views")))
    kept = ["scope", "category", "ai_views", "normal_views", "ai_rate", "normal_rate", "n"]
    spread = (users.alias("u").join(totals.alias("t"), same).select(*[f"t.{c}" for c in kept], z.alias("z"))
              .groupBy(*kept).agg(F.sum(F.col("z") * F.col("z")).alias("squares")))
    error = F.sqrt(F.try_divide(F.col("n"), F.col("n") - 1) * F.col("squares"))
    return (spread.select(*kept[:-1], (F.col("ai_rate") - F.col("normal_rate")).alias("uplift"), error.alias("std_error"))
            .withColumn("lo", F.col("uplift") - _WIDTH * F.col("std_error")).withColumn("hi", F.col("uplift") + _WIDTH * F.col("std_error"))
            .withColumn("verdict", F.when(F.col("lo") > 0, "better").when(F.col("hi") < 0, "worse").otherwise("indistinguishable")))


AI_UPLIFT_SQL = """
WITH x AS (
  SELECT user_id, category, is_ai_recommended AS ai,
         CASE WHEN view_id IN (SELECT view_id FROM behavior_events WHERE event_type = 'apply_click' AND view_id IS NOT NULL)
              THEN 1 ELSE 0 END AS hit
  FROM behavior_events WHERE event_type = 'job_detail_view' AND is_ai_recommended IS NOT NULL),
s AS (SELECT 'all' AS scope, NULL AS category, user_id, ai, hit FROM x
      UNION ALL SELECT 'category', category, user_id, ai, hit FROM x),
u AS (SELECT scope, category, user_id, COUNT(*) FILTER (ai) AS v, COALESCE(SUM(hit) FILTER (ai), 0) AS a,
             COUNT(*) FILTER (NOT ai) AS w, COALESCE(SUM(hit) FILTER (NOT ai), 0) AS b
      FROM s GROUP BY scope, category, user_id),
t AS (SELECT *, SUM(v) OVER g AS vs, SUM(w) OVER g AS ws, SUM(a) OVER g / NULLIF(SUM(v) OVER g, 0) AS ra,
             SUM(b) OVER g / NULLIF(SUM(w) OVER g, 0) AS rb
      FROM u WINDOW g AS (PARTITION BY scope, category)),
e AS (SELECT scope, category, CAST(ANY_VALUE(vs) AS BIGINT) AS ai_views, CAST(ANY_VALUE(ws) AS BIGINT) AS normal_views,
             ANY_VALUE(ra) AS ai_rate, ANY_VALUE(rb) AS normal_rate, ANY_VALUE(ra) - ANY_VALUE(rb) AS uplift,
             SQRT(COUNT(*) / NULLIF(COUNT(*) - 1, 0)
                  * SUM(POWER((a - ra * v) / NULLIF(vs, 0) - (b - rb * w) / NULLIF(ws, 0), 2))) AS std_error
      FROM t GROUP BY scope, category)
SELECT *, uplift - 1.96 * std_error AS lo, uplift + 1.96 * std_error AS hi,
       CASE WHEN uplift - 1.96 * std_error > 0 THEN 'better' WHEN uplift + 1.96 * std_error < 0 THEN 'worse'
            ELSE 'indistinguishable' END AS verdict
FROM e
"""
