"""User behaviour features, k-means segmentation and segment naming."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hireflow.functions.numeric import ratio_pct_half_up
from hireflow.operators.common import APPLY, BOOKMARK, VIEW

FEATURES = ["view_count", "bookmark_count", "apply_count", "apply_rate", "bookmark_rate", "ai_view_ratio",
            "avg_session_duration"]

# Segment names, in the priority order they are handed out.
ACTIVE = "적극_지원형"
AI_LEANING = "AI_선호형"
EXPLORER = "탐색형"
PASSIVE = "소극형"


def user_features(events: DataFrame) -> DataFrame:
    """Per user with at least one view: counts, rates (fractions), AI share of views, mean view duration.

    One grouped pass with conditional aggregates; partial aggregation keeps a
    user who holds a large share of all rows from overloading one task.
    """
    et = F.col("event_type")
    is_view = et == VIEW
    agg = (events.filter(et.isin(VIEW, BOOKMARK, APPLY)).groupBy("user_id")
           .agg(F.count_if(is_view).alias("view_count"), F.count_if(et == BOOKMARK).alias("bookmark_count"),
                F.count_if(et == APPLY).alias("apply_count"),
                F.count_if(is_view & (F.col("is_ai_recommended") == F.lit(True))).alias("ai_views"),
                F.avg(F.when(is_view, F.col("session_duration"))).alias("avg_dur")))
    v = F.col("view_count")
    return (agg.filter(v > 0)
            .select("user_id", "view_count", "bookmark_count", "apply_count",
                    (F.col("apply_count") / v).alias("apply_rate"),
                    (F.col("bookmark_count") / v).alias("bookmark_rate"),
                    (F.col("ai_views") / v).alias("ai_view_ratio"),
                    F.coalesce(F.col("avg_dur"), F.lit(0.0)).alias("avg_session_duration")))


USER_FEATURES_SQL = """
WITH g AS (
  SELECT user_id,
         COUNT(*) FILTER (WHERE event_type = 'job_detail_view') AS view_count,
         COUNT(*) FILTER (WHERE event_type = 'bookmark') AS bookmark_count,
         COUNT(*) FILTER (WHERE event_type = 'apply_click') AS apply_count,
         COUNT(*) FILTER (WHERE event_type = 'job_detail_view' AND is_ai_recommended) AS ai_views,
         AVG(CASE WHEN event_type = 'job_detail_view' THEN session_duration END) AS avg_dur
  FROM behavior_events GROUP BY user_id)
SELECT user_id, view_count, bookmark_count, apply_count,
       apply_count::DOUBLE / view_count AS apply_rate, bookmark_count::DOUBLE / view_count AS bookmark_rate,
       ai_views::DOUBLE / view_count AS ai_view_ratio, COALESCE(avg_dur, 0.0) AS avg_session_duration
FROM g WHERE view_count > 0
"""


def kmeans_pipeline(k: int = 4, max_iter: int = 20, seed: int = 42) -> Pipeline:
    """Standardise the seven features (mean and sample deviation), then k-means."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster_id"),
    ])


def assign_clusters(features: DataFrame, k: int = 4, max_iter: int = 20, seed: int = 42) -> DataFrame:
    """Fit k-means on the user features and return them with ``cluster_id``."""
    model = kmeans_pipeline(k, max_iter, seed).fit(features)
    return (model.transform(features).withColumn("cluster_id", F.col("cluster_id").cast("int"))
            .drop("raw_features", "features"))


def cluster_profiles(assigned: DataFrame) -> DataFrame:
    """Users and mean apply rate, AI share of views and views per cluster."""
    return (assigned.groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("users"), F.avg("apply_rate").alias("avg_apply_rate"),
                 F.avg("ai_view_ratio").alias("avg_ai_view_ratio"), F.avg("view_count").alias("avg_view_count"))
            .orderBy("cluster_id"))


def segment_names(profiles: DataFrame) -> DataFrame:
    """(cluster_id, segment_name) from the per-cluster means, one row per cluster.

    The top apply rate is active; the top AI share is AI-leaning unless that
    cluster is already named; the top view count is an explorer only if its
    apply rate is below the unweighted mean of the cluster means and it is
    still unnamed.  A label lost to a higher one goes to nobody.  The table
    has k rows, so its windows are tiny.
    """
    def top(col: str):
        return F.row_number().over(Window.orderBy(F.col(col).desc(), F.col("cluster_id").asc())) == 1

    p = (profiles.select("cluster_id", "avg_apply_rate", "avg_ai_view_ratio", "avg_view_count")
         .withColumn("top_apply", top("avg_apply_rate"))
         .withColumn("top_ai", top("avg_ai_view_ratio"))
         .withColumn("top_views", top("avg_view_count"))
         .withColumn("mean_apply", F.avg("avg_apply_rate").over(Window.partitionBy())))
    name = (F.when(F.col("top_apply"), F.lit(ACTIVE))
             .when(F.col("top_ai"), F.lit(AI_LEANING))
             .when(F.col("top_views") & (F.col("avg_apply_rate") < F.col("mean_apply")), F.lit(EXPLORER))
             .otherwise(F.lit(PASSIVE)))
    return p.select("cluster_id", name.alias("segment_name"))


def user_segments(features: DataFrame, k: int = 4, max_iter: int = 20, seed: int = 42,
                  as_of=None) -> tuple[DataFrame, DataFrame]:
    """(user segment rows, cluster profiles) of one segmentation run."""
    assigned = assign_clusters(features, k, max_iter, seed)
    assigned = assigned.checkpoint(eager=True)
    profiles = cluster_profiles(assigned)
    names = segment_names(profiles)
    ts = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    rows = (assigned.join(F.broadcast(names), "cluster_id")
            .select("user_id", "cluster_id", "segment_name", *FEATURES, ts.alias("analyzed_at")))
    return rows, profiles


def segment_dashboard(segments: DataFrame) -> DataFrame:
    """Users, share of users, mean apply rate and mean bookmark rate per segment name."""
    agg = segments.groupBy("segment_name").agg(F.count(F.lit(1)).alias("users"),
                                                F.avg("apply_rate").alias("avg_apply_rate"),
                                                F.avg("bookmark_rate").alias("avg_bookmark_rate"))
    total = F.sum("users").over(Window.partitionBy())
    return (agg.withColumn("total", total)
            .select("segment_name", "users", ratio_pct_half_up(F.col("users"), F.col("total")).alias("share"),
                    "avg_apply_rate", "avg_bookmark_rate")
            .orderBy("segment_name"))
