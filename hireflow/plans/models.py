"""Segmentation and popularity-model jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.operators import popularity, segments
from hireflow.plans.base import out_path, publish_report, run_time, table
from hireflow.sources.sinks import (commit_version, current_version, materialize, new_version_name, read_versioned,
                                    write_json_report, write_versioned)


def user_features(spark: SparkSession, root: str) -> DataFrame:
    return segments.user_features(table(spark, root, "behavior_events"))


def _segmentation(spark: SparkSession, root: str, k: int = 4) -> tuple[DataFrame, DataFrame]:
    feats = materialize(segments.user_features(table(spark, root, "behavior_events")))
    rows, profiles = segments.user_segments(feats, k=k, as_of=run_time())
    return materialize(rows), profiles


def user_segmentation_job(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Cluster users, name segments, replace the user_segments snapshot, write cluster profiles.

    Sink failures raise; a rerun writes a new snapshot version, never extra rows.
    """
    rows, profiles = _segmentation(spark, root, k)
    target = out_path(spark, "tables", "user_segments")
    write_versioned(rows, target)
    publish_report(spark, profiles, "cluster_profiles")
    return read_versioned(spark, target)


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = _segmentation(spark, root)
    return segments.cluster_profiles(rows)


def segment_dashboard(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = _segmentation(spark, root)
    return segments.segment_dashboard(rows)


def posting_features(spark: SparkSession, root: str) -> DataFrame:
    return popularity.posting_features(table(spark, root, "raw_postings"))


def posting_engagement(spark: SparkSession, root: str) -> DataFrame:
    return popularity.posting_engagement(table(spark, root, "behavior_events"))


def popularity_training_set(spark: SparkSession, root: str) -> DataFrame:
    return popularity.popularity_training_set(popularity.posting_features(table(spark, root, "raw_postings")),
                                              popularity.posting_engagement(table(spark, root, "behavior_events")))


def _model_root(spark: SparkSession) -> str:
    return out_path(spark, "models", "popularity")


def popularity_train_job(spark: SparkSession, root: str) -> DataFrame:
    """Train the GBT popularity model, report holdout error, save it, score all postings."""
    training = materialize(popularity_training_set(spark, root))
    train, test = popularity.holdout_split(training)
    model = popularity.popularity_pipeline().fit(train)
    metrics = popularity.regression_metrics(model.transform(test))
    mean_rmse = (test.crossJoin(train.agg(F.avg("apply_rate").alias("mu")))
                 .agg(F.sqrt(F.avg((F.col("apply_rate") - F.col("mu")) ** 2)).alias("baseline_rmse")))
    publish_report(spark, metrics.crossJoin(mean_rmse), "popularity_holdout_metrics")
    version = new_version_name()
    model.write().save(f"{_model_root(spark)}/{version}")
    commit_version(spark, _model_root(spark), version)
    scored = materialize(popularity.score_postings(model, training, as_of=run_time()))
    write_versioned(scored, out_path(spark, "tables", "job_popularity"))
    grades = popularity.grade_distribution(scored, "popularity_score", "popularity_grade")
    write_json_report(grades, out_path(spark, "reports", "grade_distribution"))
    return scored


def popularity_predict_job(spark: SparkSession, root: str) -> DataFrame:
    """Reload the last saved model and rescore every posting; no saved model is an error."""
    path = current_version(spark, _model_root(spark))
    if path is None:
        raise FileNotFoundError("no saved popularity model; run the training job first")
    model = PipelineModel.load(path)
    training = popularity_training_set(spark, root)
    scored = materialize(popularity.score_postings(model, training, as_of=run_time()))
    write_versioned(scored, out_path(spark, "tables", "job_popularity"))
    return scored


def _stand_in(spark: SparkSession, root: str) -> DataFrame:
    return popularity.stand_in_scores(popularity_training_set(spark, root))


def grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    return popularity.grade_distribution(_stand_in(spark, root))


def popularity_by_category(spark: SparkSession, root: str) -> DataFrame:
    return popularity.popularity_by_category(_stand_in(spark, root))


def top_popular_postings(spark: SparkSession, root: str) -> DataFrame:
    return popularity.top_popular_postings(_stand_in(spark, root), table(spark, root, "job_catalog"))
