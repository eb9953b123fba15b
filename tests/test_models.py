"""User segmentation and the popularity model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireflow.operators import popularity, segments
from hireflow.plans import models
from tests.conftest import assert_same_rows

SQL_CASES = [
    (models.user_features, segments.USER_FEATURES_SQL),
    (models.posting_features, popularity.POSTING_FEATURES_SQL),
    (models.posting_engagement, popularity.POSTING_ENGAGEMENT_SQL),
    (models.popularity_training_set, popularity.POPULARITY_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), folder, sql)


def test_planted_clusters_recovered(spark):
    rng = np.random.default_rng(7)
    rows = []
    centers = [(5, 0, 0), (50, 5, 1), (200, 2, 20), (10, 8, 8)]
    for c, (views, bms, aps) in enumerate(centers):
        for i in range(40):
            v = int(views + rng.integers(0, 3))
            rows.append((f"u{c}-{i}", v, bms, aps, aps / v, bms / v, float(c % 2), float(30 * c + rng.random())))
    df = spark.createDataFrame(rows, "user_id STRING, view_count BIGINT, bookmark_count BIGINT, apply_count BIGINT, "
                                     "apply_rate DOUBLE, bookmark_rate DOUBLE, ai_view_ratio DOUBLE, "
                                     "avg_session_duration DOUBLE")
    out = segments.assign_clusters(df).toPandas()
    out["planted"] = out["user_id"].str.split("-").str[0]
    purity = out.groupby("planted")["cluster_id"].nunique()
    assert (purity == 1).all() and out["cluster_id"].nunique() == 4


def test_segment_names_priority(spark):
    # one cluster has both the top apply rate and the top AI share: it is named once,
    # the AI label is lost (not passed on), and the explorer rule checks the mean apply rate
    prof = spark.createDataFrame([(0, 0.9, 0.9, 5.0), (1, 0.1, 0.5, 50.0), (2, 0.2, 0.1, 10.0), (3, 0.0, 0.0, 1.0)],
                                 "cluster_id INT, avg_apply_rate DOUBLE, avg_ai_view_ratio DOUBLE, avg_view_count DOUBLE")
    names = {r["cluster_id"]: r["segment_name"] for r in segments.segment_names(prof).collect()}
    assert names == {0: segments.ACTIVE, 1: segments.EXPLORER, 2: segments.PASSIVE, 3: segments.PASSIVE}
    prof2 = spark.createDataFrame([(0, 0.1, 0.9, 50.0), (1, 0.9, 0.1, 5.0)],
                                  "cluster_id INT, avg_apply_rate DOUBLE, avg_ai_view_ratio DOUBLE, avg_view_count DOUBLE")
    names2 = {r["cluster_id"]: r["segment_name"] for r in segments.segment_names(prof2).collect()}
    assert names2 == {1: segments.ACTIVE, 0: segments.AI_LEANING}


def test_segmentation_job_law(spark, sf001):
    seg = models.user_segmentation_job(spark, sf001).toPandas()
    feats = models.user_features(spark, sf001).count()
    assert len(seg) == feats and seg["user_id"].is_unique
    x = seg[segments.FEATURES].to_numpy(dtype=float)
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1)
    means = {c: z[seg["cluster_id"] == c].mean(axis=0) for c in seg["cluster_id"].unique()}
    ids = sorted(means)
    d = np.stack([np.linalg.norm(z - means[c], axis=1) for c in ids], axis=1)
    nearest = np.array(ids)[d.argmin(axis=1)]
    assert (nearest == seg["cluster_id"].to_numpy()).mean() >= 0.99
    again = models.user_segmentation_job(spark, sf001)
    assert again.count() == len(seg)


@pytest.mark.parametrize("score,grade", [(15.0, "A"), (14.99, "B"), (8.0, "B"), (3.0, "C"), (2.99, "D")])
def test_grades(spark, score, grade):
    assert spark.range(1).select(popularity.grade(F.lit(score))).collect()[0][0] == grade


def test_gbt_beats_mean_on_planted_signal(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(600):
        views = int(rng.integers(0, 40))
        bms = int(rng.integers(0, views + 1))
        rate = 0.0 if views == 0 else 30.0 * bms / views + float(rng.normal(0, 1))
        rows.append((f"j{i}", ["IT", "디자인"][i % 2], "경력", "중소기업", "서울", 4000.0, 3, views, bms, 0, rate))
    df = spark.createDataFrame(rows, "job_id STRING, job_category STRING, career_type STRING, company_size STRING, "
                                     "region STRING, salary_mid DOUBLE, skill_count INT, view_count BIGINT, "
                                     "bookmark_count BIGINT, apply_count BIGINT, apply_rate DOUBLE")
    train, test = popularity.holdout_split(df)
    model = popularity.popularity_pipeline().fit(train)
    m = popularity.regression_metrics(model.transform(test)).collect()[0]
    mu = train.agg(F.avg("apply_rate")).collect()[0][0]
    base = test.agg(F.sqrt(F.avg((F.col("apply_rate") - mu) ** 2))).collect()[0][0]
    assert m["rmse"] < base and m["r2"] > 0.5


def test_train_then_predict(spark, sf001):
    trained = models.popularity_train_job(spark, sf001).toPandas()
    from hireflow.plans.base import out_path
    metrics = spark.read.json(out_path(spark, "reports", "popularity_holdout_metrics")).collect()[0]
    assert metrics["n"] > 0 and metrics["rmse"] >= 0
    predicted = models.popularity_predict_job(spark, sf001).toPandas()
    merged = trained.merge(predicted, on="job_id", suffixes=("_t", "_p"))
    assert len(merged) == len(trained)
    assert (merged["popularity_score_t"] == merged["popularity_score_p"]).all()
    for s, g in zip(predicted["popularity_score"], predicted["popularity_grade"]):
        assert g == ("A" if s >= 15 else "B" if s >= 8 else "C" if s >= 3 else "D")


def test_dashboards(spark, sf001):
    ts = models.popularity_training_set(spark, sf001).count()
    grades = models.grade_distribution(spark, sf001).toPandas()
    assert grades["postings"].sum() == ts
    top = models.top_popular_postings(spark, sf001).toPandas()
    assert list(top["rank"]) == list(range(1, min(10, ts) + 1))
    assert top["score"].is_monotonic_decreasing
