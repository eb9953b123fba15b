"""Posting popularity: content features, engagement, a GBT model, grades and dashboards."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hireflow.functions.numeric import ratio_pct_half_up, round_half_up
from hireflow.operators.common import APPLY, BOOKMARK, VIEW

CATEGORICAL = ["job_category", "career_type", "company_size", "region"]
NUMERIC = ["salary_mid", "skill_count", "view_count", "bookmark_count"]

# Values that fill gaps in the training table: category, career type, company size, province.
DEFAULTS = {"job_category": "기타", "career_type": "무관", "company_size": "중소기업", "region": "서울"}


def posting_features(postings: DataFrame) -> DataFrame:
    """Content features per distinct job id; the smallest (source_file, line_no) supplies the values."""
    lo = F.col("work_condition.salary.min")
    hi = F.col("work_condition.salary.max")
    rows = postings.filter(F.col("job_id").isNotNull()).select(
        "job_id", "source_file", "line_no",
        F.coalesce(F.col("position.job_category.mid"), F.col("position.job_category.large")).alias("job_category"),
        F.col("position.career.type").alias("career_type"), F.col("company.size").alias("company_size"),
        F.col("work_condition.location.sido").alias("region"),
        ((lo + hi) / 2 / 10000).cast("double").alias("salary_mid"),
        F.coalesce(F.size("skills"), F.lit(0)).cast("int").alias("skill_count"))
    payload = ["job_category", "career_type", "company_size", "region", "salary_mid", "skill_count"]
    first = (rows.groupBy("job_id")
             .agg(F.min(F.struct("source_file", "line_no", *payload)).alias("r")))
    return first.select("job_id", *[F.col(f"r.{c}").alias(c) for c in payload])


POSTING_FEATURES_SQL = """
WITH r AS (
  SELECT job_id, source_file, line_no,
         COALESCE(position.job_category.mid, position.job_category.large) AS job_category,
         position.career.type AS career_type, company.size AS company_size,
         work_condition.location.sido AS region,
         (work_condition.salary.min + work_condition.salary.max) / 2 / 10000 AS salary_mid,
         CAST(COALESCE(len(skills), 0) AS INTEGER) AS skill_count,
         row_number() OVER (PARTITION BY job_id ORDER BY source_file, line_no) AS rn
  FROM raw_postings WHERE job_id IS NOT NULL)
SELECT job_id, job_category, career_type, company_size, region, salary_mid, skill_count FROM r WHERE rn = 1
"""


def posting_engagement(events: DataFrame) -> DataFrame:
    """Distinct views, bookmarks and applications per posting and the apply rate in percent.

    (posting, type, event id) triples are deduplicated by one grouped pass,
    then counted per posting; both steps aggregate map-side first.
    """
    et = F.col("event_type")
    # every (posting, type, event id) once; postings whose events are all of other types keep zero counts
    triples = events.select("job_id", "event_type", "event_id").distinct()
    out = triples.groupBy("job_id").agg(F.count_if(et == VIEW).alias("view_count"),
                                        F.count_if(et == BOOKMARK).alias("bookmark_count"),
                                        F.count_if(et == APPLY).alias("apply_count"))
    rate = F.when(F.col("view_count") > 0, F.col("apply_count") / F.col("view_count") * 100).otherwise(F.lit(0.0))
    return out.withColumn("apply_rate", rate.cast("double"))


POSTING_ENGAGEMENT_SQL = """
WITH t AS (SELECT DISTINCT job_id, event_type, event_id FROM behavior_events
           WHERE event_type IN ('job_detail_view', 'bookmark', 'apply_click')),
g AS (SELECT job_id, COUNT(*) FILTER (WHERE event_type = 'job_detail_view') AS view_count,
             COUNT(*) FILTER (WHERE event_type = 'bookmark') AS bookmark_count,
             COUNT(*) FILTER (WHERE event_type = 'apply_click') AS apply_count FROM t GROUP BY job_id),
s AS (SELECT DISTINCT job_id FROM behavior_events)
SELECT s.job_id, COALESCE(view_count, 0) AS view_count, COALESCE(bookmark_count, 0) AS bookmark_count,
       COALESCE(apply_count, 0) AS apply_count,
       CASE WHEN COALESCE(view_count, 0) > 0 THEN apply_count::DOUBLE / view_count * 100 ELSE 0.0 END AS apply_rate
FROM s LEFT JOIN g USING (job_id)
"""


def popularity_training_set(features: DataFrame, engagement: DataFrame) -> DataFrame:
    """Posting features left-joined to engagement with the defaults for gaps."""
    j = features.join(engagement, "job_id", "left")
    return j.select(
        "job_id",
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in DEFAULTS.items()],
        F.coalesce("salary_mid", F.lit(0.0)).alias("salary_mid"),
        F.coalesce("skill_count", F.lit(0)).cast("int").alias("skill_count"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["view_count", "bookmark_count", "apply_count"]],
        F.coalesce("apply_rate", F.lit(0.0)).alias("apply_rate"),
    ).select("job_id", "job_category", "career_type", "company_size", "region", "salary_mid", "skill_count",
             "view_count", "bookmark_count", "apply_count", "apply_rate")


POPULARITY_TRAINING_SET_SQL = f"""
WITH f AS ({POSTING_FEATURES_SQL}), e AS ({POSTING_ENGAGEMENT_SQL})
SELECT f.job_id, COALESCE(job_category, '기타') AS job_category, COALESCE(career_type, '무관') AS career_type,
       COALESCE(company_size, '중소기업') AS company_size, COALESCE(region, '서울') AS region,
       COALESCE(salary_mid, 0.0) AS salary_mid, COALESCE(skill_count, 0) AS skill_count,
       COALESCE(view_count, 0) AS view_count, COALESCE(bookmark_count, 0) AS bookmark_count,
       COALESCE(apply_count, 0) AS apply_count, COALESCE(apply_rate, 0.0) AS apply_rate
FROM f LEFT JOIN e ON f.job_id = e.job_id
"""


def grade(score: Column) -> Column:
    """Popularity grade of a rounded score: A >= 15, B >= 8, C >= 3, else D."""
    return (F.when(score >= 15, "A").when(score >= 8, "B").when(score >= 3, "C").otherwise("D"))


#: Postings in a leaf at least; one posting with a single view and an application must not stand for others.
MIN_LEAF_POSTINGS = 40


def popularity_pipeline(trees: int = 30, depth: int = 4, step: float = 0.1, seed: int = 42,
                        features: list[str] | None = None) -> Pipeline:
    """Index the categoricals (unseen kept), assemble with the numbers, scale, fit GBT on apply rate."""
    numeric = features or NUMERIC
    # one indexer for all four columns: their value counts are gathered in a single pass
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    return Pipeline(stages=[
        idx,
        VectorAssembler(inputCols=[f"{c}_idx" for c in CATEGORICAL] + numeric, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        GBTRegressor(featuresCol="features", labelCol="apply_rate", maxIter=trees, maxDepth=depth,
                     stepSize=step, seed=seed, minInstancesPerNode=MIN_LEAF_POSTINGS),
    ])


def holdout_split(training: DataFrame, train_pct: int = 80) -> tuple[DataFrame, DataFrame]:
    """80/20 split by a hash of job_id, stable under any partitioning or rerun."""
    bucket = F.pmod(F.xxhash64("job_id"), F.lit(100))
    return training.filter(bucket < train_pct), training.filter(bucket >= train_pct)


def regression_metrics(predictions: DataFrame, label: str = "apply_rate", pred: str = "prediction") -> DataFrame:
    """RMSE, MAE and R squared in one aggregate, plus the RMSE of predicting the training mean."""
    err = F.col(pred) - F.col(label)
    stats = predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
                            F.sum(err * err).alias("sse"), F.avg(label).alias("mu"), F.count(F.lit(1)).alias("n"))
    tss = predictions.crossJoin(stats.select("mu")).agg(
        F.sum((F.col(label) - F.col("mu")) * (F.col(label) - F.col("mu"))).alias("tss"))
    return stats.crossJoin(tss).select("rmse", "mae", (1 - F.col("sse") / F.col("tss")).alias("r2"), "n")


def score_postings(model: PipelineModel, training: DataFrame, as_of=None) -> DataFrame:
    """Snapshot rows: rounded score, grade and the actual apply rate, best first."""
    ts = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    scored = model.transform(training)
    score = round_half_up(F.col("prediction"), 2)
    return (scored.select("job_id", "job_category", "region", "career_type", "salary_mid", "skill_count",
                          F.col("apply_rate").alias("actual_apply_rate"), score.alias("popularity_score"))
            .withColumn("popularity_grade", grade(F.col("popularity_score")))
            .withColumn("analyzed_at", ts)
            .orderBy(F.col("popularity_score").desc(), F.col("job_id").asc()))


def stand_in_scores(training: DataFrame) -> DataFrame:
    """Training rows with score = apply rate rounded to 2 decimals, and its grade."""
    s = round_half_up(F.col("apply_rate"), 2)
    return training.withColumn("score", s).withColumn("grade", grade(F.col("score")))


def grade_distribution(scored: DataFrame, score: str = "score", grade_col: str = "grade") -> DataFrame:
    """Postings, share and mean score per grade."""
    agg = scored.groupBy(F.col(grade_col).alias("grade")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg(F.col(score).cast("decimal(20,2)")).alias("avg_dec"))
    total = F.sum("postings").over(Window.partitionBy())
    return (agg.withColumn("total", total)
            .select("grade", "postings", ratio_pct_half_up(F.col("postings"), F.col("total")).alias("share"),
                    F.round(F.col("avg_dec"), 2).cast("double").alias("avg_score"))
            .orderBy("grade"))


def popularity_by_category(scored: DataFrame) -> DataFrame:
    """Mean stand-in score per job category, best first."""
    return (scored.groupBy("job_category")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.round(F.avg(F.col("score").cast("decimal(20,2)")), 2).cast("double").alias("avg_score"))
            .orderBy(F.col("avg_score").desc(), F.col("job_category").asc()))


def top_popular_postings(scored: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The n best-scoring postings (ties by job id) with catalog title and company."""
    top = scored.orderBy(F.col("score").desc(), F.col("job_id").asc()).limit(n)
    w = Window.orderBy(F.col("score").desc(), F.col("job_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    cat = catalog.select(F.col("id").alias("job_id"), "title", "company")
    return (ranked.join(cat, "job_id", "left")
            .select("rank", "job_id", "title", "company", "job_category", "career_type", "score", "grade")
            .orderBy("rank"))


_STAND_IN_SQL = f"""
  SELECT *, CAST(round(CAST(apply_rate AS DECIMAL(38, 12)), 2) AS DOUBLE) AS score
  FROM ({POPULARITY_TRAINING_SET_SQL})"""

_GRADE_SQL = "CASE WHEN score >= 15 THEN 'A' WHEN score >= 8 THEN 'B' WHEN score >= 3 THEN 'C' ELSE 'D' END"

GRADE_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT *, {_GRADE_SQL} AS grade FROM ({_STAND_IN_SQL})),
g AS (SELECT grade, COUNT(*) AS postings, AVG(CAST(score AS DECIMAL(20, 2))) AS a FROM s GROUP BY grade),
t AS (SELECT SUM(postings) AS total FROM g)
SELECT grade, postings, CAST((postings * 2000 + total) // (2 * total) AS DOUBLE) / 10 AS share,
       CAST(round(a, 2) AS DOUBLE) AS avg_score
FROM g, t ORDER BY grade
"""

POPULARITY_BY_CATEGORY_SQL = f"""
SELECT job_category, COUNT(*) AS postings, CAST(round(AVG(CAST(score AS DECIMAL(20, 2))), 2) AS DOUBLE) AS avg_score
FROM ({_STAND_IN_SQL}) GROUP BY job_category ORDER BY avg_score DESC, job_category
"""

TOP_POPULAR_POSTINGS_SQL = f"""
WITH s AS (SELECT *, {_GRADE_SQL} AS grade FROM ({_STAND_IN_SQL})),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, job_id) AS rn FROM s)
SELECT CAST(rn AS INTEGER) AS rank, r.job_id, c.title, c.company, r.job_category, r.career_type, r.score, r.grade
FROM r LEFT JOIN job_catalog c ON c.id = r.job_id WHERE rn <= 10 ORDER BY rank
"""
