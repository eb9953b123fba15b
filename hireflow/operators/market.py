"""Posting-market reports over raw (nested) postings and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hireflow.functions.numeric import ratio_pct_half_up, _half_up_quotient

def _mid():
    return F.col("position.job_category.mid")


def postings_by_category(postings: DataFrame) -> DataFrame:
    """Postings per mid category (raw text, NULL its own group), largest first."""
    return (postings.groupBy(_mid().alias("category")).agg(F.count(F.lit(1)).alias("postings"))
            .orderBy(F.col("postings").desc(), F.col("category").asc_nulls_last()))


POSTINGS_BY_CATEGORY_SQL = """
SELECT position.job_category.mid AS category, COUNT(*) AS postings
FROM raw_postings GROUP BY 1 ORDER BY postings DESC, category NULLS LAST
"""


def top_skills(postings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most mentioned skills; repeats within a posting count again."""
    skill = F.col("skill")
    return (postings.select(F.explode("skills").alias("skill"))
            .filter(skill.isNotNull() & (skill != ""))
            .groupBy("skill").agg(F.count(F.lit(1)).alias("mentions"))
            .orderBy(F.col("mentions").desc(), skill.asc())
            .limit(n))


TOP_SKILLS_SQL = """
SELECT skill, COUNT(*) AS mentions
FROM (SELECT UNNEST(skills) AS skill FROM raw_postings)
WHERE skill IS NOT NULL AND skill <> ''
GROUP BY skill ORDER BY mentions DESC, skill LIMIT 20
"""


def salary_by_category(postings: DataFrame) -> DataFrame:
    """Mean min, max and midpoint salary in units of 10,000 won, where both bounds are positive."""
    lo = F.col("work_condition.salary.min")
    hi = F.col("work_condition.salary.max")
    agg = (postings.filter(lo.isNotNull() & hi.isNotNull() & (lo > 0) & (hi > 0))
           .groupBy(_mid().alias("category"))
           .agg(F.count(F.lit(1)).alias("postings"), F.sum(lo).alias("s_min"),
                F.sum(hi).alias("s_max"), F.sum(lo + hi).alias("s_sum")))
    n = F.col("postings")
    return (agg.select("category", "postings",
                       _half_up_quotient(F.col("s_min"), n * 10000, 1, 0).alias("avg_min"),
                       _half_up_quotient(F.col("s_max"), n * 10000, 1, 0).alias("avg_max"),
                       _half_up_quotient(F.col("s_sum"), n * 20000, 1, 0).alias("avg_mid"))
            .orderBy(F.col("avg_mid").desc(), F.col("category").asc_nulls_last()))


SALARY_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT position.job_category.mid AS category, COUNT(*) AS postings,
         SUM(work_condition.salary.min) AS s_min, SUM(work_condition.salary.max) AS s_max,
         SUM(work_condition.salary.min + work_condition.salary.max) AS s_sum
  FROM raw_postings
  WHERE work_condition.salary.min > 0 AND work_condition.salary.max > 0
  GROUP BY 1)
SELECT category, postings,
       CAST((s_min * 2 + postings * 10000) // (postings * 20000) AS DOUBLE) AS avg_min,
       CAST((s_max * 2 + postings * 10000) // (postings * 20000) AS DOUBLE) AS avg_max,
       CAST((s_sum * 2 + postings * 20000) // (postings * 40000) AS DOUBLE) AS avg_mid
FROM g ORDER BY avg_mid DESC, category NULLS LAST
"""


def region_share(postings: DataFrame) -> DataFrame:
    """Postings per non-NULL province and share of all rows (NULL provinces in the denominator)."""
    agg = postings.groupBy(F.col("work_condition.location.sido").alias("region")) \
        .agg(F.count(F.lit(1)).alias("postings"))
    total = F.sum("postings").over(Window.partitionBy())
    return (agg.withColumn("total", total).filter(F.col("region").isNotNull())
            .select("region", "postings",
                    ratio_pct_half_up(F.col("postings"), F.col("total")).alias("share"))
            .orderBy(F.col("postings").desc(), "region"))


REGION_SHARE_SQL = """
WITH g AS (SELECT work_condition.location.sido AS region, COUNT(*) AS postings FROM raw_postings GROUP BY 1),
t AS (SELECT SUM(postings) AS total FROM g)
SELECT region, postings, CAST((postings * 2000 + total) // (2 * total) AS DOUBLE) / 10 AS share
FROM g, t WHERE region IS NOT NULL ORDER BY postings DESC, region
"""


def career_by_company_size(postings: DataFrame) -> DataFrame:
    """Postings per (career type, company size) where both are present."""
    career = F.col("position.career.type")
    size = F.col("company.size")
    return (postings.filter(career.isNotNull() & size.isNotNull())
            .groupBy(career.alias("career_type"), size.alias("company_size"))
            .agg(F.count(F.lit(1)).alias("postings"))
            .orderBy("career_type", F.col("postings").desc(), "company_size"))


CAREER_BY_COMPANY_SIZE_SQL = """
SELECT position.career.type AS career_type, company.size AS company_size, COUNT(*) AS postings
FROM raw_postings WHERE position.career.type IS NOT NULL AND company.size IS NOT NULL
GROUP BY 1, 2 ORDER BY career_type, postings DESC, company_size
"""


def daily_postings(postings: DataFrame) -> DataFrame:
    """Postings per posting day (first 10 characters of posted_at) and mid category."""
    posted = F.col("dates.posted_at")
    return (postings.filter(posted.isNotNull())
            .groupBy(F.substring(posted, 1, 10).alias("day"), _mid().alias("category"))
            .agg(F.count(F.lit(1)).alias("postings"))
            .orderBy("day", F.col("postings").desc(), F.col("category").asc_nulls_last()))


DAILY_POSTINGS_SQL = """
SELECT substr(dates.posted_at, 1, 10) AS day, position.job_category.mid AS category, COUNT(*) AS postings
FROM raw_postings WHERE dates.posted_at IS NOT NULL
GROUP BY 1, 2 ORDER BY day, postings DESC, category NULLS LAST
"""


def postings_by_company(catalog: DataFrame) -> DataFrame:
    """A total row plus one row per company value (NULL its own row), largest first."""
    agg = (catalog.rollup("company")
           .agg(F.count(F.lit(1)).alias("postings"), F.grouping("company").alias("g")))
    return (agg.select((F.col("g") == 1).alias("is_total"), "company", "postings")
            .orderBy(F.col("is_total").desc(), F.col("postings").desc(),
                     F.col("company").asc_nulls_last()))


POSTINGS_BY_COMPANY_SQL = """
SELECT true AS is_total, CAST(NULL AS VARCHAR) AS company, COUNT(*) AS postings FROM job_catalog
UNION ALL
SELECT * FROM (SELECT false AS is_total, company, COUNT(*) AS postings FROM job_catalog GROUP BY company
               ORDER BY postings DESC, company NULLS LAST)
"""

# Category list counted by the daily posting landing check, in the order reported.
DAILY_CATEGORIES = ["백엔드", "프론트엔드", "데이터", "AI/ML", "DevOps", "모바일", "게임", "QA", "보안", "PM"]


def source_daily_counts(postings: DataFrame, day: str = "2026-08-15",
                        categories: list[str] | None = None) -> DataFrame:
    """Postings landed on ``day`` per listed category (0 when absent) plus a 'total' row.

    A posting landed on the day when its source file name carries the day as
    YYYYMMDD.  The category list is a parameter and joins as a tiny table.
    """
    spark: SparkSession = postings.sparkSession
    cats = categories or DAILY_CATEGORIES
    stamp = day.replace("-", "")
    landed = postings.filter(F.col("source_file").contains(stamp))
    per_cat = landed.groupBy(F.col("file_category").alias("category")).agg(F.count(F.lit(1)).alias("n"))
    listed = spark.createDataFrame([(c, i) for i, c in enumerate(cats)], "category STRING, ord INT")
    rows = (F.broadcast(listed).join(per_cat, "category", "left")
            .select("category", F.coalesce("n", F.lit(0)).cast("long").alias("postings"), "ord"))
    total = landed.agg(F.count(F.lit(1)).alias("postings")) \
        .select(F.lit("total").alias("category"), "postings", F.lit(len(cats)).alias("ord"))
    return rows.unionByName(total).orderBy("ord").drop("ord")


def source_daily_counts_sql(day: str = "2026-08-15", categories: list[str] | None = None) -> str:
    cats = categories or DAILY_CATEGORIES
    values = ", ".join(f"('{c}', {i})" for i, c in enumerate(cats))
    stamp = day.replace("-", "")
    return f"""
WITH landed AS (SELECT * FROM raw_postings WHERE contains(source_file, '{stamp}')),
c(category, ord) AS (VALUES {values})
SELECT category, postings FROM (
  SELECT c.category, CAST(COUNT(l.file_category) AS BIGINT) AS postings, c.ord
  FROM c LEFT JOIN landed l ON l.file_category = c.category GROUP BY c.category, c.ord
  UNION ALL SELECT 'total', COUNT(*), {len(cats)} FROM landed)
ORDER BY ord
"""


SOURCE_DAILY_COUNTS_SQL = source_daily_counts_sql()


def posting_partitions(postings: DataFrame) -> DataFrame:
    """Raw postings with the landing partition columns (category, posting day)."""
    return postings.withColumn("day", F.substring("dates.posted_at", 1, 10))


def landing_counts(postings: DataFrame) -> DataFrame:
    """Rows per landing partition (file_category, day)."""
    return (posting_partitions(postings).groupBy("file_category", "day")
            .agg(F.count(F.lit(1)).alias("rows_written"))
            .orderBy(F.col("file_category").asc_nulls_last(), F.col("day").asc_nulls_last()))


POSTING_LANDING_SQL = """
SELECT file_category, substr(dates.posted_at, 1, 10) AS day, COUNT(*) AS rows_written
FROM raw_postings GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""
