"""What sessions tell about searches and about postings that interest the same people."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from hireflow.functions.numeric import ratio_pct_half_up
from hireflow.operators.common import APPLY, VIEW

#: Postings of a session from which on its pairs are not written out one by one.
CROWDED = 1000


@F.pandas_udf(StringType())
def search_term(keywords: pd.Series) -> pd.Series:
    """Keyword in compatibility form and lower case, with single spaces."""
    return keywords.map(lambda text: " ".join(unicodedata.normalize("NFKC", text).lower().split()))


def search_demand(sessions: DataFrame) -> DataFrame:
    """Per search term: sessions that used it, that found nothing at some time, and that applied anywhere.

    Searches without a session or a term don't count.  Rows are reduced to one
    per session and keyword before terms are formed, so repeats cost nothing.
    """
    known = sessions.where("session_id IS NOT NULL")
    searches = (known.where("event_type = 'search' AND keyword IS NOT NULL").groupBy("session_id", "keyword")
                .agg(F.max(F.coalesce(F.col("result_count") == 0, F.lit(False))).alias("empty")))
    terms = (searches.select("session_id", search_term("keyword").alias("term"), "empty").where("term <> ''")
             .groupBy("session_id", "term").agg(F.max("empty").alias("empty")))
    applied = known.where(F.col("event_type") == APPLY).select("session_id", F.lit(True).alias("applied")).distinct()
    counts = (terms.join(applied, "session_id", "left").groupBy("term")
              .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("empty").alias("no_result"), F.count("applied").alias("applied")))
    return counts.select("*", ratio_pct_half_up(F.col("applied"), F.col("sessions")).alias("apply_rate"))


def _first(rows: DataFrame, group: str, n: int, *order) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= n)


def co_viewed(sessions: DataFrame, n: int = 5, crowded: int = CROWDED) -> DataFrame:
    """For each viewed posting the ``n`` others viewed in the most sessions together with it, ties by id.

    A session with more than ``crowded`` postings, such as a crawler's, would
    give a pair for every two of them.  Postings that were seen by the same
    crowded sessions are alike in that regard, so these sessions are counted
    between such classes of postings, and only the first members of the best
    classes can enter a list.  The result is the same as from all pairs.
    """
    views = (sessions.where((F.col("event_type") == VIEW) & F.col("session_id").isNotNull() & F.col("job_id").isNotNull())
             .select("session_id", "job_id").distinct())
    crowds = views.groupBy("session_id").count().where(F.col("count") > crowded).select("session_id")
    plain = views.join(crowds, "session_id", "left_anti")
    pairs = (plain.join(plain.withColumnRenamed("job_id", "related_job_id"), "session_id").where("job_id <> related_job_id")
             .groupBy("job_id", "related_job_id").agg(F.count(F.lit(1)).alias("sessions")))

    seen_by = views.join(crowds, "session_id", "left_semi").groupBy("job_id").agg(F.sort_array(F.collect_set("session_id")).alias("crowds"))
    other = seen_by.select(F.col("job_id").alias("related_job_id"), F.col("crowds").alias("other_crowds"))
    shared = F.coalesce(F.size(F.array_intersect("crowds", "other_crowds")), F.lit(0))
    pairs = (pairs.join(seen_by, "job_id", "left").join(other, "related_job_id", "left")
             .select("job_id", "related_job_id", (F.col("sessions") + F.when(F.col("crowds").isNull() | F.col("other_crowds").isNull(), 0)
                                                  .otherwise(shared)).alias("sessions")))

    # one more than asked for, since a posting is no relation of its own
    members = _first(other, "other_crowds", n + 1, "related_job_id").drop("rank")
    classes = seen_by.select("crowds").distinct().select("crowds", F.explode("crowds").alias("session_id"))
    near = (classes.join(classes.withColumnRenamed("crowds", "other_crowds"), "session_id")
            .groupBy("crowds", "other_crowds").agg(F.count(F.lit(1)).alias("sessions")).join(members, "other_crowds"))
    best = _first(near, "crowds", n + 1, F.desc("sessions"), "related_job_id").select("crowds", "related_job_id", "sessions")
    through_crowds = seen_by.join(best, "crowds").where("job_id <> related_job_id").select("job_id", "related_job_id", "sessions")

    counts = pairs.unionByName(through_crowds).groupBy("job_id", "related_job_id").agg(F.max("sessions").alias("sessions"))
    return _first(counts, "job_id", n, F.desc("sessions"), "related_job_id").select("job_id", "related_job_id", "rank", "sessions")


CO_VIEWED_SQL = """
WITH v AS (SELECT DISTINCT session_id, job_id FROM session_logs
           WHERE event_type = 'job_detail_view' AND session_id IS NOT NULL AND job_id IS NOT NULL),
p AS (SELECT a.job_id, b.job_id AS related_job_id, COUNT(*) AS sessions
      FROM v a JOIN v b ON a.session_id = b.session_id AND a.job_id <> b.job_id GROUP BY ALL)
SELECT job_id, related_job_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY sessions DESC, related_job_id) AS INT) AS rank, sessions
FROM p QUALIFY rank <= 5
"""
