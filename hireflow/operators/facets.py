"""Exact filters over raw postings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACETS = ["sido", "career", "skill"]


def _or_any(values: Column) -> Column:
    """The distinct values and NULL, which stands for no condition."""
    anything = F.array(F.lit(None).cast("string"))
    return F.explode(F.array_distinct(F.concat(anything, F.coalesce(values, anything))))


def facet_filter(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """Postings that match every given facet of a request, with the request's total.

    ``requests`` has ``request_id`` and the facets; a NULL facet is no
    condition.  Each posting is put under every combination of its facets, any
    of them left open, so all requests find theirs with one equi-join.
    """
    rows = (postings.select("source_file", "line_no", "skills", F.array("position.career.type").alias("careers"),
                            _or_any(F.array("work_condition.location.sido")).alias("sido"))
                    .select("source_file", "line_no", "skills", "sido", _or_any(F.col("careers")).alias("career"))
                    .select("source_file", "line_no", "sido", "career", _or_any(F.col("skills")).alias("skill")))
    asked = requests.select("request_id", *[F.col(facet).alias(f"asked_{facet}") for facet in FACETS])
    same = reduce(Column.__and__, [F.col(facet).eqNullSafe(F.col(f"asked_{facet}")) for facet in FACETS])
    found = rows.join(asked, same).select("request_id", "source_file", "line_no")
    return found.join(found.groupBy("request_id").agg(F.count(F.lit(1)).alias("total")), "request_id")


FACET_FILTER_SQL = """
SELECT r.request_id, p.source_file, p.line_no, count(*) OVER (PARTITION BY r.request_id) AS total
FROM search_requests r JOIN raw_postings p
  ON (r.location IS NULL OR p.work_condition.location.sido = r.location)
 AND (r.career_type IS NULL OR p.position.career.type = r.career_type)
 AND (r.keyword IS NULL OR list_contains(p.skills, r.keyword))
WHERE r.kind = 'catalog'
"""
