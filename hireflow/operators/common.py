"""Small expressions shared by several operator modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "job_detail_view"
BOOKMARK = "bookmark"
APPLY = "apply_click"
FUNNEL_TYPES = [VIEW, BOOKMARK, APPLY]


def ai_group(flag: Column) -> Column:
    """Label of the AI-recommendation flag: 'ai', 'normal', or 'unclassified' for NULL."""
    return (F.when(flag, F.lit("ai"))
             .when(~flag, F.lit("normal"))
             .otherwise(F.lit("unclassified")))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds; NULL (not 0) when there are none, like an unfilled pivot cell."""
    return F.sum(F.when(cond, F.lit(1)).cast("long"))


def count_where_zero(cond: Column) -> Column:
    """Rows where ``cond`` holds, 0 when none."""
    return F.count_if(cond)


def spread_null_key(key: Column, spread: Column) -> Column:
    """Join key where NULLs become distinct never-matching values.

    A NULL key never matches in an equi-join, but its rows would still hash
    to one shuffle partition; spreading them over unique values keeps a
    large NULL population from piling into a single task.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000null:"), spread.cast("string")))
