"""The whole nightly analysis in one run.

``python -m hireflow.plans.nightly FOLDER`` prints the summary and then exits
with an error if a task failed, so that a scheduler notices.
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from hireflow.plans import behaviour, market, models
from hireflow.plans.base import publish_report
from hireflow.session import build_session

TASKS = {
    "behavior_1": behaviour.funnel_conversion_report,
    "behavior_2": behaviour.region_conversion_report,
    "behavior_3": behaviour.dwell_time_report,
    "behavior_4": behaviour.match_score_conversion_report,
    "behavior_5": behaviour.daily_conversion_report,
    "trend_1": market.postings_by_category_report,
    "trend_2": market.top_skills_report,
    "trend_3": market.salary_by_category_report,
    "trend_4": market.region_share_report,
    "trend_5": market.career_by_company_size_report,
    "trend_6": market.daily_postings_report,
    "user_segmentation": models.user_segmentation_job,
    "job_popularity": models.popularity_train_job,
}


def nightly_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Gate both inputs, run every task, and report how many rows each produced.

    Every task writes its own result.  One that fails is logged, has NULL
    rows and doesn't stop the others.  An empty input is an error before any
    task starts.
    """
    inputs = {row["input"]: row["rows"] for row in behaviour.input_gate_check(spark, root).collect()}
    rows = [(f"input_{name}", n) for name, n in inputs.items()]
    for name, task in TASKS.items():
        try:
            rows.append((name, task(spark, root).count()))
        except Exception:
            logging.getLogger(__name__).exception("nightly task %s failed", name)
            rows.append((name, None))
    return publish_report(spark, spark.createDataFrame(rows, "task STRING, rows BIGINT"), "nightly_summary")


def main(root: str) -> int:
    """Exit code of a run: 0, or 1 if any task failed."""
    summary = nightly_analysis_run(build_session(), root)
    summary.show(len(TASKS) + 2, truncate=False)
    return int(not summary.where("rows IS NULL").isEmpty())


if __name__ == "__main__":
    sys.exit(main(sys.argv[1]))
