"""Helpers shared by the job modules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hireflow.session import ensure_checkpoint_dir, output_root
from hireflow.sources.sinks import materialize, write_json_report
from hireflow.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def run_time() -> dt.datetime:
    """The job's as-of time, fixed once per run so every task and retry agrees."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def out_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def publish_report(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Compute a report once, replace its JSON file, and return the computed rows."""
    ensure_checkpoint_dir(spark)
    done = materialize(df)
    write_json_report(done, out_path(spark, "reports", name))
    return done
