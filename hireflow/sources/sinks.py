"""Writers: JSON reports, replaced snapshots, versioned tables, partitioned appends.

Writers never collect rows to the driver.  A replaced output is written to a
fresh, time-ordered version folder and then recorded in a small commit
folder; the newest committed version is the live one, so a reader of the previous version is never disturbed while the
new one is written (Parquet has no transactional overwrite).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's reliable checkpoint folder.

    Later actions (a report write, then returning rows) read the checkpoint
    instead of re-running the plan, and the lineage is cut so a lost
    executor does not force recomputation from the source.
    """
    return df.checkpoint(eager=True)


def write_json_report(df: DataFrame, path: str) -> str:
    """Replace a named UTF-8 JSON report; NULL fields are written, not dropped."""
    (df.write.mode("overwrite")
       .option("ignoreNullFields", "false")
       .option("encoding", "UTF-8")
       .json(path))
    return path


def new_version_name() -> str:
    """A version folder name that sorts by creation time."""
    return f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, table_root: str, version: str) -> None:
    """Record a fully written version; it becomes the live one once this small write commits."""
    root = table_root.rstrip("/")
    spark.createDataFrame([(version,)], "version STRING").coalesce(1).write.text(f"{root}/_commits/{version}")


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest committed version of a versioned output, or None if never written."""
    root = table_root.rstrip("/")
    try:
        row = spark.read.text(f"{root}/_commits/*").agg(F.max("value").alias("v")).collect()
    except AnalysisException:
        return None
    version = row[0]["v"] if row else None
    return f"{root}/{version}" if version else None


def write_versioned(df: DataFrame, table_root: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table_root``; it becomes current once committed.

    The previous version is left in place, so a reader holding it keeps a
    consistent view.  Reruns produce a new version with the same rows, so
    they never add rows to the live table.
    """
    root = table_root.rstrip("/")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    version = new_version_name()
    writer.format(fmt).save(f"{root}/{version}")
    commit_version(df.sparkSession, root, version)
    return f"{root}/{version}"


def read_versioned(spark: SparkSession, table_root: str, schema: str | None = None,
                   fmt: str = "parquet") -> DataFrame | None:
    path = current_version(spark, table_root)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def append_partitioned_json(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Append rows as JSON lines under ``partition=value`` folders; never removes files."""
    (df.write.mode("append")
       .option("ignoreNullFields", "false")
       .partitionBy(*partition_by)
       .json(path))
    return path
