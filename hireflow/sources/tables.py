"""Readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.sources.schemas import SCHEMAS


class EmptyInputError(RuntimeError):
    """Raised when a job's required input holds no rows."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """The same path written as a pattern, for streams over a table.

    Spark's file stream takes a plain path for a folder and fails on a table
    that is a single file; a pattern may match either.
    """
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the entity's declared schema.

    A declared schema keeps the plan stable and lets Catalyst prune columns
    and push filters straight into the Parquet scan.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def table_version(df: DataFrame) -> str:
    """Name of a stored table's present state; it changes when files are added, removed or rewritten."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.sha2(F.concat_ws(" ", F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))), 256)).first()[0][:16]


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no rows; only the first row is ever fetched."""
    if df.isEmpty():
        raise EmptyInputError(f"{what}: no input rows")
    return df


def require_columns(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing column(s) {', '.join(missing)}")
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over all task slots when it arrives in fewer partitions.

    Used before CPU-heavy per-row work (tokenising long texts, parsing JSON,
    pattern matching against requests).  Large inputs already arrive in many
    splits and pass through unchanged; a small file read as one split would
    otherwise keep that work on a single core.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
