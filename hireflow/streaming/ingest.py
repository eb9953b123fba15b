"""Landing stream for ingest envelopes: valid events to daily folders, invalid ones quarantined.

Both outputs use Spark's file sink, whose commit log gives exactly-once
files per micro-batch: a restart from the checkpoint neither loses nor
repeats rows, and an availableNow run drains everything buffered before it
stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.operators.quality import validate_envelopes
from hireflow.sources.schemas import SESSION_LOGS
from hireflow.sources.tables import stream_path


def landing_rows(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with their ``day``, invalid rows with their reasons)."""
    checked = validate_envelopes(logs)
    valid = checked.filter("valid").drop("valid", "reasons").withColumn("day", F.substring("timestamp", 1, 10))
    invalid = checked.filter(~F.col("valid")).drop("valid")
    return valid, invalid


def run_landing(spark: SparkSession, source: str, landing_dir: str, quarantine_dir: str,
                checkpoint_root: str, trigger: str | None = None, schema: str | None = None,
                files_per_batch: int = 1000) -> None:
    """Start (and, without ``trigger``, drain and stop) the landing and quarantine streams."""
    logs = (spark.readStream.schema(schema or SESSION_LOGS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(source)))
    valid, invalid = landing_rows(logs)
    queries = []
    for df, path, name, parts in [(valid, landing_dir, "landing", ["day"]), (invalid, quarantine_dir, "quarantine", [])]:
        w = (df.writeStream.format("json").option("path", path).option("ignoreNullFields", "false")
             .option("checkpointLocation", f"{checkpoint_root}/{name}").outputMode("append"))
        if parts:
            w = w.partitionBy(*parts)
        w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
        queries.append(w.start())
    if trigger is None:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()


def landed_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows and distinct event ids per landed day (reads only committed files)."""
    landed = spark.read.schema(SESSION_LOGS + ", day STRING").json(landing_dir)
    return (landed.groupBy("day").agg(F.count(F.lit(1)).alias("rows_landed"),
                                      F.count_distinct("event_id").alias("distinct_event_ids"))
            .orderBy("day"))
