"""Validation, conformance and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.operators import quality
from hireflow.plans.base import out_path, table
from hireflow.sources.schemas import BEHAVIOR_EVENTS
from hireflow.sources.sinks import read_versioned, write_versioned
from hireflow.sources.tables import require_rows


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_events(table(spark, root, "session_logs"))


def validate_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per activity row; accepted rows go to the activity table, rejects apart."""
    checked = quality.validate_event_types(table(spark, root, "activity_logs"))
    activity = table(spark, root, "activity_logs")
    accepted = activity.join(checked.filter("accepted").select("id"), "id", "left_semi")
    write_versioned(accepted, out_path(spark, "tables", "activity_log"))
    write_versioned(checked.filter(~F.col("accepted")), out_path(spark, "tables", "activity_log_rejects"))
    return checked


def conform_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.conform_events(table(spark, root, "behavior_events"), table(spark, root, "session_logs"),
                                  table(spark, root, "activity_logs"))


def funnel_integrity(spark: SparkSession, root: str) -> DataFrame:
    return quality.funnel_integrity(table(spark, root, "behavior_events"))


def join_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.join_fanout_audit(table(spark, root, "behavior_events"))


def conversion_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.conversion_drift(table(spark, root, "behavior_events"))


def embedding_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.embedding_coverage(table(spark, root, "job_catalog"), table(spark, root, "text_vectors"))


def events_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Store every event row partitioned by event day as a new table version; return the stored rows.

    A rerun writes a fresh version and switches to it, so the live table
    holds the input once, never twice.
    """
    events = require_rows(table(spark, root, "behavior_events"), "behavior_events")
    target = out_path(spark, "tables", "behavior_events")
    write_versioned(quality.with_event_date(events), target, partition_by=["event_date"])
    return read_versioned(spark, target, schema=BEHAVIOR_EVENTS + ", event_date DATE")


def events_jsonl_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Land the event table as daily JSON-lines files, then read them back with the event reader.

    Exercises the landing sink and the JSON-lines source end to end; the
    result must equal the input table row for row.
    """
    import uuid

    from hireflow.sources import files
    from hireflow.sources.schemas import BEHAVIOR_EVENTS
    target = out_path(spark, "landing", f"user-events-{uuid.uuid4().hex[:12]}")
    files.write_event_logs(table(spark, root, "behavior_events"), target)
    back = files.read_event_logs(spark, target, glob="*.json")
    return back.select(*[c.split(" ")[0] for c in BEHAVIOR_EVENTS.split(", ")])
