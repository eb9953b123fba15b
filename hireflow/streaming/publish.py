"""Replay of the behaviour-event table onto the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.operators.quality import CANONICAL_COLUMNS


def event_messages(events: DataFrame) -> DataFrame:
    """One unkeyed UTF-8 JSON message per event row; NULL members are written as null."""
    value = F.to_json(F.struct(*[F.col(c) for c in CANONICAL_COLUMNS]), {"ignoreNullFields": "false"})
    return events.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def publish(messages: DataFrame, topic: str, servers: str | None = None, fallback_dir: str | None = None) -> None:
    """Send messages to a Kafka topic, or write them as a topic folder of JSON lines when no broker is set."""
    if servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if fallback_dir is None:
        raise ValueError("no broker and no fallback folder for the topic")
    messages.write.mode("append").option("ignoreNullFields", "false").json(f"{fallback_dir}/{topic}")
