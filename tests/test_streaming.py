"""Window counts, late data, landing exactly-once and event replay."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from hireflow.sources.schemas import BEHAVIOR_EVENTS, SESSION_LOGS
from hireflow.streaming import ingest, publish


def ev(eid, ts, etype="job_detail_view", ai=True):
    return (eid, None, etype, "u", "j", ai, None, None, None, None, ts)


def _write_batch(spark, folder, n, rows):
    """One flat Parquet file per micro-batch, as a landing folder holds them."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    names = [c.split(" ")[0] for c in BEHAVIOR_EVENTS.split(", ")]
    types = {"is_ai_recommended": pa.bool_(), "match_score": pa.float64(), "session_duration": pa.int32()}
    schema = pa.schema([(c, types.get(c, pa.string())) for c in names])
    table = pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
    pq.write_table(table, f"{folder}/part-{n:03d}.parquet")


def test_landing_exactly_once(spark, tmp_path):
    src = str(tmp_path / "src")
    rows = [("e1", "2026-08-01T10:00:00", "s", "u", "view"), ("e1", "2026-08-01T10:00:00", "s", "u", "view"),
            ("e2", "2026-08-02T10:00:00Z", "s", "u", "view"), ("e3", "2026/08/02", "s", "u", "view"),
            (None, "2026-08-02", "s", "u", "view")]
    df = spark.createDataFrame(rows, "event_id STRING, timestamp STRING, session_id STRING, user_id STRING, "
                                     "event_type STRING")
    full = spark.createDataFrame([], SESSION_LOGS)
    df = full.unionByName(df, allowMissingColumns=True)
    df.coalesce(1).write.parquet(f"{src}/session_logs.parquet")
    landing, quarantine, ckpt = (str(tmp_path / x) for x in ("landing", "quarantine", "ckpt"))
    for _ in range(2):   # a restart must not land anything twice
        ingest.run_landing(spark, f"{src}/session_logs.parquet", landing, quarantine, ckpt)
    summary = {r["day"]: (r["rows_landed"], r["distinct_event_ids"])
               for r in ingest.landed_summary(spark, landing).collect()}
    assert summary == {"2026-08-01": (2, 1), "2026-08-02": (1, 1)}
    bad = spark.read.json(quarantine)
    assert bad.count() == 2


def test_replay_messages_round_trip(spark, sf001):
    events = spark.read.parquet(f"{sf001}/behavior_events.parquet")
    msgs = publish.event_messages(events)
    assert msgs.count() == events.count()
    first = msgs.limit(20).collect()
    for m in first:
        assert m["key"] is None
        obj = json.loads(m["value"])
        assert set(obj) == set(events.columns)
    back = spark.read.schema(BEHAVIOR_EVENTS).json(msgs.select("value").rdd.map(lambda r: r[0]))
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    assert F is not None
