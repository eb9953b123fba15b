"""Bulk export of search documents to an external index, and triage of failures.

Documents are sent from the tasks themselves (``mapInPandas``), in chunks
bounded by rows and bytes, so the export scales with the number of
partitions and nothing passes through the Spark driver.  The transport is
injected: a callable taking a list of JSON documents and returning one
(status, error_type) pair per document.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CHUNK_ROWS = 2000
MAX_CHUNK_BYTES = 10 * 1024 * 1024
RETRYABLE = [429, 502, 503, 504]
STATUS_SCHEMA = "id STRING, status INT, error_type STRING, attempts INT, ok BOOLEAN"

Transport = Callable[[list[str]], list[tuple[int, str | None]]]


def _chunks(ids: list[str], bodies: list[str], max_rows: int, max_bytes: int):
    chunk_ids, chunk_bodies, size = [], [], 0
    for i, b in zip(ids, bodies):
        n = len(b.encode("utf-8"))
        if chunk_ids and (len(chunk_ids) >= max_rows or size + n > max_bytes):
            yield chunk_ids, chunk_bodies
            chunk_ids, chunk_bodies, size = [], [], 0
        chunk_ids.append(i)
        chunk_bodies.append(b)
        size += n
    if chunk_ids:
        yield chunk_ids, chunk_bodies


def send_documents(docs: DataFrame, transport: Transport, max_rows: int = MAX_CHUNK_ROWS,
                   max_bytes: int = MAX_CHUNK_BYTES) -> DataFrame:
    """One status row per document: final status, error type, attempts (1 or 2) and success flag.

    Each task sends its rows in chunks of at most ``max_rows`` rows and
    ``max_bytes`` bytes; documents failing with a retryable status are sent
    once more in a follow-up chunk.
    """
    bodies = docs.select(F.col("id").cast("string").alias("id"),
                         F.to_json(F.struct(*[F.col(c) for c in docs.columns])).alias("body"))

    def run(batches):
        for pdf in batches:
            out_id, out_status, out_err, out_att = [], [], [], []
            for ids, chunk in _chunks(list(pdf["id"]), list(pdf["body"]), max_rows, max_bytes):
                results = transport(chunk)
                retry_ids, retry_bodies = [], []
                for i, b, (status, err) in zip(ids, chunk, results):
                    if status in RETRYABLE:
                        retry_ids.append(i)
                        retry_bodies.append(b)
                    else:
                        out_id.append(i), out_status.append(status), out_err.append(err), out_att.append(1)
                for rids, rchunk in _chunks(retry_ids, retry_bodies, max_rows, max_bytes):
                    for i, (status, err) in zip(rids, transport(rchunk)):
                        out_id.append(i), out_status.append(status), out_err.append(err), out_att.append(2)
            yield pd.DataFrame({"id": out_id, "status": pd.array(out_status, dtype="Int32"),
                                "error_type": out_err, "attempts": pd.array(out_att, dtype="Int32"),
                                "ok": [200 <= int(s) < 300 for s in out_status]})
    return bodies.mapInPandas(run, STATUS_SCHEMA)


def bulk_failure_triage(statuses: DataFrame) -> DataFrame:
    """Failed documents split into retryable (429, 502, 503, 504) and permanent, counted by error type."""
    failed = statuses.filter(~F.col("ok"))
    kind = F.when(F.col("status").isin(RETRYABLE), F.lit("retryable")).otherwise(F.lit("permanent"))
    return (failed.groupBy(kind.alias("failure_kind"),
                           F.coalesce(F.nullif(F.col("error_type"), F.lit("")), F.lit("unknown")).alias("error_type"))
            .agg(F.count(F.lit(1)).alias("documents"))
            .orderBy("failure_kind", "error_type"))
