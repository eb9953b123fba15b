"""Bulk export against a stand-in transport made up for the test."""

from __future__ import annotations

from hireflow.operators import export


def transport(bodies: list[str]) -> list[tuple[int, str | None]]:
    """Rejects documents by a word in their text."""
    return [(503, "busy") if "busy" in b else (400, "bad") if "bad" in b else (201, None) for b in bodies]


def test_statuses_and_triage(spark):
    docs = spark.createDataFrame([("a", "fine"), ("b", "busy"), ("c", "bad"), ("d", None)], "id string, title string")
    statuses = export.send_documents(docs, transport, max_rows=2)
    got = {r.id: (r.status, r.attempts, r.ok) for r in statuses.collect()}
    assert got == {"a": (201, 1, True), "b": (503, 2, False), "c": (400, 1, False), "d": (201, 1, True)}
    kinds = {r.failure_kind: r.documents for r in export.bulk_failure_triage(statuses).collect()}
    assert kinds == {"retryable": 1, "permanent": 1}
