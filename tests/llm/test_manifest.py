"""The manifest against a tree folded level by level in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from hireflow.llm import jobs, manifest


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def _climb(levels: list[list[str]], i: int, digest: str) -> tuple[str, str]:
    """Siblings on the way up, and the root with ``digest`` at place ``i``."""
    siblings = ""
    for nodes in levels[:-1]:
        run, at = nodes[i - i % 3:i - i % 3 + 3], i % 3
        siblings += "".join(run[:at] + run[at + 1:])
        digest, i = _hash("".join([*run[:at], digest, *run[at + 1:]])), i // 3
    return siblings, digest


def _expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1], r[2]) if r[1] is not None else (False, 0, r[2])):
        groups[row[0]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: _levels([r[2] for r in groups[name]]) for name in names}
    top = _levels([trees[name][-1][0] for name in names])
    found = []
    for place, name in enumerate(names):
        for i, (_, doc_id, leaf, changed) in enumerate(groups[name]):
            inner, digest = _climb(trees[name], i, changed)
            outer, root = _climb(top, place, digest)
            found.append((doc_id, leaf, trees[name][-1][0], top[-1][0], inner + outer, root))
    return found


@pytest.mark.parametrize(("n", "groups", "levels"), [(0, 1, 8), (1, 1, 8), (70, 5, 1), (200, 12, 2), (200, 3, 8)])
def test_proofs_and_changed_roots(spark, n, groups, levels):
    rng = random.Random(n)
    rows = [(rng.choice([None, "é", "zz", *map(str, range(groups))]), i if i % 50 else None, _hash(str(i))) for i in range(n)]
    rows = [(*row, _hash(row[2]) if rng.random() < 0.5 else row[2]) for row in rows]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, changed string")
    found = [tuple(r) for r in manifest.prove_rows(leaves, "source", "doc_id", levels).collect()]
    assert sorted(found, key=str) == sorted(_expected(rows), key=str)


def test_resumed_states_equal_a_new_tree():
    digests = [_hash(str(i)).encode() for i in range(50)]
    tree = manifest.Subtree(digests, manifest.height(50))
    for i in (0, 1, 26, 48, 49):
        changed = [*digests[:i], b"x" * 64, *digests[i + 1:]]
        assert tree.fold(i, b"x" * 64) == manifest.Subtree(changed, manifest.height(50)).root != tree.root


def test_odd_documents(spark, odd_docs, odd_rows, no_docs, tmp_path):
    odd_rows = [*odd_rows, *((i, "a\nb", "en", "s1", 3, None) for i in range(100, 110))]
    spark.createDataFrame(odd_rows, odd_docs.schema).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.dataset_manifest(spark, str(tmp_path)).collect()
    digest = lambda values: _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    assert sorted(r.leaf for r in rows) == sorted(digest((r[0], r[3], r[2], r[4], r[1])) for r in odd_rows)
    changed = {r[0] for r in odd_rows if "\n" in (r[1] or "") and crc32(str(r[0]).encode()) % 2 == 0}
    assert {r.doc_id for r in rows if not r.verified} == changed and len(changed) > 2
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert jobs.dataset_manifest(spark, f"{tmp_path}/none").isEmpty()
