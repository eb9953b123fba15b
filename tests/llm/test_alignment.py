"""Token alignment against a plain scan over common byte offsets."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireflow.llm import alignment, jobs


@pytest.fixture(scope="module")
def aligner() -> alignment.TokenAligner:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = Path(os.environ["TOKENIZER_DIR"])
    return alignment.TokenAligner((folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes())


def _groups(aligner: alignment.TokenAligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups found by taking the shorter side's next token until both ends meet."""
    sides, groups = aligner.encode(text), []
    taken, ends = ([], []), [0, 0]
    at = [0, 0]
    while at[0] < len(sides[0]) or at[1] < len(sides[1]):
        side = int(ends[1] < ends[0])
        token = sides[side][at[side]]
        taken[side].append(token)
        ends[side] += len((aligner.a, aligner.b)[side].token_bytes[token])
        at[side] += 1
        if ends[0] == ends[1]:
            groups.append(taken)
            taken = ([], [])
    return groups


TEXTS = [None, "", "Don't stop, unbelievably élan 漢字 🙂!", "<|endoftext|> <s> <0x41>", "a▁b", " \n\t x  y", "x" * 5000, "re re re", "re re re",
         " " * 20_000 + "x"]


def test_every_token_is_aligned(aligner):
    rows, codes = aligner.align(TEXTS)
    expected = [_groups(aligner, t) for t in TEXTS]
    joined = [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups) for groups in expected]
    assert rows["groups"].tolist() == joined and rows["n_groups"].tolist() == list(map(len, expected))
    assert codes.tolist() == [(a[-1] << 32) + b[-1] for groups in expected for a, b in groups]
    assert rows["n_a"][3] > 3 and rows["n_a"][4] == 0  # a sign that stands for a space can't be reproduced
    assert aligner.align([])[0].empty


def test_overlaps_are_all_pairs_that_share_a_byte():
    rng = np.random.default_rng(1)
    cuts = [np.unique(np.concatenate([[0], rng.integers(1, 300, 90)])) for _ in range(2)]
    ends = [np.append(c[1:], 300) for c in cuts]
    expected = {(i, j) for i in range(len(cuts[0])) for j in range(len(cuts[1])) if cuts[0][i] < ends[1][j] and cuts[1][j] < ends[0][i]}
    found = list(zip(*map(np.ndarray.tolist, alignment.overlapping_tokens(*cuts)), strict=True))
    assert len(found) == len(expected) and set(found) == expected


def test_link_counts_over_the_corpus(spark, aligner, odd_docs, odd_rows, no_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in jobs.token_alignment(spark, str(tmp_path)).collect()]
    groups = [(r[0], _groups(aligner, r[1])) for r in odd_rows]
    links = [(i, [(a[-1], b[-1]) for a, b in g]) for i, g in groups]
    counts, highest = Counter(pair for _, pairs in links for pair in pairs), defaultdict(int)
    for pair, n in counts.items():
        highest[pair[1]] = max(highest[pair[1]], n)
    expected = []
    for (doc_id, pairs), (_, found) in zip(links, groups, strict=True):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        expected.append((doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
                         sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs),
                         hashlib.sha256(text.encode()).hexdigest() if text else ""))
    assert sorted(got, key=str) == sorted(expected, key=str)
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert jobs.token_alignment(spark, f"{tmp_path}/none").isEmpty()


def test_blocks_split_a_batch(spark, aligner, monkeypatch):
    texts = spark.createDataFrame([(i, "word " * 120_000) for i in range(40)], "doc_id long, text string").repartition(1)
    folder = Path(os.environ["TOKENIZER_DIR"])
    rows = alignment.align_tokens(texts, (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes())
    found = alignment.link_counts(rows.drop("groups").checkpoint())
    assert rows.select("block").distinct().count() > 5 and found.count() == 40
    assert found.select(F.max("count_sum") / F.max("n_groups")).first()[0] > 40 * 119_000
