"""Fingerprints that can be added to, and the pairs of neighbours that they are tried on."""

from __future__ import annotations

import random
from hashlib import sha256

from hireflow.llm import jobs
from hireflow.llm.fingerprints import Fingerprint
from tests.llm.conftest import sentence


def test_order_of_paragraphs_does_not_matter_and_edits_add_up():
    rng = random.Random(8)
    paragraphs = [sentence(rng, rng.randint(0, 30)) for _ in range(20)] + ["", "é", "same", "same"]
    whole = Fingerprint.of("\n".join(paragraphs))
    mixed = rng.sample(paragraphs, len(paragraphs))
    assert str(whole) == str(Fingerprint.of("\n".join(mixed))) and whole.likeness(Fingerprint.of("\n".join(mixed))) == 1
    shorter = whole.change(deleted=["same", paragraphs[3]])
    left = [p for i, p in enumerate(paragraphs) if i not in (3, len(paragraphs) - 1)]
    assert str(shorter) == str(Fingerprint.of("\n".join(left))) != str(whole)
    assert str(whole.edit("\n".join(paragraphs), "other\ntext")) == str(Fingerprint.of("other\ntext"))
    assert str(Fingerprint.parse(str(whole))) == str(whole)


def test_likeness_follows_the_common_share():
    rng = random.Random(9)
    for _ in range(20):
        text, other = sentence(rng, 400), sentence(rng, 400)
        for share in (0.25, 0.5, 0.9):
            part = int(len(text) * share)
            assert abs(Fingerprint.of(text).likeness(Fingerprint.of(text[:part] + other[part:])) - share) < 0.2
        assert Fingerprint.of(text).likeness(Fingerprint.of(other)) < 0.25
    assert Fingerprint.of("").likeness(Fingerprint.of(None)) == 1 > Fingerprint.of("").likeness(Fingerprint.of("a")) == 0


def test_each_document_meets_the_next_one(spark, odd_docs, odd_rows, no_docs, tmp_path):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.edited_fingerprints(spark, str(tmp_path)).collect()}
    texts = {r[0]: r[1] or "" for r in odd_rows if r[0] is not None}
    ids = sorted(texts)
    assert sorted(found) == ids
    for doc_id, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text = texts[doc_id]
        part = len(text) // 4
        edited = text[:len(text) - part] + texts[following][:part]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (str(Fingerprint.of(text)), str(Fingerprint.of(edited)))
        assert row.near_next == Fingerprint.of(text).likeness(Fingerprint.of(texts[following]))
    odd_docs.write.parquet(f"{tmp_path}/all/documents.parquet")
    assert jobs.edited_fingerprints(spark, f"{tmp_path}/all").count() == len(odd_rows)
    for name, rows in (("none", no_docs), ("one", docs.where("doc_id = 3"))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert jobs.edited_fingerprints(spark, f"{tmp_path}/{name}").count() == rows.count()
