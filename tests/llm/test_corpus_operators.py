"""Operators that compare or place all texts of a corpus."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireflow.llm import exact_copies, jobs, mixing, packing, simhash, token_store
from hireflow.llm.components import connected_components
from hireflow.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.tokenizer_definition()


def test_exact_copies(odd_docs, odd_rows, no_docs):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[row[1] or ""].append(row[0])
    marked = exact_copies.mark_copies(exact_copies.with_content_key(odd_docs)).collect()
    assert len(marked) == len(odd_rows)
    for row in marked:
        ids = groups[row.text or ""]
        assert row.group_size == len(ids) and row.keep_id == max((i for i in ids if i is not None), default=None)
    left = exact_copies.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted((r.text or "") for r in left.collect()) == sorted(groups)
    assert exact_copies.drop_copies(no_docs).isEmpty()


def test_encoder_equals_the_tokenizer(tokenizer, odd_rows):
    from tokenizers import Tokenizer

    plain, encoder = Tokenizer.from_str(tokenizer), WordEncoder(tokenizer)
    for text in [*(r[1] for r in odd_rows), "A<|endoftext|>b <|ENDOFTEXT|>", "don't stop é 12,5 ..."]:
        expected = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_packing_places_every_id_once(spark, odd_docs, odd_rows, no_docs, tokenizer):
    pieces = packing.pack(packing.token_pieces(odd_docs, tokenizer)).toPandas()
    encoder = WordEncoder(tokenizer)
    assert pieces["length"].sum() == sum(len(encoder.encode(r[1])) // 4 for r in odd_rows)
    whole = {r[0]: encoder.encode(r[1]) for r in odd_rows if r[0] is not None}
    for p in pieces[pieces.doc_id.notna()].itertuples():
        assert p.ids == whole[int(p.doc_id)][4 * p.start:4 * (p.start + p.length)]
    for _, seq in pieces.sort_values("offset").groupby("sequence_id"):
        assert (seq["length"].cumsum() - seq["length"] == seq["offset"]).all() and seq["length"].sum() <= packing.CAPACITY
    assert pieces.sequence_id.nunique() <= pieces["length"].sum() / packing.CAPACITY * 1.05 + 1
    assert packing.pack(packing.token_pieces(no_docs, tokenizer)).isEmpty()


def test_sequences_hold_every_id_once(spark, odd_docs, odd_rows, no_docs, tokenizer):
    encoder = WordEncoder(tokenizer)
    sequences = packing.training_sequences(odd_docs, tokenizer).collect()
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    found, total = defaultdict(list), 0
    for s in sequences:
        assert len(s.ids) == 4 * packing.CAPACITY
        end = 0
        for doc_id, start, length, offset in zip(s.doc_id, s.start, s.length, s.offset, strict=True):
            assert offset == end
            end += length
            found[doc_id].append((start, s.ids[4 * offset:4 * end]))
        assert set(np.frombuffer(s.ids[4 * end:], "<u4")) <= {1}
        total += end
    assert total == sum(len(encoder.encode(r[1])) // 4 for r in odd_rows)
    assert len(sequences) <= total / packing.CAPACITY * 1.05 + 1
    for doc_id, text in {r[0]: r[1] for r in odd_rows if r[0] is not None}.items():
        copies = sum(r[0] == doc_id for r in odd_rows)
        pieces = sorted(found[doc_id])
        assert b"".join(ids for _, ids in pieces[::copies]) == encoder.encode(text)
    assert packing.training_sequences(no_docs, tokenizer).isEmpty()


def test_piece_checksums_come_from_written_sequences(spark, odd_docs, odd_rows, tokenizer, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    listed = jobs.packed_sequences(spark, str(tmp_path))
    assert any("/sequences-" in file for file in listed.inputFiles())
    encoder = WordEncoder(tokenizer)
    texts = defaultdict(list)
    for row in odd_rows:
        texts[row[0]].append(encoder.encode(row[1]))
    for p in listed.collect():
        assert p.ids_crc32 in [zlib.crc32(ids[4 * p.start:4 * (p.start + p.length)]) for ids in texts[p.doc_id]]


@pytest.mark.parametrize("length", [1, 67, 128, 129, 1024, 1500, 2047, 2048, 9001])
def test_cuts_fit_their_class(length):
    pieces = packing.cut(length)
    assert sum(n for n, _ in pieces) == length and all(n * count <= packing.CAPACITY for n, count in pieces)


def test_token_codes_give_random_access():
    rng = np.random.default_rng(2)
    for n in (0, 1, 64, 65, 5000):
        ids = (rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        codes = token_store.TokenCodes(token_store.encode_ids(ids))
        assert len(codes) == n and codes.read(0, n).tolist() == ids.tolist()
        for i in rng.integers(0, n, 50) if n else []:
            assert codes[int(i)] == ids[i] and codes.read(int(i), n).tolist() == ids[i:].tolist()


def test_token_store_round_trip(spark, odd_docs, odd_rows, no_docs, tokenizer, tmp_path):
    token_store.write_store(odd_docs, tokenizer, f"{tmp_path}/store")
    rows = sorted(token_store.read_store(spark, f"{tmp_path}/store").collect(), key=lambda r: r.start)
    encoder, at = WordEncoder(tokenizer), 0
    assert [r.doc_id for r in rows] == sorted((r[0] for r in odd_rows), key=lambda i: (i is not None, i))
    texts = defaultdict(list)
    for row in odd_rows:
        texts[row[0]].append(zlib.crc32(encoder.encode(row[1])))
    for row in rows:
        assert row.start == at and zlib.crc32(row.ids) in texts[row.doc_id] and len(row.ids) == 4 * row.n_tokens
        at += row.n_tokens
    token_store.write_store(no_docs, tokenizer, f"{tmp_path}/none")
    assert token_store.read_store(spark, f"{tmp_path}/none").isEmpty()


def test_mixture_fills_sources_up_to_their_limit(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 30), "abc"[min(2, i % 9)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for table in (docs, odd_docs.drop("size")):
        sized = jobs._sized(table).checkpoint()
        plan = mixing.mixing_plan(sized)
        taken = mixing.with_repeats(sized, plan)
        assert taken.count() == table.count() and taken.where("repeats is null or size * repeats > 2 * size").isEmpty()
        total = sized.agg(F.sum("size")).first()[0]
        by_source = taken.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("repeats")).alias("taken"),
                                                F.max("size").alias("longest"), F.first("source_size").alias("n")).collect()
        assert sum(r.target for r in by_source) == pytest.approx(1.5 * total)
        assert all(abs(r.taken - r.target) <= r.longest and r.target <= 2 * r.n for r in by_source)
    assert mixing.mixing_plan(jobs._sized(no_docs)).isEmpty()


def _groups(values: list[int]) -> dict[int, int]:
    """Smallest linked value of each value, by comparing all pairs."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 3 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("paired_members", [1000, 2])
def test_close_fingerprints_are_linked(spark, paired_members):
    rng = random.Random(6)
    centres = [rng.getrandbits(62) for _ in range(12)] + [0]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(62), rng.randint(0, 4))) for c in centres for _ in range(12)} | {0})
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    links = simhash.close_pairs(prints, paired_members=paired_members)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == _groups(values)
    assert links.where("bit_count(a ^ b) > 3").isEmpty()


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(200, 260)}, 7: 7}


def test_near_duplicates_leave_one_of_each_group(odd_docs, no_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 3, 6} <= ids and not {1, 2, 4, 9} & ids
    assert simhash.drop_near_duplicates(no_docs).isEmpty()
