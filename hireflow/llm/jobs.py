"""Jobs that apply the training-data operators to the tables of a data folder."""

from __future__ import annotations

import os
import uuid
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm import (alignment, exact_copies, fingerprints, html_text, manifest, mixing, packing, quality, secret_scan, simhash,
                          token_store, toxicity, url_rules)
from hireflow.llm.ordering import map_with_next
from hireflow.operators.joins import key_filter, with_hit
from hireflow.session import ensure_checkpoint_dir
from hireflow.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEED = 17
#: Texts handed to a Python worker at once, unless one text alone is longer.
BATCH_BYTES = 16 << 20
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the data folder; the session's Python batches are limited by size, so that long texts fit in memory."""
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(table_path(root, name))


def tokenizer_definition(folder: str | None = None) -> str:
    """Text of the tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text profile and verdict per document, judged against all texts labelled as good."""
    docs = _read(spark, root, "documents")
    good = _read(spark, root, "labels").where("quality = 1").select("doc_id")
    # the filter keeps most other texts out of the shuffle; the hint gives small and large tables the same plan
    likely = with_hit(docs.select("doc_id", "text"), F.col("doc_id"), key_filter(good.select(F.col("doc_id").alias("key"))), "good")
    trusted = likely.where("good").join(good.hint("merge"), "doc_id", "left_semi")
    ratios = quality.log_ratios(quality.ngram_totals(trusted), quality.ngram_totals(docs))
    return quality.judge_quality(docs.select("doc_id", "text"), ratios).drop("text")


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each text."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    keyed = (exact_copies.with_content_key(docs)
             .select("doc_id", "content_key", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")).checkpoint())
    return exact_copies.mark_copies(keyed).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write the training sequences of all documents and list where each piece of each document lies in them."""
    docs = _read(spark, root, "documents")
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/sequences-{uuid.uuid4().hex}"
    packing.training_sequences(docs, tokenizer_definition()).write.parquet(path, compression="zstd")
    piece = F.explode(F.arrays_zip("doc_id", "start", "length", "doc_tokens", "offset"))
    ids = F.substring("ids", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    return (spark.read.parquet(path).select("sequence_id", "ids", piece.alias("p"))
                 .select("p.doc_id", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return (_read(spark, root, "pages").select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"size": mixing.word_count(F.col("text")), "draw": mixing.draw(SEED, "doc_id", "text")})


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mixture takes from each document."""
    sizes = _sized(_read(spark, root, "documents").select("doc_id", "text", "source")).drop("text").checkpoint()
    return (mixing.with_repeats(sizes, mixing.mixing_plan(sizes))
            .select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken")))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token store of all documents and list what it holds."""
    docs = _read(spark, root, "documents")
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-store-{uuid.uuid4().hex}"
    token_store.write_store(docs, tokenizer_definition(), path)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return url_rules.filter_urls(_read(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    prints = _read(spark, root, "documents").select("doc_id", simhash.fingerprint(F.col("text")).alias("fp")).checkpoint()
    return (simhash.near_duplicate_groups(prints)
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document."""
    return secret_scan.scan_secrets(_read(spark, root, "documents"))


def _held_out() -> Column:
    """Every fifth document by checksum of its id; their labels only serve to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _toxicity_model(docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(docs, _read(docs.sparkSession, root, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return (toxicity.score_toxicity(docs, _toxicity_model(docs, root))
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted"))


def _whole_row(docs: DataFrame) -> Column:
    """All columns in one, so that an operator's own columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    rows = docs.select(_whole_row(docs), "text")
    return toxicity.score_toxicity(rows, _toxicity_model(docs, root)).where("predicted = 0").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_copies.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mixture repeats them."""
    sized = _sized(docs.select(_whole_row(docs), "doc_id", "text", "source")).select("row", "source", "size", "draw")
    plan = mixing.mixing_plan(sized.select("source", "size", "draw").checkpoint())
    return (mixing.with_repeats(sized, plan).where("repeats > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences over all documents, one per row with its ids."""
    return packing.training_sequences(docs, tokenizer_definition())


def token_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    names = Path(folder or os.environ["TOKENIZER_DIR"])
    aligned = alignment.align_tokens(_read(spark, root, "documents"), (names / "byte_bpe_50k.json").read_text(encoding="utf-8"),
                                     (names / "piece_bpe_32k.model").read_bytes())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = aligned.withColumn("groups_sha256", digest).drop("groups").checkpoint()
    return (alignment.link_counts(stored).withColumn("n_links", F.col("n_groups"))  # one link where a group ends
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of each document, tried on documents of which every other one lost its line feeds."""
    fields = lambda text: manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = _read(spark, root, "documents").select("doc_id", "source", fields(F.col("text")).alias("leaf"), fields(text).alias("changed"))
    return (manifest.prove_rows(leaves.checkpoint(), "source", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


@lru_cache(maxsize=2)
def _fingerprint(text: str) -> fingerprints.Fingerprint:
    """Remembers two, as each document is first the next one, then the present one."""
    return fingerprints.Fingerprint.of(text)


def _compare_edit(doc_id: str | None, text: str, following: str) -> tuple:
    part = len(text) // 4
    edited = text[:len(text) - part] + following[:part]
    own = _fingerprint(text)
    changed = own.edit(text, edited)
    return (doc_id, len(text), sha256(edited.encode()).hexdigest(), str(own), str(changed), own.likeness(changed),
            own.likeness(_fingerprint(following)))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document before and after its last quarter gives way to the next document's beginning."""
    docs = _read(spark, root, "documents")
    schema = ("doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return map_with_next(docs, _compare_edit, schema).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
