"""Import, normalisation and catalog-maintenance jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.operators import merge, pages, postings, search
from hireflow.plans.base import out_path, publish_report, run_time, table
from hireflow.plans.search import read_search_index, store_search_index
from hireflow.sources import jsonl
from hireflow.sources.buckets import BucketTable
from hireflow.sources.schemas import JOB_CATALOG
from hireflow.sources.sinks import materialize, read_versioned, write_versioned


def _records(spark: SparkSession, root: str) -> DataFrame:
    return jsonl.records(table(spark, root, "posting_lines"))


def scan_jsonl_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """Records and rejects of the import folder; rejects are also kept as their own table."""
    scanned = materialize(jsonl.scan_jsonl_tolerant(table(spark, root, "posting_lines")))
    write_versioned(scanned.filter(~F.col("ok")).select("file_name", "line_no"),
                    out_path(spark, "tables", "posting_line_rejects"))
    return scanned


def assign_stable_ids(spark: SparkSession, root: str) -> DataFrame:
    return postings.assign_stable_ids(table(spark, root, "raw_postings"))


def repair_placeholder_ids(spark: SparkSession, root: str) -> DataFrame:
    return postings.repair_placeholder_ids(table(spark, root, "raw_postings"))


def normalize_postings(spark: SparkSession, root: str) -> DataFrame:
    return postings.normalize_postings(table(spark, root, "raw_postings"))


def normalize_scraped(spark: SparkSession, root: str) -> DataFrame:
    return postings.normalize_scraped(postings.scraper_records(_records(spark, root)))


def labeled_corpus(spark: SparkSession, root: str) -> DataFrame:
    return postings.labeled_corpus(table(spark, root, "raw_postings"))


def known_companies(spark: SparkSession, root: str) -> DataFrame:
    return postings.known_companies(table(spark, root, "job_catalog"), _records(spark, root))


def scraped_first_write(spark: SparkSession, root: str) -> DataFrame:
    """First record per (company_id, company_url) saved; the saved/skipped counts are reported."""
    saved, counts = postings.scraped_first_write(_records(spark, root))
    publish_report(spark, counts, "scraped_first_write_counts")
    return saved


def company_registry_upsert(spark: SparkSession, root: str) -> DataFrame:
    return postings.company_registry_upsert(_records(spark, root))


def compose_search_text(spark: SparkSession, root: str) -> DataFrame:
    return postings.compose_search_text(table(spark, root, "job_catalog"))


def merge_postings(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Upsert normalised postings into the catalog and write the result as a new catalog version."""
    as_of = as_of or run_time()
    merged = merge.merge_postings(table(spark, root, "job_catalog"),
                                  postings.normalize_postings(table(spark, root, "raw_postings")), as_of)
    target = out_path(spark, "tables", "job_catalog")
    write_versioned(merged, target)
    return read_versioned(spark, target, schema=JOB_CATALOG)


def merge_survey_patch(spark: SparkSession, root: str) -> DataFrame:
    return merge.merge_survey_patch(table(spark, root, "surveys"), table(spark, root, "survey_patches"))


def merge_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Add detail reads to view counts and write the catalog as a new version."""
    reads = table(spark, root, "behavior_events").filter(F.col("event_type") == "job_detail_view")
    updated = merge.merge_view_counts(table(spark, root, "job_catalog"), reads)
    target = out_path(spark, "tables", "job_catalog_views")
    write_versioned(updated, target)
    return read_versioned(spark, target).select("id", "view_count")


_RECORD_ORDER = ["file_name", "line_no", "elem"]


def _import_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the import folder's ``.jsonl`` files with their dialect."""
    recs = jsonl.records(table(spark, root, "posting_lines").filter(F.col("file_name").endswith(".jsonl")))
    return materialize(recs.withColumn("scraper", postings.is_scraper_record(F.col("file_name"), F.col("value"))))


def _normalized(recs: DataFrame) -> DataFrame:
    """Titled records of both dialects in the catalog shape; ``scraper`` tells them apart."""
    nested = postings.normalize_posting_records(recs.filter(~F.col("scraper")))
    scraped = postings.normalize_scraped(recs.filter("scraper")).filter(F.col("title").isNotNull())
    return materialize(nested.withColumn("scraper", F.lit(False)).unionByName(scraped.withColumn("scraper", F.lit(True))))


def _merged_catalog(spark: SparkSession, root: str, normalized: DataFrame, as_of: dt.datetime) -> DataFrame:
    return merge.merge_postings(table(spark, root, "job_catalog"), normalized.drop("scraper"), as_of, order=_RECORD_ORDER)


def _for_index(normalized: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The rows that an import puts into the search index: the last nested record of each id."""
    nested = normalized.filter(~F.col("scraper")).drop("scraper")
    last = merge.last_per_key(nested, ["id"], _RECORD_ORDER).drop(*_RECORD_ORDER)
    return materialize(postings.stamp_catalog(last, as_of))


def _import_counts(spark: SparkSession, root: str, recs: DataFrame) -> DataFrame:
    """One row (files, parsed, imported, skipped) over the import folder's records."""
    v = F.col("value")
    title = F.when(F.col("scraper"), postings.scraped_title(v)).otherwise(postings.posting_title_from_record(v))
    files = table(spark, root, "posting_lines").filter(F.col("file_name").endswith(".jsonl"))
    return materialize(files.agg(F.count_distinct("file_name").alias("files"))
                       .crossJoin(recs.agg(F.count_if(title.isNotNull()).alias("parsed"),
                                           F.count_if(title.isNull()).alias("skipped")))
                       .select("files", "parsed", F.col("parsed").alias("imported"), "skipped"))


def posting_import_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Import every JSON-lines file: normalise by dialect, upsert into the catalog, index, count.

    Returns one row (files, parsed, imported, skipped).  An import folder
    without records leaves the catalog untouched.
    """
    as_of = as_of or run_time()
    recs = _import_records(spark, root)
    counts = _import_counts(spark, root, recs)
    if counts.first()["parsed"] == 0:
        return counts
    normalized = _normalized(recs)
    write_versioned(_merged_catalog(spark, root, normalized, as_of), out_path(spark, "tables", "job_catalog"))
    store_search_index(spark, _for_index(normalized, as_of))
    return counts


_SERVICE_INDEX = "service_index"


def _load_service_index(spark: SparkSession, root: str, normalized: DataFrame, as_of: dt.datetime) -> None:
    """Index the catalog from scratch, then let the import update that index."""
    store_search_index(spark, table(spark, root, "job_catalog"), _SERVICE_INDEX, empty=True)
    store_search_index(spark, _for_index(normalized, as_of), _SERVICE_INDEX)


def stored_index_search(spark: SparkSession, root: str) -> DataFrame:
    """Run the search service once: index the catalog, import postings into the index, answer keyword requests from it."""
    _load_service_index(spark, root, _normalized(_import_records(spark, root)), run_time())
    documents, terms = read_search_index(spark, _SERVICE_INDEX)
    return search.keyword_search(table(spark, root, "search_requests"), documents, terms)


def catalog_index_drift(spark: SparkSession, root: str) -> DataFrame:
    """Postings on which the catalog and the search index disagree after an import into both."""
    as_of = run_time()
    normalized = _normalized(_import_records(spark, root))
    _load_service_index(spark, root, normalized, as_of)
    documents, _ = read_search_index(spark, _SERVICE_INDEX)
    return search.index_drift(_merged_catalog(spark, root, normalized, as_of), documents)


def live_catalog_run(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """A day of the live catalog: upload postings, import the folder, then count detail views.

    Each change reads the version that the one before stored, and rewrites
    only the buckets whose postings it touches.
    """
    as_of = as_of or run_time()
    catalog = BucketTable(spark, out_path(spark, "tables", "live_catalog"), "id")
    version = catalog.replace(table(spark, root, "job_catalog").withColumn("view_count", F.col("view_count").cast("long")))

    uploaded = materialize(postings.normalize_postings(table(spark, root, "raw_postings")))
    version = catalog.change(uploaded, lambda old: merge.merge_postings(old, uploaded, as_of), version)

    recs = _import_records(spark, root)
    publish_report(spark, _import_counts(spark, root, recs), "live_catalog_import")
    imported = _normalized(recs).drop("scraper")
    version = catalog.change(imported, lambda old: merge.merge_postings(old, imported, as_of, order=_RECORD_ORDER), version)

    reads = table(spark, root, "behavior_events").filter(F.col("event_type") == "job_detail_view").select("job_id")
    read_ids = reads.select(F.col("job_id").alias("id")).distinct()
    version = catalog.change(read_ids, lambda old: merge.merge_view_counts(old, reads), version)
    return catalog.read(version)


def career_crawl_run(spark: SparkSession, root: str) -> DataFrame:
    """From each company's career page to its posting pages; postings that aren't saved yet are appended.

    Also kept are the companies with their career pages, the counts of saved
    and skipped postings, and the number of stored postings per company.
    """
    companies, found = pages.crawl_postings(table(spark, root, "fetched_pages"))
    found = materialize(found)
    write_versioned(companies, out_path(spark, "tables", "career_companies"))
    target = out_path(spark, "tables", "career_postings")
    saved = read_versioned(spark, target, schema=found.schema)
    key = ["company_id", "company_url"]
    fresh = found if saved is None else found.join(saved.select(key), key, "left_anti")
    stored = write_versioned(fresh if saved is None else saved.unionByName(fresh), target)
    publish_report(spark, found.agg(F.count(F.lit(1)).alias("found")).crossJoin(fresh.agg(F.count(F.lit(1)).alias("saved")))
                   .select("saved", (F.col("found") - F.col("saved")).alias("skipped")), "career_crawl_counts")
    publish_report(spark, spark.read.parquet(stored).groupBy("company_id").agg(F.count(F.lit(1)).alias("postings")), "career_postings_per_company")
    return found


def import_folder_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON-lines files, store its records and rejected lines, and report per file."""
    lines = jsonl.read_numbered_lines(spark, folder)
    scanned = materialize(jsonl.scan_jsonl_tolerant(lines))
    write_versioned(scanned.where("ok").drop("ok"), out_path(spark, "tables", "import_records"))
    write_versioned(scanned.where("NOT ok").select("file_name", "line_no"), out_path(spark, "tables", "import_rejects"))
    return jsonl.file_report(lines, scanned)
