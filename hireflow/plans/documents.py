"""Career-document, model-reply and chat-assembly jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hireflow.operators import documents, pages
from hireflow.plans.base import out_path, table
from hireflow.sources.sinks import materialize, write_versioned


def latest_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.latest_documents(table(spark, root, "career_documents"))


def document_prompts(spark: SparkSession, root: str) -> DataFrame:
    return documents.document_prompts(table(spark, root, "career_documents"), table(spark, root, "surveys"))


def document_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Split review replies; document, score and feedback rows are written as three tables."""
    result = materialize(documents.document_assessments(table(spark, root, "career_documents"),
                                                        table(spark, root, "model_replies")))
    docs, scores, feedbacks = documents.assessment_tables(result)
    write_versioned(docs, out_path(spark, "tables", "documents_assessed"))
    write_versioned(scores, out_path(spark, "tables", "document_scores"))
    write_versioned(feedbacks, out_path(spark, "tables", "ai_feedback"))
    return result


def document_details(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "career_documents")
    return documents.document_details(docs, documents.document_assessments(docs, table(spark, root, "model_replies")))


def salvage_json_replies(spark: SparkSession, root: str) -> DataFrame:
    return documents.salvage_json_replies(table(spark, root, "model_replies"))


def extract_page_fields(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_page_fields(table(spark, root, "model_replies"))


def rag_retrieve(spark: SparkSession, root: str) -> DataFrame:
    return documents.rag_retrieve(table(spark, root, "search_requests"), table(spark, root, "job_catalog"))


def rag_context(spark: SparkSession, root: str) -> DataFrame:
    requests = table(spark, root, "search_requests")
    catalog = table(spark, root, "job_catalog")
    retrieved = documents.rag_retrieve(requests, catalog)
    return documents.rag_context(requests, retrieved, catalog)


def rag_messages(spark: SparkSession, root: str,
                 complete: Callable[[list[list[dict]]], list[str]] | None = None) -> DataFrame:
    """Chat messages per request; with a chat model, its answers are stored with the source ids."""
    requests = table(spark, root, "search_requests")
    catalog = table(spark, root, "job_catalog")
    ctx = documents.rag_context(requests, documents.rag_retrieve(requests, catalog), catalog)
    msgs = materialize(documents.rag_messages(requests, ctx))
    if complete is not None:
        write_versioned(documents.answer_with_model(msgs, complete), out_path(spark, "tables", "chat_answers"))
    return msgs.select("request_id", "messages")


#: Pages handed to a Python worker at once, in bytes, unless one page alone is longer.
PAGE_BATCH_BYTES = 8 << 20


def _pages(spark: SparkSession, root: str) -> DataFrame:
    """The fetched pages; the session's Python batches are limited by size, so that workers stay small."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PAGE_BATCH_BYTES))
    return table(spark, root, "pages")


def page_visible_text(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_visible_text(_pages(spark, root))


def page_job_links(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_job_links(_pages(spark, root))
