"""One declared schema per entity.

Readers always pass these to ``spark.read`` so that no job infers a schema
(inference scans the input once more and drifts with the data).
"""

BEHAVIOR_EVENTS = (
    "event_id STRING, view_id STRING, event_type STRING, user_id STRING, job_id STRING, "
    "is_ai_recommended BOOLEAN, match_score DOUBLE, region STRING, category STRING, "
    "session_duration INT, timestamp STRING"
)

SESSION_LOGS = (
    "event_id STRING, timestamp STRING, session_id STRING, user_id STRING, event_type STRING, "
    "job_id STRING, device_type STRING, region_sido STRING, region_detail STRING, utm_source STRING, "
    "keyword STRING, result_count INT, "
    "filters STRUCT<location: STRING, career_level: STRING, salary_min: INT>, "
    "recommended_jobs ARRAY<STRUCT<job_id: STRING, match_score: DOUBLE, rank: INT>>, "
    "model_version STRING, recommendation_basis ARRAY<STRING>, is_ai_recommended BOOLEAN, "
    "rank INT, match_score DOUBLE, time_on_page_sec INT, apply_method STRING, "
    "batch_id BIGINT, ingested_at TIMESTAMP_NTZ"
)

ACTIVITY_LOGS = (
    "id STRING, user_id STRING, event_type STRING, job_id STRING, is_ai_recommended BOOLEAN, "
    "match_score DOUBLE, region_sido STRING, time_on_page_sec INT, session_id STRING, "
    "session_duration INT, target_type STRING, target_id STRING, meta STRING, created_at TIMESTAMP_NTZ"
)

RAW_POSTINGS = (
    "job_id STRING, status STRING, always_open BOOLEAN, "
    "company STRUCT<id: STRING, name: STRING, industry: STRUCT<large: STRING, mid: STRING>, "
    "size: STRING, employee_count: INT>, "
    "position STRUCT<title: STRING, job_category: STRUCT<large: STRING, mid: STRING, small: STRING>, "
    "career: STRUCT<type: STRING, min_year: INT, max_year: INT>, "
    "education: STRUCT<type: STRING, required: BOOLEAN>, headcount: INT, work_type: STRING>, "
    "work_condition STRUCT<location: STRUCT<sido: STRING, sigungu: STRING, address: STRING>, "
    "salary: STRUCT<type: STRING, min: BIGINT, max: BIGINT, negotiable: BOOLEAN, unit: STRING>, "
    "work_hours: STRING>, "
    "skills ARRAY<STRING>, "
    "detail STRUCT<main_tasks: ARRAY<STRING>, requirements: ARRAY<STRING>, preferred: ARRAY<STRING>, "
    "talent: ARRAY<STRING>, benefits: ARRAY<STRING>>, "
    "apply STRUCT<method: STRING, document: ARRAY<STRING>>, "
    "recruitment_process STRUCT<total_steps: INT, "
    "steps: ARRAY<STRUCT<step: INT, name: STRING, description: STRING, duration: STRING>>, notice: STRING>, "
    "ai_recommendation STRUCT<is_recommended: BOOLEAN, match_score: DOUBLE>, "
    "stats STRUCT<view_count: INT, apply_count: INT, bookmark_count: INT>, "
    "dates STRUCT<posted_at: STRING, deadline: STRING, updated_at: STRING>, "
    "source_file STRING, site STRING, file_category STRING, line_no INT"
)

POSTING_LINES = "file_name STRING, line_no INT, line STRING"

JOB_CATALOG = (
    "id STRING, title STRING, company STRING, location STRING, job_type STRING, occupation STRING, "
    "career_type STRING, education STRING, salary STRING, description STRING, requirements STRING, "
    "preferred STRING, benefits STRING, process STRING, deadline STRING, source STRING, url STRING, "
    "view_count INT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

CATALOG_COLUMNS = [
    "id", "title", "company", "location", "job_type", "occupation", "career_type", "education",
    "salary", "description", "requirements", "preferred", "benefits", "process", "deadline",
    "source", "url", "view_count", "created_at", "updated_at",
]

TEXT_VECTORS = (
    "vector_id BIGINT, owner_type STRING, owner_id STRING, model_id STRING, embedding ARRAY<FLOAT>"
)

SURVEY_FIELDS = [
    "job_type", "region", "occupation", "career_type", "education", "university", "major",
    "career_years", "company_name",
]

SURVEYS = (
    "id STRING, user_id STRING, job_type STRING, region STRING, occupation STRING, "
    "career_type STRING, education STRING, university STRING, major STRING, career_years INT, "
    "company_name STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

SURVEY_PATCHES = (
    "patch_id BIGINT, user_id STRING, job_type STRING, region STRING, occupation STRING, "
    "career_type STRING, education STRING, university STRING, major STRING, career_years INT, "
    "company_name STRING, submitted_at TIMESTAMP_NTZ"
)

CAREER_DOCUMENTS = (
    "id STRING, user_id STRING, type STRING, title STRING, original_text STRING, ai_summary STRING, "
    "total_score DOUBLE, file_url STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

MODEL_REPLIES = (
    "reply_id BIGINT, task STRING, ref_id STRING, request_id BIGINT, model_version STRING, "
    "raw_text STRING, elapsed_ms INT, created_at TIMESTAMP_NTZ"
)

SEARCH_REQUESTS = (
    "request_id BIGINT, user_id STRING, kind STRING, keyword STRING, location STRING, "
    "job_type STRING, career_type STRING, education STRING, job_id STRING, page INT, size INT, "
    "k INT, gold_category STRING, history ARRAY<STRUCT<role: STRING, content: STRING>>, "
    "requested_at TIMESTAMP_NTZ"
)

PAGES = "page_id BIGINT, url STRING, html STRING"

FETCHED_PAGES = (
    "page_id BIGINT, company_id BIGINT, company_name STRING, url STRING, html STRING, "
    "model_reply STRING, fetched_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    "behavior_events": BEHAVIOR_EVENTS,
    "session_logs": SESSION_LOGS,
    "activity_logs": ACTIVITY_LOGS,
    "raw_postings": RAW_POSTINGS,
    "posting_lines": POSTING_LINES,
    "job_catalog": JOB_CATALOG,
    "text_vectors": TEXT_VECTORS,
    "surveys": SURVEYS,
    "survey_patches": SURVEY_PATCHES,
    "career_documents": CAREER_DOCUMENTS,
    "model_replies": MODEL_REPLIES,
    "search_requests": SEARCH_REQUESTS,
    "pages": PAGES,
    "fetched_pages": FETCHED_PAGES,
}
