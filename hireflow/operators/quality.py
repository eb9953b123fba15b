"""Validation, conformance and data-quality audits of the event and vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.functions.timeparse import iso_timestamp_valid
from hireflow.operators.common import APPLY, BOOKMARK, VIEW
from hireflow.sources.tables import EmptyInputError

# ---------------------------------------------------------------- input gate


def input_gate(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Files and rows per nightly input with an 'ok' / 'empty' status."""
    ev = events.agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("events").alias("input"), F.lit(1).cast("long").alias("files"), "rows")
    po = postings.agg(F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("postings").alias("input"), "files", "rows")
    both = ev.unionByName(po)
    return both.withColumn("status", F.when(F.col("rows") > 0, "ok").otherwise("empty"))


def enforce_gate(gate: DataFrame) -> None:
    """Raise when any gated input is empty (reads only the small gate result)."""
    empty = [r["input"] for r in gate.filter(F.col("status") != "ok").select("input").collect()]
    if empty:
        raise EmptyInputError(f"input gate failed: no rows in {', '.join(empty)}")


INPUT_GATE_SQL = """
SELECT 'events' AS input, CAST(1 AS BIGINT) AS files, COUNT(*) AS rows,
       CASE WHEN COUNT(*) > 0 THEN 'ok' ELSE 'empty' END AS status FROM behavior_events
UNION ALL
SELECT 'postings', COUNT(DISTINCT source_file), COUNT(*),
       CASE WHEN COUNT(*) > 0 THEN 'ok' ELSE 'empty' END FROM raw_postings
"""

# ------------------------------------------------------- envelope validation

REQUIRED_FIELDS = ["event_id", "timestamp", "session_id", "user_id", "event_type"]


def validate_envelopes(logs: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Per-row verdict and reasons; every input row is kept.

    Required fields must be non-NULL (empty strings pass) and the timestamp
    must be ISO-8601 naming a real date and time.  Extra fields never cause a
    rejection.  Adds ``valid`` and ``reasons`` to all input columns.
    """
    req = required or REQUIRED_FIELDS
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in req]
    if "timestamp" in logs.columns:
        checks.append(F.when(F.col("timestamp").isNotNull() & ~iso_timestamp_valid(F.col("timestamp")),
                             F.lit("bad_timestamp")))
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return logs.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def validate_events(logs: DataFrame) -> DataFrame:
    """Verdict per ingest row plus whether its whole bulk batch is valid.

    Batch validity is a partial aggregate per batch joined back, so a large
    batch never has to sit in one task.
    """
    checked = validate_envelopes(logs)
    per_batch = checked.groupBy(F.col("batch_id").alias("b_id")) \
        .agg(F.bool_and("valid").alias("batch_valid"))
    return (checked.join(per_batch, F.col("batch_id").eqNullSafe(F.col("b_id")), "left")
            .select("batch_id", "event_id", "ingested_at", "valid", "reasons", "batch_valid"))


# ------------------------------------------------------ activity event types

ALLOWED_ACTIVITY_TYPES = ["job_detail_view", "bookmark", "apply_click", "search_job",
                          "analyze_document", "view_feedback", "submit_survey"]


def validate_event_types(activity: DataFrame) -> DataFrame:
    """Activity-log rows with ``accepted`` = event type is one of the seven allowed values."""
    accepted = F.coalesce(F.col("event_type").isin(ALLOWED_ACTIVITY_TYPES), F.lit(False))
    return activity.select("id", "user_id", "event_type", "job_id", "created_at",
                           accepted.alias("accepted"))


VALIDATE_EVENT_TYPES_SQL = """
SELECT id, user_id, event_type, job_id, created_at,
       COALESCE(event_type IN ('job_detail_view', 'bookmark', 'apply_click', 'search_job',
                               'analyze_document', 'view_feedback', 'submit_survey'), false) AS accepted
FROM activity_logs
"""

# ------------------------------------------------------------- conformance

CANONICAL_COLUMNS = ["event_id", "view_id", "event_type", "user_id", "job_id", "is_ai_recommended",
                     "match_score", "region", "category", "session_duration", "timestamp"]


def conform_events(behavior: DataFrame, sessions: DataFrame, activity: DataFrame) -> DataFrame:
    """The three event dialects in the canonical schema, tagged by source; repeats kept."""
    b = behavior.select(F.lit("behavior").alias("source"), *CANONICAL_COLUMNS)
    s = sessions.select(
        F.lit("session").alias("source"), "event_id", F.lit(None).cast("string").alias("view_id"),
        "event_type", "user_id", "job_id", "is_ai_recommended", "match_score",
        F.col("region_sido").alias("region"), F.lit(None).cast("string").alias("category"),
        F.col("time_on_page_sec").alias("session_duration"), "timestamp")
    a = activity.select(
        F.lit("activity").alias("source"), F.col("id").alias("event_id"),
        F.lit(None).cast("string").alias("view_id"), "event_type", "user_id", "job_id",
        "is_ai_recommended", "match_score", F.col("region_sido").alias("region"),
        F.lit(None).cast("string").alias("category"),
        F.coalesce("session_duration", "time_on_page_sec").alias("session_duration"),
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"))
    return b.unionByName(s).unionByName(a)


CONFORM_EVENTS_SQL = """
SELECT 'behavior' AS source, event_id, view_id, event_type, user_id, job_id, is_ai_recommended,
       match_score, region, category, session_duration, "timestamp" FROM behavior_events
UNION ALL
SELECT 'session', event_id, NULL, event_type, user_id, job_id, is_ai_recommended, match_score,
       region_sido, NULL, time_on_page_sec, "timestamp" FROM session_logs
UNION ALL
SELECT 'activity', id, NULL, event_type, user_id, job_id, is_ai_recommended, match_score,
       region_sido, NULL, COALESCE(session_duration, time_on_page_sec),
       strftime(created_at, '%Y-%m-%dT%H:%M:%S') FROM activity_logs
"""

# ------------------------------------------------------------ funnel audits


def funnel_integrity(events: DataFrame) -> DataFrame:
    """One row auditing view links: missing ids, duplicate views, orphans, multi-apply views.

    One grouped pass over ``view_id`` (partial aggregation absorbs the NULL
    group and any hot id), then a global sum over the per-id rows.
    """
    vid = F.col("view_id")
    et = F.col("event_type")
    key = F.when(vid.isNotNull() & (vid != ""), vid)
    per = (events.groupBy(key.alias("k"))
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(et == VIEW).alias("views"),
                F.count_if(et.isin(BOOKMARK, APPLY)).alias("follow"),
                F.count_if(et == APPLY).alias("applies")))
    k = F.col("k")
    return per.agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("missing_view_id"),
        (F.coalesce(F.sum(F.when(k.isNotNull(), F.col("views"))), F.lit(0))
         - F.count_if(k.isNotNull() & (F.col("views") > 0))).cast("long").alias("duplicate_views"),
        F.coalesce(F.sum(F.when(k.isNotNull() & (F.col("views") == 0), F.col("follow"))), F.lit(0))
        .cast("long").alias("orphan_followons"),
        F.count_if(k.isNotNull() & (F.col("applies") >= 2)).alias("multi_apply_views"))


FUNNEL_INTEGRITY_SQL = """
WITH e AS (SELECT *, CASE WHEN view_id IS NOT NULL AND view_id <> '' THEN view_id END AS k FROM behavior_events),
per AS (SELECT k, COUNT(*) AS n, COUNT(*) FILTER (WHERE event_type = 'job_detail_view') AS views,
               COUNT(*) FILTER (WHERE event_type IN ('bookmark', 'apply_click')) AS follow,
               COUNT(*) FILTER (WHERE event_type = 'apply_click') AS applies
        FROM e GROUP BY k)
SELECT CAST(SUM(n) AS BIGINT) AS events,
       CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS missing_view_id,
       CAST(COALESCE(SUM(views) FILTER (WHERE k IS NOT NULL), 0)
            - COUNT(*) FILTER (WHERE k IS NOT NULL AND views > 0) AS BIGINT) AS duplicate_views,
       CAST(COALESCE(SUM(follow) FILTER (WHERE k IS NOT NULL AND views = 0), 0) AS BIGINT) AS orphan_followons,
       CAST(COUNT(*) FILTER (WHERE k IS NOT NULL AND applies >= 2) AS BIGINT) AS multi_apply_views
FROM per
"""


def join_fanout_audit(events: DataFrame) -> DataFrame:
    """Row counts of linking views to applications by view_id versus by (user, posting).

    Both sides are pre-aggregated to one row per key before joining, so the
    join never multiplies raw rows.
    """
    et = F.col("event_type")
    views = events.filter(et == VIEW)
    applies = events.filter(et == APPLY)
    by_vid_views = views.groupBy("view_id").agg(F.count(F.lit(1)).alias("nv"))
    apply_vids = applies.filter(F.col("view_id").isNotNull()).select("view_id").distinct() \
        .withColumn("hit", F.lit(1))
    rows_by_view_id = by_vid_views.join(apply_vids, "view_id", "left").agg(F.sum("nv").alias("x"))
    v_uj = views.groupBy("user_id", "job_id").agg(F.count(F.lit(1)).alias("nv"))
    a_uj = applies.filter(F.col("job_id").isNotNull() & F.col("user_id").isNotNull()) \
        .groupBy("user_id", "job_id").agg(F.count(F.lit(1)).alias("na"))
    rows_by_uj = (v_uj.join(a_uj, ["user_id", "job_id"], "left")
                  .agg(F.sum(F.col("nv") * F.greatest(F.lit(1), F.coalesce("na", F.lit(0))))
                       .alias("y")))
    n_views = views.agg(F.count(F.lit(1)).alias("views"))
    return (n_views.crossJoin(rows_by_view_id).crossJoin(rows_by_uj)
            .select("views", F.coalesce("x", F.lit(0)).cast("long").alias("rows_by_view_id"),
                    F.coalesce("y", F.lit(0)).cast("long").alias("rows_by_user_job"))
            .withColumn("fanout_rows", F.col("rows_by_user_job") - F.col("views")))


JOIN_FANOUT_AUDIT_SQL = """
WITH v AS (SELECT * FROM behavior_events WHERE event_type = 'job_detail_view'),
a AS (SELECT * FROM behavior_events WHERE event_type = 'apply_click'),
vu AS (SELECT user_id, job_id, COUNT(*) AS nv FROM v GROUP BY 1, 2),
au AS (SELECT user_id, job_id, COUNT(*) AS na FROM a WHERE job_id IS NOT NULL GROUP BY 1, 2),
x AS (SELECT SUM(nv * GREATEST(1, COALESCE(na, 0))) AS y FROM vu LEFT JOIN au USING (user_id, job_id))
SELECT (SELECT COUNT(*) FROM v) AS views, (SELECT COUNT(*) FROM v) AS rows_by_view_id,
       CAST(y AS BIGINT) AS rows_by_user_job, CAST(y - (SELECT COUNT(*) FROM v) AS BIGINT) AS fanout_rows
FROM x
"""

# Designed funnel rates per AI flag: bookmarks per view and applications per bookmark.
EXPECTED_RATES = {True: (0.20, 0.35), False: (0.12, 0.20)}
BOOKMARK_TOLERANCE = 0.03
APPLY_TOLERANCE = 0.05


def conversion_drift(events: DataFrame) -> DataFrame:
    """Funnel rates of AI and normal rows against the designed rates."""
    spark = events.sparkSession
    et = F.col("event_type")
    agg = (events.filter(F.col("is_ai_recommended").isNotNull())
           .groupBy("is_ai_recommended")
           .agg(F.count_if(et == VIEW).alias("views"), F.count_if(et == BOOKMARK).alias("bookmarks"),
                F.count_if(et == APPLY).alias("applies")))
    expected = spark.createDataFrame([(k, v[0], v[1]) for k, v in EXPECTED_RATES.items()],
                                     "is_ai_recommended BOOLEAN, exp_bookmark DOUBLE, exp_apply DOUBLE")
    j = F.broadcast(expected).join(agg, "is_ai_recommended", "left")
    views = F.coalesce("views", F.lit(0)).cast("long")
    bms = F.coalesce("bookmarks", F.lit(0)).cast("long")
    aps = F.coalesce("applies", F.lit(0)).cast("long")
    br = F.try_divide(bms.cast("double"), F.when(views > 0, views))
    ab = F.try_divide(aps.cast("double"), F.when(bms > 0, bms))
    return (j.select("is_ai_recommended", views.alias("views"), bms.alias("bookmarks"),
                     aps.alias("applies"), br.alias("bookmark_rate"), ab.alias("apply_given_bookmark"),
                     "exp_bookmark", "exp_apply")
            .select("*",
                    F.coalesce((F.col("views") > 0)
                               & (F.abs(F.col("bookmark_rate") - F.col("exp_bookmark")) < BOOKMARK_TOLERANCE),
                               F.lit(False)).alias("bookmark_ok"),
                    ((F.col("bookmarks") == 0)
                     | F.coalesce(F.abs(F.col("apply_given_bookmark") - F.col("exp_apply")) < APPLY_TOLERANCE,
                                  F.lit(False))).alias("apply_ok"))
            .drop("exp_bookmark", "exp_apply")
            .orderBy(F.col("is_ai_recommended").desc()))


CONVERSION_DRIFT_SQL = """
WITH e(is_ai_recommended, eb, ea) AS (VALUES (true, 0.20, 0.35), (false, 0.12, 0.20)),
g AS (SELECT is_ai_recommended,
             COUNT(*) FILTER (WHERE event_type = 'job_detail_view') AS views,
             COUNT(*) FILTER (WHERE event_type = 'bookmark') AS bookmarks,
             COUNT(*) FILTER (WHERE event_type = 'apply_click') AS applies
      FROM behavior_events WHERE is_ai_recommended IS NOT NULL GROUP BY 1),
r AS (SELECT e.is_ai_recommended, COALESCE(views, 0) AS views, COALESCE(bookmarks, 0) AS bookmarks,
             COALESCE(applies, 0) AS applies, eb, ea
      FROM e LEFT JOIN g USING (is_ai_recommended))
SELECT is_ai_recommended, views, bookmarks, applies,
       CASE WHEN views > 0 THEN bookmarks::DOUBLE / views END AS bookmark_rate,
       CASE WHEN bookmarks > 0 THEN applies::DOUBLE / bookmarks END AS apply_given_bookmark,
       COALESCE(views > 0 AND abs(bookmarks::DOUBLE / NULLIF(views, 0) - eb) < 0.03, false) AS bookmark_ok,
       (bookmarks = 0 OR COALESCE(abs(applies::DOUBLE / NULLIF(bookmarks, 0) - ea) < 0.05, false)) AS apply_ok
FROM r ORDER BY is_ai_recommended DESC
"""

# --------------------------------------------------------- vector coverage

VECTOR_DIM = 64


def embedding_coverage(catalog: DataFrame, vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Per embedding model: corpus size and how many postings have a stored vector."""
    jobs = vectors.filter(F.col("owner_type") == "job")
    ids = catalog.select(F.col("id").alias("owner_id"), F.lit(True).alias("in_catalog")).distinct()
    emb = F.col("embedding")
    tagged = jobs.join(ids, "owner_id", "left")
    per_model = tagged.groupBy("model_id").agg(
        F.count_if(emb.isNull()).alias("null_vectors"),
        F.count_if(emb.isNotNull() & F.forall(emb, lambda x: x == 0)).alias("zero_vectors"),
        F.count_if(emb.isNotNull() & (F.size(emb) != dim)).alias("wrong_length"),
        F.count_if(F.col("in_catalog").isNull()).alias("orphan_vectors"))
    covered = (tagged.filter(F.col("in_catalog") & emb.isNotNull())
               .select("model_id", "owner_id").distinct()
               .groupBy("model_id").agg(F.count(F.lit(1)).alias("with_vector")))
    models = vectors.select("model_id").distinct()
    corpus = catalog.agg(F.count(F.lit(1)).alias("corpus_size"))
    return (models.join(per_model, "model_id", "left").join(covered, "model_id", "left")
            .crossJoin(corpus)
            .select("model_id", "corpus_size",
                    F.coalesce("with_vector", F.lit(0)).cast("long").alias("with_vector"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ["null_vectors", "zero_vectors", "wrong_length", "orphan_vectors"]])
            .orderBy("model_id"))


EMBEDDING_COVERAGE_SQL = """
WITH j AS (SELECT * FROM text_vectors WHERE owner_type = 'job'),
m AS (SELECT DISTINCT model_id FROM text_vectors),
c AS (SELECT COUNT(*) AS corpus_size FROM job_catalog),
w AS (SELECT model_id, COUNT(DISTINCT owner_id) AS with_vector FROM j
      WHERE embedding IS NOT NULL AND owner_id IN (SELECT id FROM job_catalog) GROUP BY 1),
s AS (SELECT model_id,
             COUNT(*) FILTER (WHERE embedding IS NULL) AS null_vectors,
             COUNT(*) FILTER (WHERE embedding IS NOT NULL AND list_bool_and(list_transform(embedding, lambda x: x = 0))) AS zero_vectors,
             COUNT(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> 64) AS wrong_length,
             COUNT(*) FILTER (WHERE owner_id NOT IN (SELECT id FROM job_catalog)) AS orphan_vectors
      FROM j GROUP BY 1)
SELECT m.model_id, c.corpus_size, CAST(COALESCE(w.with_vector, 0) AS BIGINT) AS with_vector,
       CAST(COALESCE(null_vectors, 0) AS BIGINT) AS null_vectors, CAST(COALESCE(zero_vectors, 0) AS BIGINT) AS zero_vectors,
       CAST(COALESCE(wrong_length, 0) AS BIGINT) AS wrong_length, CAST(COALESCE(orphan_vectors, 0) AS BIGINT) AS orphan_vectors
FROM m CROSS JOIN c LEFT JOIN w USING (model_id) LEFT JOIN s USING (model_id) ORDER BY 1
"""

# ------------------------------------------------------------ event table


def with_event_date(events: DataFrame) -> DataFrame:
    """Adds ``event_date``: the first 10 characters of the text when they form a real date."""
    head = F.substring("timestamp", 1, 10)
    date = F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    return events.withColumn("event_date", date)


EVENTS_TABLE_LOAD_SQL = """
SELECT *, CASE WHEN regexp_full_match(substr("timestamp", 1, 10), '\\d{4}-\\d{2}-\\d{2}')
               THEN TRY_CAST(substr("timestamp", 1, 10) AS DATE) END AS event_date
FROM behavior_events
"""


EVENTS_JSONL_ROUNDTRIP_SQL = "SELECT * FROM behavior_events"
