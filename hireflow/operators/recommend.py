"""Similarity and recommendation jobs over stored vectors and the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hireflow.functions import variant as V
from hireflow.functions.ids import md5_uuid
from hireflow.functions.numeric import round_half_up
from hireflow.operators.joins import merge_newest, newest_matches
from hireflow.operators.search import _max_position, ilike_contains
from hireflow.sources.sinks import materialize
from hireflow.operators.vectors import (DEFAULT_MODEL, cosine_topk, cosine_topk_approx, score6,
                                        usable_vectors)


def posting_vectors(catalog: DataFrame, vectors: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """(iid, vec) of catalog postings with a usable job vector of the model."""
    ids = catalog.select(F.col("id").alias("owner_id"))
    return (usable_vectors(vectors, "job", model).join(ids, "owner_id", "left_semi")
            .select(F.col("owner_id").alias("iid"), F.col("embedding").alias("vec")))


def _related_rows(top: DataFrame) -> DataFrame:
    kept = top.filter(F.col("score") > 0)
    return kept.select(
        md5_uuid(F.concat(F.lit("rel::"), F.col("qid"), F.lit("::"), F.col("iid"))).alias("id"),
        F.col("qid").alias("job_id"), F.col("iid").alias("related_job_id"),
        F.col("rank").cast("int").alias("rank"), score6(F.col("score")).alias("similarity_score"))


def related_postings(catalog: DataFrame, vectors: DataFrame, k: int = 5,
                     model: str = DEFAULT_MODEL) -> DataFrame:
    """Exact top-k most similar other postings per posting, positive cosines only."""
    items = posting_vectors(catalog, vectors, model)
    top = cosine_topk(items.select(F.col("iid").alias("qid"), "vec"), items, k, exclude_self=True)
    return _related_rows(top)


def related_postings_approx(catalog: DataFrame, vectors: DataFrame, k: int = 5,
                            model: str = DEFAULT_MODEL) -> DataFrame:
    """Approximate related postings: searched in the cells nearest to each posting."""
    items = posting_vectors(catalog, vectors, model)
    top = cosine_topk_approx(items.select(F.col("iid").alias("qid"), "vec"), items, k, exclude_self=True)
    return _related_rows(top)


def survey_matches(surveys: DataFrame, catalog: DataFrame, vectors: DataFrame, k: int = 10,
                   model: str = DEFAULT_MODEL) -> DataFrame:
    """Top-k postings per surveyed user's profile vector, with a percentage reason text."""
    users = surveys.select(F.col("user_id").alias("owner_id")).distinct()
    q = (usable_vectors(vectors, "survey", model).join(users, "owner_id", "left_semi")
         .select(F.col("owner_id").alias("qid"), F.col("embedding").alias("vec")))
    top = cosine_topk(q, posting_vectors(catalog, vectors, model), k)
    pct = round_half_up(F.col("score") * 100, 1)
    return top.select(
        md5_uuid(F.concat(F.lit("rec::"), F.col("qid"), F.lit("::"), F.col("iid"))).alias("id"),
        F.col("qid").alias("user_id"), F.col("rank").cast("int").alias("rank"),
        F.col("iid").alias("job_id"), score6(F.col("score")).alias("match_score"),
        F.concat(F.lit("설문 기반 유사도 "), F.format_string("%.1f", pct), F.lit("%")).alias("reason"),
        F.lit("cosine").alias("score_kind"))


def request_vectors(requests: DataFrame, vectors: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """(qid = request_id text, vec) of requests with a usable request vector."""
    return (usable_vectors(vectors, "request", model)
            .join(requests.select(F.col("request_id").cast("string").alias("owner_id")), "owner_id", "left_semi")
            .select(F.col("owner_id").alias("qid"), F.col("embedding").alias("vec")))


def vector_search(requests: DataFrame, catalog: DataFrame, vectors: DataFrame,
                  model: str = DEFAULT_MODEL, post_filter: bool = True) -> DataFrame:
    """Cosine top-k per semantic request; exact filters applied after the top-k."""
    req = (requests.filter(F.col("kind") == "semantic")
           .withColumn("k", F.coalesce("k", F.lit(10))))
    max_k = _max_position(req, F.col("k"))
    empty = req.sparkSession.createDataFrame([], "request_id BIGINT, rank INT, job_id STRING, score DOUBLE")
    if max_k <= 0:
        return empty
    q = request_vectors(req, vectors, model).join(
        req.select(F.col("request_id").cast("string").alias("qid"), "k"), "qid")
    top = cosine_topk(q.select("qid", "vec", "k"), posting_vectors(catalog, vectors, model),
                      F.col("k"), max_k=max_k)
    top = top.withColumn("request_id", F.col("qid").cast("long"))
    if not post_filter:
        return top.select("request_id", F.col("rank").cast("int").alias("rank"),
                          F.col("iid").alias("job_id"), "score")
    return filter_ranked(top, req, catalog).orderBy("request_id", "rank")


def filter_ranked(top: DataFrame, requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop ranked postings that fail a filter of their request, and number the rest: (request_id, rank, job_id, score).

    ``top`` has (request_id, iid, rank, score).
    """
    cat = catalog.select(F.col("id").alias("iid"), F.col("location").alias("c_loc"),
                         F.col("job_type").alias("c_jt"), F.col("career_type").alias("c_ct"))
    f = requests.select("request_id", "location", "job_type", "career_type")

    def ok(p: str, c: str) -> Column:
        return F.col(p).isNull() | (F.col(p) == "") | (F.col(c) == F.col(p))

    kept = (top.join(cat, "iid").join(f, "request_id")
            .filter(ok("location", "c_loc") & ok("job_type", "c_jt") & ok("career_type", "c_ct")))
    w = Window.partitionBy("request_id").orderBy("rank")
    return kept.select("request_id", F.row_number().over(w).cast("int").alias("rank"), F.col("iid").alias("job_id"), "score")


def vector_search_ann(requests: DataFrame, catalog: DataFrame, vectors: DataFrame,
                      model: str = DEFAULT_MODEL) -> DataFrame:
    """Approximate cosine top-k per semantic request (no filters)."""
    req = requests.filter(F.col("kind") == "semantic").withColumn("k", F.coalesce("k", F.lit(10)))
    max_k = _max_position(req, F.col("k"))
    q = request_vectors(req, vectors, model)
    top = cosine_topk_approx(q, posting_vectors(catalog, vectors, model), max(max_k, 1))
    ks = req.select(F.col("request_id").cast("string").alias("qid"), "k")
    return (top.join(ks, "qid").filter(F.col("rank") <= F.col("k"))
            .select(F.col("qid").cast("long").alias("request_id"), F.col("rank").cast("int").alias("rank"),
                    F.col("iid").alias("job_id"), "score")
            .orderBy("request_id", "rank"))


def newest_per_group(catalog: DataFrame, group_col: str, n: int) -> DataFrame:
    """The ``n`` newest postings (created_at desc, id) per value of ``group_col``.

    The limit is a constant, so Spark trims each group map-side before the
    shuffle; a very common value never gathers all its postings in one task.
    """
    w = Window.partitionBy(group_col).orderBy(F.col("created_at").desc(), F.col("id").asc())
    return (catalog.filter(F.col(group_col).isNotNull())
            .withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n))


def similar_postings(requests: DataFrame, catalog: DataFrame, vectors: DataFrame,
                     model: str = DEFAULT_MODEL) -> DataFrame:
    """Nearest postings to the requested posting minus itself; else newest of the same job type."""
    req = (requests.filter(F.col("kind") == "similar").withColumn("k", F.coalesce("k", F.lit(6)))
           .join(catalog.select(F.col("id").alias("job_id"), F.col("job_type").alias("req_type")), "job_id"))
    max_k = _max_position(req, F.col("k"))
    if max_k <= 0:
        return req.sparkSession.createDataFrame([], "request_id BIGINT, rank INT, job_id STRING, method STRING")
    items = posting_vectors(catalog, vectors, model)
    q = (req.select(F.col("request_id").cast("string").alias("qid"), F.col("job_id").alias("iid"),
                    (F.col("k") + 1).alias("k1"))
         .join(items, "iid").select("qid", "vec", "k1", F.col("iid").alias("self_id")))
    top = cosine_topk(q.select("qid", "vec", "k1"), items, F.col("k1"), max_k=max_k + 1)
    w = Window.partitionBy("qid").orderBy("rank")
    vec_rows = (top.join(q.select("qid", "self_id"), "qid").filter(F.col("iid") != F.col("self_id"))
                .withColumn("r", F.row_number().over(w))
                .join(req.select(F.col("request_id").cast("string").alias("qid"), "k"), "qid")
                .filter(F.col("r") <= F.col("k"))
                .select(F.col("qid").cast("long").alias("request_id"), F.col("r").alias("rank"),
                        F.col("iid").alias("job_id"), F.lit("vector").alias("method")))
    vec_rows = materialize(vec_rows)
    need = req.join(vec_rows.select("request_id").distinct(), "request_id", "left_anti")
    newest = newest_per_group(catalog, "job_type", max_k + 1).select(
        F.col("job_type").alias("req_type"), F.col("id").alias("cand"), "created_at")
    w2 = Window.partitionBy("request_id").orderBy(F.col("created_at").desc(), F.col("cand").asc())
    type_rows = (need.join(newest, "req_type").filter(F.col("cand") != F.col("job_id"))
                 .withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= F.col("k"))
                 .select("request_id", "rank", F.col("cand").alias("job_id"), F.lit("same_type").alias("method")))
    return (vec_rows.unionByName(type_rows)
            .select("request_id", F.col("rank").cast("int").alias("rank"), "job_id", "method")
            .orderBy("request_id", "rank"))


#: Survey columns and the catalog column that each is looked for in.
CRITERIA = {"job_type": "job_type", "region": "location", "career_type": "career_type"}


def rule_recommendations(surveys: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Newest k postings matching any of the survey's job type, region or career type.

    Each distinct value meets the catalog once and keeps its k newest
    matches; the k newest of a user's at most three lists are the user's own.
    Without criteria the newest postings overall are taken.
    """
    given = F.filter(F.array(*[F.struct(F.lit(c).alias("criterion"), F.col(c).alias("value")) for c in CRITERIA]),
                     lambda x: x["value"] != "")
    anything = F.array(F.struct(F.lit("").alias("criterion"), F.lit("").alias("value")))
    wanted = (surveys.withColumn("_survey", F.monotonically_increasing_id())
                     .select("_survey", "user_id", F.explode(F.when(F.size(given) > 0, given).otherwise(anything)).alias("w"))
                     .select("_survey", "user_id", "w.*"))
    hit = F.col("criterion") == ""
    for criterion, column in CRITERIA.items():
        hit |= (F.col("criterion") == criterion) & F.coalesce(ilike_contains(F.col(column), F.col("value")), F.lit(False))
    value = ["criterion", "value"]
    cat = catalog.select("id", *CRITERIA.values(), "created_at")
    looked_for = [(F.when(F.col("criterion") == c, F.col("value")), [F.col(column)]) for c, column in CRITERIA.items()]
    newest = newest_matches(wanted.select(value).distinct(), value, cat, looked_for, hit, k)
    return (merge_newest(wanted.join(newest, value), ["_survey", "user_id"], k)
            .select("user_id", "rank", F.col("id").alias("job_id")).orderBy("user_id", "rank"))


def general_recommendations(surveys: DataFrame, catalog: DataFrame, vectors: DataFrame, k: int = 10,
                            model: str = DEFAULT_MODEL) -> DataFrame:
    """Profile-vector top-k post-filtered on region and career type, else rule recommendations."""
    fields = ["job_type", "occupation", "region", "career_type", "education"]
    has_profile = None
    for c in fields:
        p = F.col(c).isNotNull() & (F.col(c) != "")
        has_profile = p if has_profile is None else has_profile | p
    eligible = surveys.filter(has_profile)
    q = (usable_vectors(vectors, "survey", model)
         .join(eligible.select(F.col("user_id").alias("owner_id")), "owner_id", "left_semi")
         .select(F.col("owner_id").alias("qid"), F.col("embedding").alias("vec")))
    top = cosine_topk(q, posting_vectors(catalog, vectors, model), k)
    cat = catalog.select(F.col("id").alias("iid"), F.col("location").alias("c_loc"),
                         F.col("career_type").alias("c_ct"))
    s = surveys.select(F.col("user_id").alias("qid"), "region", "career_type")

    def ok(p: str, c: str) -> Column:
        return F.col(p).isNull() | (F.col(p) == "") | (F.col(c) == F.col(p))

    kept = top.join(cat, "iid").join(s, "qid").filter(ok("region", "c_loc") & ok("career_type", "c_ct"))
    w = Window.partitionBy("qid").orderBy("rank")
    vec_rows = materialize(kept.select(F.col("qid").alias("user_id"), F.row_number().over(w).alias("rank"),
                                       F.col("iid").alias("job_id"), F.lit("vector").alias("method")))
    rest = surveys.select("user_id").join(vec_rows.select("user_id").distinct(), "user_id", "left_anti")
    rule = (rule_recommendations(surveys.join(rest, "user_id", "left_semi"), catalog, k)
            .withColumn("method", F.lit("rule")))
    return (vec_rows.unionByName(rule)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "job_id", "method")
            .orderBy("user_id", "rank"))


def latest_reply(replies: DataFrame, task: str) -> DataFrame:
    """The latest reply (created_at, then reply_id) per ref_id of one task, as a partial aggregate."""
    r = replies.filter(F.col("task") == task)
    return (r.groupBy("ref_id")
            .agg(F.max(F.struct("created_at", "reply_id", "raw_text", "request_id")).alias("m"))
            .select("ref_id", F.col("m.reply_id").alias("reply_id"), F.col("m.raw_text").alias("raw_text"),
                    F.col("m.request_id").alias("request_id")))


def brace_span(text: Column) -> Column:
    """Text from the first '{' to the last '}' (NULL when either is missing or out of order)."""
    start = F.instr(text, "{")
    end = F.length(text) - F.instr(F.reverse(text), "}") + 1
    ok = (start > 0) & (F.instr(text, "}") > 0) & (end >= start)
    return F.when(ok, F.substring(text, start, end - start + 1))


def rerank_scores(replies: DataFrame) -> DataFrame:
    """(ref_id, match_score, reason) of the latest rerank reply per candidate.

    A reply that does not parse, or whose match_score is present but not a
    number, scores 0 with an empty reason.
    """
    latest = latest_reply(replies, "rerank")
    v = V.parse_json(brace_span(F.col("raw_text")))
    ms = V.member(v, "$.match_score")
    kind = V.kind(ms)
    numeric = kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    obj = V.is_object(v)
    good = obj & (ms.isNull() | F.coalesce(numeric, F.lit(False)))
    score = F.when(good, F.coalesce(F.try_variant_get(v, "$.match_score", "double"), F.lit(0.0))) \
        .otherwise(F.lit(0.0))
    reason = F.when(good, F.coalesce(V.text(V.member(v, "$.reason")), F.lit(""))).otherwise(F.lit(""))
    return latest.select("ref_id", score.alias("match_score"), reason.alias("reason"))


DETAIL_COLUMNS = ["title", "company", "location", "job_type", "career_type", "salary", "deadline"]


def with_posting_details(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add seven posting fields to rows with a ``job_id``; dangling ids keep NULL details."""
    return recs.join(catalog.select(F.col("id").alias("job_id"), *DETAIL_COLUMNS), "job_id", "left")


def recommendation_details(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scored recommendations, ranked per user, with seven posting fields; dangling ids keep NULL details."""
    best_first = Window.partitionBy("user_id").orderBy(F.col("match_score").desc(), "id")
    ranks = recs.select("id", F.row_number().over(best_first).alias("rank"))
    return (with_posting_details(recs.join(ranks, "id"), catalog)
            .select("id", "user_id", "rank", "job_id", "match_score", "reason", "created_at", *DETAIL_COLUMNS))


RECOMMENDATION_DETAILS_SQL = """
SELECT r.id, r.user_id,
       CAST(row_number() OVER (PARTITION BY r.user_id ORDER BY r.match_score DESC NULLS LAST, r.id) AS INTEGER) AS rank,
       r.job_id, r.match_score, r.reason, r.created_at, c.title, c.company, c.location, c.job_type, c.career_type,
       c.salary, c.deadline
FROM scored_recommendations r LEFT JOIN job_catalog c ON c.id = r.job_id
"""


def hydrate_ranked_ids(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog postings to ranked id lists, keeping order and dropping dangling ids."""
    cat = catalog.select(F.col("id").alias("job_id"), "title", "company", "location")
    return lists.join(cat, "job_id", "inner")


def hydrate_shown_recommendations(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recommendation lists shown in sessions, one row per list element that still exists."""
    shown = (sessions.filter((F.col("event_type") == "recommendation_shown") & F.col("event_id").isNotNull())
             .select("event_id", F.posexplode("recommended_jobs").alias("p0", "e"))
             .select("event_id", (F.col("p0") + 1).cast("int").alias("pos"),
                     F.col("e.rank").alias("rank"), F.col("e.job_id").alias("job_id"),
                     F.col("e.match_score").alias("match_score")))
    return hydrate_ranked_ids(shown, catalog).select("event_id", "pos", "rank", "job_id", "match_score",
                                                     "title", "company", "location")


def latest_resumes(documents: DataFrame) -> DataFrame:
    """Each user's newest document of type exactly 'resume' (created_at, then id, descending)."""
    r = documents.filter(F.col("type") == "resume")
    return (r.groupBy("user_id").agg(F.max(F.struct("created_at", "id")).alias("m"))
            .select("user_id", F.col("m.id").alias("document_id")))


def ai_recommendations(documents: DataFrame, catalog: DataFrame, vectors: DataFrame, replies: DataFrame,
                       k: int = 5, model: str = DEFAULT_MODEL) -> DataFrame:
    """Résumé-based recommendations: 3k candidates by vector (else newest), model scores, best k."""
    n = 3 * k
    latest = latest_resumes(documents)
    dvec = usable_vectors(vectors, "document", model).select(F.col("owner_id").alias("document_id"),
                                                             F.col("embedding").alias("vec"))
    with_vec = latest.join(dvec, "document_id")
    items = posting_vectors(catalog, vectors, model)
    top = cosine_topk(with_vec.select(F.col("user_id").alias("qid"), "vec"), items, n)
    vec_cands = materialize(top.select(F.col("qid").alias("user_id"), F.col("rank").alias("cand_rank"),
                                       F.col("iid").alias("job_id")))
    no_vec = latest.join(vec_cands.select("user_id").distinct(), "user_id", "left_anti")
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").asc())
    newest = (catalog.select("id", "created_at").orderBy(F.col("created_at").desc(), F.col("id").asc())
              .limit(n).withColumn("cand_rank", F.row_number().over(w))
              .select("cand_rank", F.col("id").alias("job_id")))
    fallback = no_vec.select("user_id").crossJoin(F.broadcast(newest))
    cands = vec_cands.unionByName(fallback)
    scores = rerank_scores(replies)
    scored = (cands.withColumn("ref_id", F.concat(F.col("user_id"), F.lit("::"), F.col("job_id")))
              .join(scores, "ref_id", "left")
              .select("user_id", "job_id", "cand_rank",
                      F.coalesce("match_score", F.lit(0.0)).alias("match_score"),
                      F.coalesce("reason", F.lit("")).alias("reason")))
    w2 = Window.partitionBy("user_id").orderBy(F.col("match_score").desc(), F.col("cand_rank").asc())
    best = scored.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= k)
    return (with_posting_details(best, catalog)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "job_id", "match_score", "reason",
                    *DETAIL_COLUMNS)
            .orderBy("user_id", "rank"))


HYDRATE_SHOWN_RECOMMENDATIONS_SQL = """
WITH e AS (
  SELECT event_id, UNNEST(recommended_jobs) AS e, generate_subscripts(recommended_jobs, 1) AS pos
  FROM session_logs WHERE event_type = 'recommendation_shown' AND event_id IS NOT NULL)
SELECT event_id, CAST(pos AS INTEGER) AS pos, e.rank AS rank, e.job_id AS job_id, e.match_score AS match_score,
       c.title, c.company, c.location
FROM e JOIN job_catalog c ON c.id = e.job_id
"""

RULE_RECOMMENDATIONS_SQL = """
WITH m AS (
  SELECT s.user_id, c.id, c.created_at
  FROM surveys s JOIN job_catalog c ON
    (COALESCE(s.job_type, '') = '' AND COALESCE(s.region, '') = '' AND COALESCE(s.career_type, '') = '')
    OR (COALESCE(s.job_type, '') <> '' AND lower(c.job_type) LIKE '%' || lower(s.job_type) || '%')
    OR (COALESCE(s.region, '') <> '' AND lower(c.location) LIKE '%' || lower(s.region) || '%')
    OR (COALESCE(s.career_type, '') <> '' AND lower(c.career_type) LIKE '%' || lower(s.career_type) || '%')),
r AS (SELECT user_id, id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) AS rn FROM m)
SELECT user_id, CAST(rn AS INTEGER) AS rank, id AS job_id FROM r WHERE rn <= 10 ORDER BY user_id, rank
"""


_SQL_USABLE = ("embedding IS NOT NULL AND len(embedding) = 64 "
               "AND list_bool_or(list_transform(embedding, lambda x: x <> 0))")

_SQL_POSTING_VECTORS = f"""
  SELECT owner_id AS iid, CAST(embedding AS DOUBLE[]) AS v FROM text_vectors
  WHERE owner_type = 'job' AND model_id = 'enc-mini-64' AND {_SQL_USABLE}
    AND owner_id IN (SELECT id FROM job_catalog)"""


def _sql_cos(a: str, b: str) -> str:
    return (f"list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b})))")


SIMILARITY_REFRESH_SQL = f"""
WITH p AS ({_SQL_POSTING_VECTORS}),
s AS (SELECT a.iid AS a, b.iid AS b, round({_sql_cos('a.v', 'b.v')}, 12) AS cos FROM p a JOIN p b ON a.iid <> b.iid),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY cos DESC, b) AS rn FROM s)
SELECT (substr(md5('rel::' || a || '::' || b), 1, 8) || '-' || substr(md5('rel::' || a || '::' || b), 9, 4) || '-'
        || substr(md5('rel::' || a || '::' || b), 13, 4) || '-' || substr(md5('rel::' || a || '::' || b), 17, 4)
        || '-' || substr(md5('rel::' || a || '::' || b), 21, 12)) AS id,
       a AS job_id, b AS related_job_id, CAST(rn AS INTEGER) AS rank,
       CAST(round(CAST(cos AS DECIMAL(38, 12)), 6) AS DOUBLE) AS similarity_score
FROM r WHERE rn <= 5 AND cos > 0
"""

VECTOR_SEARCH_SQL = f"""
WITH p AS ({_SQL_POSTING_VECTORS}),
q AS (SELECT r.request_id, COALESCE(r.k, 10) AS k, r.location, r.job_type, r.career_type,
             CAST(t.embedding AS DOUBLE[]) AS v
      FROM search_requests r JOIN text_vectors t
        ON t.owner_type = 'request' AND t.owner_id = CAST(r.request_id AS VARCHAR) AND t.model_id = 'enc-mini-64'
      WHERE r.kind = 'semantic' AND {_SQL_USABLE.replace('embedding', 't.embedding')}),
s AS (SELECT q.request_id, q.k, q.location, q.job_type, q.career_type, p.iid, round({_sql_cos('q.v', 'p.v')}, 12) AS score
      FROM q CROSS JOIN p),
top AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, iid) AS rn FROM s),
kept AS (SELECT top.*, c.location AS c_loc, c.job_type AS c_jt, c.career_type AS c_ct FROM top
         JOIN job_catalog c ON c.id = top.iid
         WHERE rn <= k AND (COALESCE(top.location, '') = '' OR c.location = top.location)
           AND (COALESCE(top.job_type, '') = '' OR c.job_type = top.job_type)
           AND (COALESCE(top.career_type, '') = '' OR c.career_type = top.career_type))
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY rn) AS INTEGER) AS rank,
       iid AS job_id, score
FROM kept ORDER BY request_id, rank
"""

SURVEY_MATCHES_SQL = f"""
WITH p AS ({_SQL_POSTING_VECTORS}),
u AS (SELECT owner_id AS uid, CAST(embedding AS DOUBLE[]) AS v FROM text_vectors
      WHERE owner_type = 'survey' AND model_id = 'enc-mini-64' AND {_SQL_USABLE}
        AND owner_id IN (SELECT user_id FROM surveys)),
s AS (SELECT uid, iid, round({_sql_cos('u.v', 'p.v')}, 12) AS cos FROM u CROSS JOIN p),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY cos DESC, iid) AS rn FROM s)
SELECT (substr(md5('rec::' || uid || '::' || iid), 1, 8) || '-' || substr(md5('rec::' || uid || '::' || iid), 9, 4)
        || '-' || substr(md5('rec::' || uid || '::' || iid), 13, 4) || '-'
        || substr(md5('rec::' || uid || '::' || iid), 17, 4) || '-' || substr(md5('rec::' || uid || '::' || iid), 21, 12))
         AS id,
       uid AS user_id, CAST(rn AS INTEGER) AS rank, iid AS job_id,
       CAST(round(CAST(cos AS DECIMAL(38, 12)), 6) AS DOUBLE) AS match_score,
       '설문 기반 유사도 ' || printf('%.1f', CAST(round(CAST(cos * 100 AS DECIMAL(38, 12)), 1) AS DOUBLE)) || '%' AS reason,
       'cosine' AS score_kind
FROM r WHERE rn <= 10
"""

SIMILAR_POSTINGS_SQL = f"""
WITH p AS ({_SQL_POSTING_VECTORS}),
q AS (SELECT r.request_id, COALESCE(r.k, 6) AS k, r.job_id, c.job_type FROM search_requests r
      JOIN job_catalog c ON c.id = r.job_id WHERE r.kind = 'similar'),
s AS (SELECT q.request_id, q.k, q.job_id AS self, p.iid, round({_sql_cos('me.v', 'p.v')}, 12) AS cos
      FROM q JOIN p me ON me.iid = q.job_id CROSS JOIN p),
t AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY cos DESC, iid) AS rn FROM s),
v AS (SELECT request_id, k, iid, rn FROM t WHERE rn <= k + 1 AND iid <> self),
vr AS (SELECT request_id, iid AS job_id, row_number() OVER (PARTITION BY request_id ORDER BY rn) AS rank, k FROM v),
vec AS (SELECT request_id, CAST(rank AS INTEGER) AS rank, job_id, 'vector' AS method FROM vr WHERE rank <= k),
f AS (SELECT q.request_id, q.k, c.id, row_number() OVER (PARTITION BY q.request_id ORDER BY c.created_at DESC, c.id) AS rn
      FROM q JOIN job_catalog c ON c.job_type = q.job_type AND c.id <> q.job_id
      WHERE q.request_id NOT IN (SELECT request_id FROM vec))
SELECT * FROM vec
UNION ALL SELECT request_id, CAST(rn AS INTEGER), id, 'same_type' FROM f WHERE rn <= k
ORDER BY request_id, rank
"""
