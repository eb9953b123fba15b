"""Catalog search: pattern listing, term index, keyword and BM25 retrieval.

Requests are tables.  Keyword retrieval joins request terms to the term
index (an inverted index stored as a DataFrame); pattern listing meets only
postings that share a pair of characters with the pattern.  Equal requests
are matched once, and paging ranks only the hours that a page touches.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hireflow.functions.text import tokens
from hireflow.operators.joins import likely_rows, meeting_blocks, pattern_join
from hireflow.operators.postings import search_text_column
from hireflow.sources.sinks import materialize
from hireflow.sources.tables import spread

TEXT_FIELDS = ["title", "description", "requirements", "preferred", "benefits", "search_text"]
KEYWORD_FIELDS = ["company", "location", "job_type", "occupation", "career_type", "education", "salary",
                  "deadline", "source", "url"]

# Pattern containment escape character: one that never appears in user text,
# so '%' and '_' keep their wildcard meaning and '\' stays literal.
_ESCAPE = "\u0001"


def ilike_contains(col: Column, param: Column, lowered: bool = False) -> Column:
    """Case-insensitive containment of a user pattern ('%' any run, '_' any one character).

    Parameters without a wildcard use a plain substring test; only the rare
    parameter holding '%' or '_' pays for pattern matching.  With
    ``lowered`` both sides are already lower-cased.
    """
    c = col if lowered else F.lower(col)
    p = param if lowered else F.lower(param)
    pattern = F.concat(F.lit("%"), p, F.lit("%"))
    return F.when(p.rlike("[%_]"), F.like(c, pattern, F.lit(_ESCAPE))).otherwise(F.contains(c, p))


def _max_position(df: DataFrame, expr: Column) -> int:
    row = df.agg(F.max(expr).alias("m")).collect()[0]
    return int(row["m"] or 0)


def _hour(time: Column) -> Column:
    """Number of a time's hour; NULL times come before all others."""
    return F.coalesce(F.unix_date(F.to_date(time)) * 24 + F.hour(time), F.lit(-(2**31)))


def same_searches(requests: DataFrame, parameters: list[str]) -> tuple[DataFrame, DataFrame]:
    """Requests with the key ``search`` of their parameters, and each distinct search once.

    Many requests ask for the same, most often for everything, so matching
    works on searches.  An empty parameter is the same as none.
    """
    given = [F.when(F.col(p) != "", F.col(p)).alias(p) for p in parameters]
    keyed = requests.withColumns({p: g for p, g in zip(parameters, given)})
    keyed = keyed.withColumn("search", F.md5(F.to_json(F.struct(*parameters))))
    return keyed.drop(*parameters), keyed.select("search", *parameters).distinct()


def page_rows(matches: DataFrame, requests: DataFrame) -> DataFrame:
    """The requested page of each request's matches, newest first, then by id: (request_id, job_id, rank, total).

    ``matches`` has distinct rows (search, job_id, created_at); ``requests`` has
    (request_id, search, page, size), already validated, and may have ``until``:
    then later matches don't count.  Matches are counted by hour first.  These
    counts tell which hours a page touches, and only matches of those hours are
    ranked, so a deep page costs no more than the first and a page beyond the
    last match costs nothing.  Only matches on a page are moved.
    """
    if "_hour" not in matches.columns:
        matches = matches.select("search", "job_id", "created_at", _hour(F.col("created_at")).alias("_hour"))
    running = Window.partitionBy("search").orderBy(F.col("_hour").desc())
    hours = materialize(matches.groupBy("search", "_hour").agg(F.count(F.lit(1)).alias("_rows"))
                              .withColumn("_newer", F.sum("_rows").over(running) - F.col("_rows"))
                              .withColumn("_all", F.sum("_rows").over(Window.partitionBy("search"))))
    if "until" in requests.columns:
        requests = _with_later_matches(matches, hours, requests)
    else:
        requests = requests.withColumn("_later", F.lit(0))
    size = F.col("size").cast("long")
    first = F.col("_later") + (F.col("page") - 1) * size
    pages = materialize(requests.select("request_id", "search", "_later", first.alias("_first"), (first + size).alias("_end"))
                                .join(hours, "search").where("_first < _end AND _newer < _end AND _newer + _rows > _first")
                                .select("request_id", "search", "_hour", (F.greatest("_first", "_newer") - F.col("_newer") + 1).alias("_from"),
                                        (F.least("_end", F.col("_newer") + F.col("_rows")) - F.col("_newer")).alias("_to"),
                                        (F.col("_newer") - F.col("_later")).alias("_before"), (F.col("_all") - F.col("_later")).alias("total")))
    in_hour = Window.partitionBy("search", "_hour").orderBy(F.col("created_at").desc(), "job_id")
    hour = F.struct("search", "_hour")
    ranked = (likely_rows(matches, hour, pages.select(hour.alias("key")))
              .select("search", "_hour", "job_id", F.row_number().over(in_hour).cast("long").alias("_place")))
    place = F.struct("search", "_hour", "_place")
    shown = pages.select("search", "_hour", F.explode(F.sequence("_from", "_to")).alias("_place")).select(place.alias("key"))
    lists = likely_rows(ranked, place, shown).groupBy("search", "_hour").agg(F.collect_list(F.struct("_place", "job_id")).alias("_jobs"))
    own = F.filter("_jobs", lambda job: job["_place"].between(F.col("_from"), F.col("_to")))
    return (pages.join(lists, ["search", "_hour"]).select("request_id", "_before", "total", F.explode(own).alias("_job"))
                 .select("request_id", "_job.job_id", (F.col("_before") + F.col("_job._place")).alias("rank"), "total"))


def _with_later_matches(matches: DataFrame, hours: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with ``_later``, the number of their matches created after ``until``.

    Whole hours come from the counts by hour.  Within the hour itself, requests
    and matches are put in one order of time, so they never multiply.
    """
    asked = requests.withColumn("_hour", _hour(F.col("until")))
    whole = (asked.select("search", F.col("_hour").alias("_asked")).distinct().join(hours, "search").where("_hour > _asked")
                  .groupBy("search", F.col("_asked").alias("_hour")).agg(F.sum("_rows").alias("_whole")))
    order = (Window.partitionBy("search", "_hour").orderBy(F.col("_time").desc(), "_match")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    times = asked.select("search", "_hour", F.col("until").alias("_time"), F.lit(0).alias("_match")).distinct()
    same_hour = F.struct("search", "_hour")
    matches = likely_rows(matches, same_hour, times.select(same_hour.alias("key")))
    part = (times.unionByName(matches.select("search", "_hour", F.col("created_at").alias("_time"), F.lit(1).alias("_match")))
                 .withColumn("_part", F.sum("_match").over(order)).where("_match = 0")
                 .select("search", F.col("_time").alias("until"), "_part"))
    return (asked.join(whole, ["search", "_hour"], "left").join(part, ["search", "until"])
                 .withColumn("_later", F.coalesce("_whole", F.lit(0)) + F.col("_part")).drop("_hour", "_whole", "_part"))


#: Parameters of a catalog request and the posting columns that each is looked for in.
CATALOG_PARAMETERS = {"keyword": ["title", "company", "description"], "location": ["location"], "job_type": ["job_type"],
                      "career_type": ["career_type"], "education": ["education"]}


def catalog_search(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog list requests: keyword and four filters as patterns, newest first, paged."""
    req = (requests.filter(F.col("kind") == "catalog")
           .select("request_id", *[F.lower(p).alias(p) for p in CATALOG_PARAMETERS],
                   F.coalesce("page", F.lit(1)).alias("page"), F.coalesce("size", F.lit(20)).alias("size")))
    req = req.filter((F.col("page") >= 1) & (F.col("size") >= 1) & (F.col("size") <= 100))
    req, searches = same_searches(req, list(CATALOG_PARAMETERS))
    columns = sorted({c for cs in CATALOG_PARAMETERS.values() for c in cs})
    cat = catalog.select(F.col("id").alias("job_id"), "created_at", *[F.lower(c).alias(f"c_{c}") for c in columns])
    looked_for = [(F.col(p), [F.col(f"c_{c}") for c in cs]) for p, cs in CATALOG_PARAMETERS.items()]
    match = F.lit(True)
    for pattern, texts in looked_for:
        held = [F.coalesce(ilike_contains(text, pattern, lowered=True), F.lit(False)) for text in texts]
        match &= pattern.isNull() | functools.reduce(Column.__or__, held)
    paged = page_rows(pattern_join(searches, cat, looked_for, match), req)
    details = catalog.select(F.col("id").alias("job_id"), "title", "company", "created_at")
    return (paged.join(details, "job_id")
            .select("request_id", F.col("rank").cast("int").alias("rank"), "job_id", "total", "title",
                    "company", "created_at")
            .orderBy("request_id", "rank"))


def document_terms(catalog: DataFrame) -> DataFrame:
    """Searchable terms of each posting: ``doc_id`` and an array for each field.

    Text fields hold their tokens in order, with repeats; keyword fields their
    whole value, if there is one.  So an id is stored once for all terms of a
    posting, and this takes no more room than the texts.
    """
    text = [tokens(F.coalesce(F.col(f), F.lit(""))).alias(f) for f in TEXT_FIELDS]
    whole = [F.filter(F.array(F.col(f).cast("string")), lambda v: v != "").alias(f) for f in KEYWORD_FIELDS]
    return (spread(catalog).withColumn("search_text", search_text_column())
            .select(F.col("id").alias("doc_id"), *text, *whole))


def term_rows(terms: DataFrame) -> DataFrame:
    """One row (field, term, doc_id, length) for each distinct term in a field of ``document_terms``."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("terms")) for f in terms.columns if f != "doc_id"])
    return (terms.select("doc_id", F.explode(fields).alias("p"))
                 .select("p.field", F.explode(F.array_distinct("p.terms")).alias("term"), "doc_id", F.size("p.terms").alias("length")))


def term_index(catalog: DataFrame) -> DataFrame:
    """Inverted index rows (field, term, doc_id, tf, length).

    Text fields give one row per distinct token with its frequency and the
    field's token count; keyword fields give their whole value.  Tokens of a
    document sit in one row, so term frequencies are combined map-side.
    """
    with_text = spread(catalog).withColumn("search_text", search_text_column())
    text_parts = F.array(*[F.struct(F.lit(f).alias("field"), tokens(F.col(f)).alias("toks"))
                           for f in TEXT_FIELDS])
    text_rows = (with_text.select(F.col("id").alias("doc_id"), F.explode(text_parts).alias("p"))
                 .select("doc_id", F.col("p.field").alias("field"), F.col("p.toks").alias("toks"))
                 .filter(F.size("toks") > 0)
                 .select("doc_id", "field", F.size("toks").alias("length"), F.explode("toks").alias("term"))
                 .groupBy("field", "term", "doc_id", "length").agg(F.count(F.lit(1)).cast("int").alias("tf")))
    kw_parts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("term"))
                         for f in KEYWORD_FIELDS])
    kw_rows = (catalog.select(F.col("id").alias("doc_id"), F.explode(kw_parts).alias("p"))
               .select("doc_id", F.col("p.field").alias("field"), F.col("p.term").alias("term"))
               .filter(F.col("term").isNotNull() & (F.col("term") != ""))
               .select("field", "term", "doc_id", F.lit(1).alias("tf"), F.lit(1).alias("length")))
    return (text_rows.select("field", "term", "doc_id", "tf", F.col("length").cast("int").alias("length"))
            .unionByName(kw_rows))


def index_documents(catalog: DataFrame) -> DataFrame:
    """Whole catalog rows with their search text and second-precision text dates, as the index stores them."""
    fmt = "yyyy-MM-dd'T'HH:mm:ss"
    return catalog.withColumns({"search_text": search_text_column(),
                                **{c: F.date_format(c, fmt) for c in ("created_at", "updated_at")}})


def search_documents(catalog: DataFrame) -> DataFrame:
    """One search document per posting id: the fields that search results show."""
    return index_documents(catalog).select("id", "title", "company", "location", "job_type", "career_type",
                                           "search_text", "created_at", "updated_at")


COMPARED_COLUMNS = ["title", "company", "location", "job_type", "career_type", "description", "requirements"]


def index_drift(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Postings on which catalog and index disagree: (job_id, status, fields).

    'missing' is only in the catalog, 'orphan' only in the index; 'stale'
    differs in ``fields``.  NULL equals NULL and differs from empty text.
    """
    columns = ["id", *COMPARED_COLUMNS]
    both = (catalog.select(*columns, F.lit(True).alias("here")).alias("c")
            .join(documents.select(*columns, F.lit(True).alias("here")).alias("d"), "id", "full_outer"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"c.{c}").eqNullSafe(F.col(f"d.{c}")), F.lit(c))
                                          for c in COMPARED_COLUMNS]))
    status = (F.when(F.col("d.here").isNull(), "missing").when(F.col("c.here").isNull(), "orphan")
               .when(F.size(differing) > 0, "stale"))
    return (both.select(F.col("id").alias("job_id"), status.alias("status"), differing.alias("differing"))
                .where("status IS NOT NULL")
                .select("job_id", "status", F.when(F.col("status") == "stale", F.col("differing")).alias("fields")))


KEYWORD_PARAMETERS = ["keyword", "location", "job_type", "career_type"]


def keyword_search(requests: DataFrame, catalog: DataFrame, index: DataFrame) -> DataFrame:
    """Keyword requests: any-term match on title, description, requirements or exact company,
    exact filters, newest first, paged (recency, not relevance)."""
    pages = _keyword_pages(requests.filter(F.col("kind") == "keyword"), catalog, index)
    found = materialize(pages.select("request_id", F.col("rank").cast("int").alias("rank"), "job_id", "total"))
    return found.orderBy("request_id", "rank")  # sorting reads its rows more than once


def search_exposure(requests: DataFrame, catalog: DataFrame, index: DataFrame) -> DataFrame:
    """How often each posting was on a page that a keyword request showed: (job_id, appearances, users, best_rank).

    Each request is answered from the postings that existed at its
    ``requested_at``; without that time it shows nothing.  ``users`` counts
    distinct known users, and ``best_rank`` is the posting's best position,
    counted on over the pages.
    """
    asked = (requests.where("requested_at IS NOT NULL").withColumn("until", F.col("requested_at"))
                     .withColumn("request_id", F.struct("request_id", "user_id")))
    return (_keyword_pages(asked, catalog, index).select("job_id", "rank", "request_id.user_id")
                 .groupBy("job_id", "user_id").agg(F.count(F.lit(1)).alias("appearances"), F.min("rank").alias("best_rank"))
                 .groupBy("job_id").agg(F.sum("appearances").alias("appearances"), F.count("user_id").alias("users"),
                                        F.min("best_rank").alias("best_rank")))


def _keyword_pages(requests: DataFrame, catalog: DataFrame, index: DataFrame) -> DataFrame:
    until = [c for c in ("until",) if c in requests.columns]
    req = (requests.select("request_id", *KEYWORD_PARAMETERS, *until, F.coalesce("page", F.lit(1)).alias("page"),
                           F.coalesce("size", F.lit(20)).alias("size"))
                   .filter(F.col("page") >= 1))
    req, searches = same_searches(req, KEYWORD_PARAMETERS)
    return page_rows(_keyword_matches(searches, catalog, index), req)


def _keyword_matches(searches: DataFrame, catalog: DataFrame, index: DataFrame) -> DataFrame:
    """Postings of each distinct search: (search, job_id, created_at, _hour).

    A posting has a key for each token, for its company and for the eight
    combinations of filters that it satisfies; a search with a keyword looks
    for tokens or the company, one without for its filters.  Postings are
    dealt by hour and searches broadcast, so matches can be counted and ranked
    per hour where they arise: they are far too many to be moved.
    """
    filters = {"location": "c_loc", "job_type": "c_jt", "career_type": "c_ct"}
    company = lambda c: F.concat(F.lit("\u0000company:"), c)
    profile = lambda values: F.concat_ws("\u0000", F.lit("\u0000profile:"), *[F.coalesce(v, F.lit("\u0000*")) for v in values])
    by_keyword = F.concat(F.array_distinct(tokens(F.col("keyword"))), F.array(company(F.col("keyword"))))
    keys = F.when(F.col("keyword").isNull(), F.array(profile([F.col(p) for p in filters]))).otherwise(by_keyword)
    wanted = (searches.select("search", *filters, keys.alias("_keys")).select("*", F.posexplode("_keys").alias("_place", "_key"))
                      .withColumn("_earlier", F.slice("_keys", 1, F.col("_place"))).drop("_keys", "_place"))

    terms = (index.filter(F.col("field").isin("title", "description", "requirements"))
                  .join(wanted.select(F.col("_key").alias("term")).distinct(), "term", "left_semi")
                  .groupBy(F.col("doc_id").alias("job_id")).agg(F.collect_set("term").alias("_terms")))
    profiles = [profile([F.col(c) if mask >> i & 1 else F.lit(None) for i, c in enumerate(filters.values())]) for mask in range(8)]
    tasks = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = materialize(catalog.select(F.col("id").alias("job_id"), "created_at", _hour(F.col("created_at")).alias("_hour"), "company",
                                        *[F.col(c).alias(name) for c, name in filters.items()])
                                .join(terms, "job_id", "left"))  # matches are read several times
    postings = (stored.repartition(tasks, "_hour")
                      .select("job_id", "created_at", "_hour", *filters.values(),
                              F.array_distinct(F.array_compact(F.concat(F.coalesce("_terms", F.array().cast("array<string>")),
                                                                        F.array(company(F.col("company")), *profiles)))).alias("_held")))
    fits = functools.reduce(Column.__and__, [F.col(p).isNull() | (F.col(c) == F.col(p)) for p, c in filters.items()])
    first = (F.size("_earlier") == 0) | ~F.arrays_overlap("_earlier", "_held")  # several keys may match, but only one shall count
    return (postings.withColumn("_key", F.explode("_held")).join(F.broadcast(wanted), "_key").where(fits & first)
                    .select("search", "job_id", "created_at", "_hour"))


# ---------------------------------------------------------------------- BM25

K1 = 1.2
B = 0.75
BM25_TEXT_FIELDS = {"title": 3.0, "description": 1.0, "requirements": 1.0, "search_text": 1.0}
COMPANY_BOOST = 2.0


def _idf(n: Column, df: Column) -> Column:
    return F.log(1 + (n - df + 0.5) / (df + 0.5))


def bm25(requests: DataFrame, docs: DataFrame, k: Column, max_k: int) -> DataFrame:
    """BM25 top-k per request over docs (id, title, company, description, requirements, search_text).

    For documents without a stored index; ``bm25_indexed`` describes the rest.
    """
    text = [tokens(F.coalesce(F.col(f), F.lit(""))).alias(f) for f in BM25_TEXT_FIELDS]
    company = F.filter(F.array("company"), lambda v: v != "").alias("company")
    return bm25_indexed(requests, materialize(docs.select(F.col("id").alias("doc_id"), *text, company)), k, max_k)


def field_statistics(terms: DataFrame) -> DataFrame:
    """Documents ``N`` and mean tokens ``avgdl`` of each text field in the rows of ``document_terms``."""
    sizes = F.array(*[F.struct(F.lit(f).alias("field"), F.size(f).alias("length")) for f in BM25_TEXT_FIELDS])
    return (terms.select(F.explode(sizes).alias("p")).where("p.length > 0").groupBy("p.field")
                 .agg(F.count(F.lit(1)).alias("N"), F.avg("p.length").alias("avgdl")))


#: Postings and distinct keywords that are scored at a time, and the most keywords that are sent to every task.
SCORED_POSTINGS, SCORED_KEYWORDS, BROADCAST_KEYWORDS = 16_384, 65_536, 10_000


def _best_texts(k: int, mean_length: dict[str, float]):
    """Task that finds the k postings of one block whose texts fit each keyword best."""
    fields = list(BM25_TEXT_FIELDS)
    boosts = np.array(list(BM25_TEXT_FIELDS.values()))

    def run(asked: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        found = {"keyword": [], "doc_id": [], "s": []}
        if asked.empty or docs.empty:
            return pd.DataFrame(found)
        docs = docs.sort_values("doc_id", ignore_index=True)
        ids = docs["doc_id"].to_numpy()
        words = pd.Index({w["term"] for ws in asked["weights"] for w in ws})
        held = {}  # per field and term: its documents, and its weight in them but for the term's rarity
        for number, field in enumerate(fields):
            length = docs[field].map(len).to_numpy()
            word = words.get_indexer(np.concatenate(docs[field].to_numpy()))
            place, tf = np.unique((word * len(ids) + np.repeat(np.arange(len(ids)), length))[word >= 0], return_counts=True)
            doc, starts = place % len(ids), np.searchsorted(place, np.arange(len(words) + 1) * len(ids))
            norm = tf + K1 * (1 - B + B * length[doc] / mean_length.get(field, 1.0))
            for i, term in enumerate(words):
                held[number, term] = tuple(x[starts[i]:starts[i + 1]] for x in (doc, tf, norm))
        for keyword, weights in zip(asked["keyword"], asked["weights"], strict=True):
            by_field = np.zeros((len(fields), len(ids)))
            for w in weights:
                doc, tf, norm = held[w["field"], w["term"]]
                by_field[w["field"], doc] += w["idf"] * tf * (K1 + 1) / norm
            score = (by_field * boosts[:, None]).max(0)
            hits = np.flatnonzero(score > 0)
            if len(hits) > k:
                hits = hits[score[hits] >= np.partition(score[hits], -k)[-k]]
            hits = hits[np.argsort(-score[hits], kind="stable")[:k]]  # ids ascend, so smaller ones win ties
            found["keyword"] += [keyword] * len(hits)
            found["doc_id"] += ids[hits].tolist()
            found["s"] += score[hits].tolist()
        return pd.DataFrame(found)
    return run


def _weighted_keywords(asked: DataFrame, terms: DataFrame, documents: dict[str, int]) -> DataFrame:
    """Each keyword with the rarity of its terms in every text field: (keyword, weights).

    Only the numbers of documents per term are moved, never the terms of a document.
    """
    fields = F.array(*[F.struct(F.lit(i).alias("field"), F.lit(documents.get(f, 0)).alias("N"), F.array_distinct(f).alias("terms"))
                       for i, f in enumerate(BM25_TEXT_FIELDS)])
    rarity = (terms.select(F.explode(fields).alias("p")).select("p.field", "p.N", F.explode("p.terms").alias("term"))
                   .groupBy("field", "N", "term").agg(F.count(F.lit(1)).alias("df"))
                   .select("field", "term", _idf(F.col("N"), F.col("df")).alias("idf")))
    return (asked.select("keyword", F.posexplode(tokens(F.col("keyword"))).alias("place", "term")).join(rarity, "term")
                 .groupBy("keyword").agg(F.sort_array(F.collect_list(F.struct("place", "field", "term", "idf"))).alias("weights")))


def _scored_texts(weighted: DataFrame, texts: DataFrame, score: Callable, documents: int) -> DataFrame:
    """The best postings of each block for each keyword: (keyword, doc_id, s).

    Few keywords are broadcast, and the postings are scored where they lie.
    """
    found, size, keywords = "keyword string, doc_id string, s double", SCORED_POSTINGS, weighted.count()
    if keywords > BROADCAST_KEYWORDS:
        blocks = (math.ceil(keywords / SCORED_KEYWORDS), math.ceil(documents / size))
        return meeting_blocks(weighted, "keyword", blocks[0], texts, "doc_id", blocks[1]).applyInPandas(score, found)
    asked = texts.sparkSession.sparkContext.broadcast(weighted.toPandas())

    def run(batches):
        for docs in batches:
            for start in range(0, len(docs), size):
                yield score(asked.value, docs.iloc[start:start + size])

    return texts.mapInPandas(run, found)


def bm25_indexed(requests: DataFrame, terms: DataFrame, k: Column, max_k: int, statistics: DataFrame | None = None) -> DataFrame:
    """BM25 top-k per request over the rows of ``document_terms``: (request_id, rank, job_id, score).

    ``requests`` has (request_id, keyword) plus the per-request ``k`` column.
    Each text field is scored with k1 = 1.2 and b = 0.75 against its own
    statistics; company matches only the whole keyword; the best boosted
    field is the score.  Each distinct keyword is scored once, in blocks of
    postings that keep only their best.  ``statistics`` are the stored
    ``field_statistics``, if there are any.
    """
    req = requests.select("request_id", "keyword", k.alias("_k"))
    asked = req.where("keyword IS NOT NULL").select("keyword").distinct()
    stats = (statistics or field_statistics(terms)).collect()  # one row per field
    weighted = materialize(_weighted_keywords(asked, terms, {r.field: r.N for r in stats}))
    texts = terms.select("doc_id", *BM25_TEXT_FIELDS)
    text_best = _scored_texts(weighted, texts, _best_texts(max_k, {r.field: r.avgdl for r in stats}), max([r.N for r in stats], default=1))
    companies = terms.select(F.explode("company").alias("company"), "doc_id")
    n_company = companies.agg(F.count(F.lit(1)).alias("Nc"))
    company_df = companies.groupBy("company").agg(F.count(F.lit(1)).alias("dfc"))
    company_best = (asked.select(F.col("keyword").alias("company"))
                    .join(company_df, "company").crossJoin(n_company).join(companies, "company")
                    .select(F.col("company").alias("keyword"), "doc_id",
                            (F.lit(COMPANY_BOOST) * _idf(F.col("Nc"), F.col("dfc"))).alias("s")))
    best = (text_best.unionByName(company_best).groupBy("keyword", "doc_id")
            .agg(F.max("s").alias("score")).filter(F.col("score") > 0))
    w = Window.partitionBy("keyword").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(max_k))
    return (ranked.join(req, "keyword")
            .filter(F.col("rank") <= F.col("_k"))
            .select("request_id", F.col("rank").cast("int").alias("rank"),
                    F.col("doc_id").alias("job_id"), "score"))


def eval_requests(requests: DataFrame) -> DataFrame:
    return requests.filter((F.col("kind") == "eval") & F.col("keyword").isNotNull() & (F.col("keyword") != ""))


def bm25_search(requests: DataFrame, terms: DataFrame, statistics: DataFrame | None = None) -> DataFrame:
    """Relevance top-k for evaluation requests (k from the request, 10 when NULL)."""
    req = eval_requests(requests).withColumn("k", F.coalesce("k", F.lit(10)))
    max_k = _max_position(req, F.col("k"))
    if max_k <= 0:
        return req.sparkSession.createDataFrame([], "request_id BIGINT, rank INT, job_id STRING, score DOUBLE")
    return bm25_indexed(req, terms, F.col("k"), max_k, statistics).orderBy("request_id", "rank")


def _sql_contains(col: str, param: str) -> str:
    return f"(COALESCE({param}, '') = '' OR COALESCE(lower({col}) LIKE '%' || lower({param}) || '%', false))"


CATALOG_SEARCH_SQL = f"""
WITH r AS (SELECT request_id, keyword, location, job_type, career_type, education,
                  COALESCE(page, 1) AS page, COALESCE(size, 20) AS size
           FROM search_requests WHERE kind = 'catalog'),
v AS (SELECT * FROM r WHERE page >= 1 AND size BETWEEN 1 AND 100),
m AS (SELECT v.request_id, c.id, c.title, c.company, c.created_at
      FROM v JOIN job_catalog c ON
        (COALESCE(v.keyword, '') = '' OR COALESCE(lower(c.title) LIKE '%' || lower(v.keyword) || '%', false)
         OR COALESCE(lower(c.company) LIKE '%' || lower(v.keyword) || '%', false)
         OR COALESCE(lower(c.description) LIKE '%' || lower(v.keyword) || '%', false))
        AND {_sql_contains('c.location', 'v.location')} AND {_sql_contains('c.job_type', 'v.job_type')}
        AND {_sql_contains('c.career_type', 'v.career_type')} AND {_sql_contains('c.education', 'v.education')}),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, id) AS rn,
             COUNT(*) OVER (PARTITION BY request_id) AS total FROM m)
SELECT k.request_id, CAST(rn AS INTEGER) AS rank, id AS job_id, total, title, company, created_at
FROM k JOIN v USING (request_id) WHERE rn > (page - 1) * size AND rn <= page * size
ORDER BY request_id, rank
"""

_TOK = "regexp_extract_all(lower(COALESCE({}, '')), '[\\p{{L}}\\p{{N}}]+')"

KEYWORD_SEARCH_SQL = f"""
WITH r AS (SELECT request_id, keyword, location, job_type, career_type, COALESCE(page, 1) AS page,
                  COALESCE(size, 20) AS size
           FROM search_requests WHERE kind = 'keyword' AND COALESCE(page, 1) >= 1),
m AS (SELECT r.request_id, c.id, c.created_at FROM r JOIN job_catalog c ON
        (COALESCE(r.keyword, '') = ''
         OR len(list_intersect({_TOK.format('r.keyword')},
                               list_concat({_TOK.format('c.title')}, {_TOK.format('c.description')},
                                           {_TOK.format('c.requirements')}))) > 0
         OR r.keyword = c.company)
        AND (COALESCE(r.location, '') = '' OR c.location = r.location)
        AND (COALESCE(r.job_type, '') = '' OR c.job_type = r.job_type)
        AND (COALESCE(r.career_type, '') = '' OR c.career_type = r.career_type)),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, id) AS rn,
             COUNT(*) OVER (PARTITION BY request_id) AS total FROM m)
SELECT k.request_id, CAST(rn AS INTEGER) AS rank, id AS job_id, total
FROM k JOIN r USING (request_id) WHERE rn > (page - 1) * size AND rn <= page * size
ORDER BY request_id, rank
"""

SEARCH_EXPOSURE_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS n, * REPLACE (COALESCE(page, 1) AS page, COALESCE(size, 20) AS size)
           FROM listing_requests WHERE COALESCE(page, 1) >= 1),
m AS (SELECT r.n, r.user_id, r.page, r.size, c.id, row_number() OVER (PARTITION BY r.n ORDER BY c.created_at DESC, c.id) AS rn
      FROM r JOIN job_catalog c ON c.created_at <= r.requested_at
        AND (COALESCE(r.keyword, '') = ''
             OR len(list_intersect({_TOK.format('r.keyword')},
                                   list_concat({_TOK.format('c.title')}, {_TOK.format('c.description')},
                                               {_TOK.format('c.requirements')}))) > 0
             OR r.keyword = c.company)
        AND (COALESCE(r.location, '') = '' OR c.location = r.location)
        AND (COALESCE(r.job_type, '') = '' OR c.job_type = r.job_type)
        AND (COALESCE(r.career_type, '') = '' OR c.career_type = r.career_type))
SELECT id AS job_id, COUNT(*) AS appearances, COUNT(DISTINCT user_id) AS users, MIN(rn) AS best_rank
FROM m WHERE rn > (CAST(page AS BIGINT) - 1) * size AND rn <= CAST(page AS BIGINT) * size GROUP BY id
"""
