"""Posting normalisation: nested and scraped records to the 20-column catalog shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.functions import variant as V
from hireflow.functions.ids import stable_id
from hireflow.functions.text import (bullet_lines, clean, first_chars, join_nonempty, none_text, nonempty,
                                     strip_ws)
from hireflow.sources.schemas import RAW_POSTINGS

CATALOG_TEXT_COLUMNS = ["id", "title", "company", "location", "job_type", "occupation", "career_type",
                        "education", "salary", "description", "requirements", "preferred", "benefits",
                        "process", "deadline", "source", "url", "view_count"]


def _first_nonempty(*cols: Column) -> Column:
    """First value that is neither NULL nor '' (Python ``a or b or c`` over text)."""
    out = None
    for c in reversed(cols):
        ok = c.isNotNull() & (c != "")
        out = F.when(ok, c) if out is None else F.when(ok, c).otherwise(out)
    return out


def dummy_key(title: Column, company: Column) -> Column:
    """Key of a posting without an id: cleaned title then company, NULL written 'None'."""
    return F.concat(none_text(clean(title)), none_text(clean(company)))


def assign_stable_ids(postings: DataFrame) -> DataFrame:
    """Deterministic id per raw row from its title and company."""
    key = dummy_key(F.col("position.title"), F.col("company.name"))
    return postings.select("source_file", "line_no", stable_id("dummy", key).alias("stable_id"))


def _placeholder(col: Column, prefix: str) -> Column:
    return (col.isNull() | (col == "") | col.startswith(prefix) | col.startswith("UUID")
            | col.startswith("xxx") | ~col.contains("-"))


def repair_placeholder_ids(postings: DataFrame) -> DataFrame:
    """Replace generator placeholder ids with content-derived ids; flags tell what changed."""
    job_bad = F.coalesce(_placeholder(F.col("job_id"), "job_"), F.lit(True))
    co_bad = F.coalesce(_placeholder(F.col("company.id"), "company_"), F.lit(True))
    job_new = stable_id("dummy", dummy_key(F.col("position.title"), F.col("company.name")))
    co_new = stable_id("company", none_text(clean(F.col("company.name"))))
    return postings.select(
        "source_file", "line_no",
        F.when(job_bad, job_new).otherwise(F.col("job_id")).alias("job_id"),
        F.when(co_bad, co_new).otherwise(F.col("company.id")).alias("company_id"),
        job_bad.alias("job_repaired"), co_bad.alias("company_repaired"))


def _salary_text(sal: Column) -> Column:
    lo, hi, typ = sal.getField("min"), sal.getField("max"), sal.getField("type")
    both = lo.isNotNull() & hi.isNotNull() & (lo != 0) & (hi != 0)
    ranged = strip_ws(F.concat(F.coalesce(typ, F.lit("")), F.lit(" "),
                             F.floor(lo / 10000).cast("long").cast("string"), F.lit("~"),
                             F.floor(hi / 10000).cast("long").cast("string"), F.lit("만원")))
    return F.when(both, ranged).when(typ.isNotNull() & (typ != ""), typ)


def _normalize_columns(title: Column, company: Column, raw_id: Column) -> list[Column]:
    """Catalog columns of a nested posting held in RAW_POSTINGS-shaped columns."""
    jc = F.col("position.job_category")
    job_type = clean(_first_nonempty(jc.getField("mid"), jc.getField("large"), jc.getField("small")))
    loc = F.col("work_condition.location")
    location = F.nullif(F.concat_ws(" ", nonempty(loc.getField("sido")), nonempty(loc.getField("sigungu"))),
                        F.lit(""))
    detail = F.col("detail")
    requirements = bullet_lines(detail.getField("requirements"))
    skills = F.filter(F.col("skills"), lambda s: s.isNotNull() & (s != ""))
    skills_text = F.concat(F.lit("기술스택: "), F.array_join(skills, ", "))
    requirements = (F.when(F.coalesce(F.size(skills), F.lit(0)) > 0,
                           F.when(requirements.isNotNull(),
                                  F.concat(requirements, F.lit("\n\n"), skills_text))
                            .otherwise(skills_text))
                     .otherwise(requirements))
    names = F.filter(F.transform(F.col("recruitment_process.steps"), lambda s: s.getField("name")),
                     lambda n: n.isNotNull() & (n != ""))
    process = F.when(F.coalesce(F.size(names), F.lit(0)) > 0, F.array_join(names, " → "))
    dates = F.col("dates")
    deadline = clean(_first_nonempty(dates.getField("deadline"), dates.getField("posted_at")))
    pid = F.coalesce(clean(raw_id), stable_id("dummy", F.concat(none_text(title), none_text(company))))
    return [
        pid.alias("id"), title.alias("title"), company.alias("company"), location.alias("location"),
        job_type.alias("job_type"), job_type.alias("occupation"),
        clean(F.col("position.career.type")).alias("career_type"),
        clean(F.col("position.education.type")).alias("education"),
        _salary_text(F.col("work_condition.salary")).alias("salary"),
        bullet_lines(detail.getField("main_tasks")).alias("description"),
        requirements.alias("requirements"),
        bullet_lines(detail.getField("preferred")).alias("preferred"),
        bullet_lines(detail.getField("benefits")).alias("benefits"),
        process.alias("process"), deadline.alias("deadline"), F.lit("dummy").alias("source"),
        F.lit(None).cast("string").alias("url"),
        F.coalesce(F.col("stats.view_count"), F.lit(0)).cast("int").alias("view_count"),
    ]


def normalize_postings(postings: DataFrame) -> DataFrame:
    """Nested postings to the catalog shape; untitled rows are dropped."""
    title = clean(F.col("position.title"))
    company = clean(F.col("company.name"))
    return (postings.select("source_file", "line_no", *_normalize_columns(title, company, F.col("job_id")))
            .filter(F.col("title").isNotNull()))


def _raw_field_types() -> dict[str, str]:
    """Top-level member name -> Spark type of the nested posting schema."""
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(RAW_POSTINGS)
    return {f.name: f.dataType.simpleString() for f in schema.fields}


#: Members that hold an object or plain text: fields that are read, and the one that plain text stands for.
_TEXT_OR_OBJECT = {
    "position.job_category": ("large: STRING, mid: STRING, small: STRING", "mid"),
    "position.career": ("type: STRING", "type"),
    "position.education": ("type: STRING", "type"),
    "work_condition.location": ("sido: STRING, sigungu: STRING", "sido"),
    "work_condition.salary": ("type: STRING, min: BIGINT, max: BIGINT", "type"),
}


def posting_title_from_record(v: Column) -> Column:
    """Title of a posting-dialect record: position.title, or position itself when it is text."""
    pos = V.member(v, "$.position")
    return F.when(V.is_object(pos), clean(F.try_variant_get(v, "$.position.title", "string"))) \
        .otherwise(clean(V.text(pos)))


def normalize_posting_records(recs: DataFrame) -> DataFrame:
    """Posting-dialect JSON records (Variant ``value``) to the catalog shape.

    Members are read with the nested schema.  Plain text in place of an object
    (``company``, ``position``, ``career``, ``detail``, ...) stands for its main field.
    """
    types = _raw_field_types()
    v = F.col("value")
    paths = [*_TEXT_OR_OBJECT, "company", "detail", "recruitment_process", "dates", "url"]
    # one lambda over all members, so that its code is generated once
    plain = F.transform(F.array(*[V.member(v, f"$.{path}") for path in paths]),
                        lambda m: F.when(~V.is_object(m), clean(V.text(m))))
    whole = [F.try_variant_get(v, f"$.{name}", types[name]).alias(name)
             for name in ("company", "skills", "detail", "recruitment_process", "dates", "stats")]
    parts = [F.try_variant_get(v, f"$.{path}", f"STRUCT<{fields}>").alias(path) for path, (fields, _) in _TEXT_OR_OBJECT.items()]
    read = recs.select("file_name", "line_no", "elem", plain.alias("_plain"), *parts, *whole,
                       posting_title_from_record(v).alias("_title"),
                       V.text(V.first_truthy(v, "job_id", "id")).alias("_raw_id"))
    text = {path: F.col("_plain")[n] for n, path in enumerate(paths)}

    def part(path: str) -> Column:
        fields, main = _TEXT_OR_OBJECT[path]
        filled = [(text[path] if name == main else F.lit(None).cast(kind)).alias(name)
                  for name, kind in (field.split(": ") for field in fields.split(", "))]
        return F.when(text[path].isNotNull(), F.struct(*filled)).otherwise(F.col(f"`{path}`")).alias(path.split(".")[1])

    outer = {name: F.struct(*[part(p) for p in _TEXT_OR_OBJECT if p.startswith(name)]) for name in ("position", "work_condition")}
    company = F.coalesce(text["company"], clean(F.col("company.name")))
    whole_text = {"description": "detail", "process": "recruitment_process", "deadline": "dates", "url": "url"}
    staged = read.withColumns({**outer, "_company": company, **{f"_{column}": text[path] for column, path in whole_text.items()}})
    return (staged.select("file_name", "line_no", "elem", *[f"_{column}" for column in whole_text],
                          *_normalize_columns(F.col("_title"), F.col("_company"), F.col("_raw_id")))
            .withColumns({column: F.coalesce(f"_{column}", column) for column in whole_text})
            .drop(*[f"_{column}" for column in whole_text])
            .filter(F.col("title").isNotNull()))


def is_scraper_record(file_name: Column, v: Column) -> Column:
    """Scraper dialect: the file name says so, or the record has company_url or scraped_at."""
    return (file_name.contains("job-postings") | file_name.contains("scraper")
            | V.has_member(v, "company_url") | V.has_member(v, "scraped_at"))


SCRAPER_MEMBERS = ["job_title", "title", "company_name", "company", "region", "location", "categories",
                   "job_type", "employment_type", "experience", "career_type", "education", "salary",
                   "job_description", "description", "requirements", "required_skills", "preferred",
                   "benefits", "process", "employment_deadline", "deadline", "company_url", "url"]


def scraped_title(v: Column) -> Column:
    return clean(V.text(V.first_truthy(v, "job_title", "title")))


def normalize_scraped(recs: DataFrame) -> DataFrame:
    """Scraper-dialect records (Variant ``value``) to the catalog shape.

    Each column takes the first truthy alias; the id hashes the URL, else the
    job title then company name.  Members are decoded once into a table of
    (present, truthy, text) before the columns pick from it.
    """
    names = SCRAPER_MEMBERS
    staged = recs.select("file_name", "line_no", "elem", V.member_table(F.col("value"), names).alias("mt"))
    mt = F.col("mt")

    def pick(*wanted: str) -> Column:
        return clean(V.pick_text(mt, names, *wanted))

    def one(name: str) -> Column:
        return clean(V.member_text(mt, names, name))

    def key_part(name: str) -> Column:
        return F.when(V.member_present(mt, names, name),
                      F.coalesce(V.member_text(mt, names, name), F.lit("None"))).otherwise(F.lit(""))

    url = F.coalesce(pick("company_url", "url"), F.lit(""))
    key = F.when(url != "", url).otherwise(F.concat(key_part("job_title"), key_part("company_name")))
    return staged.select(
        "file_name", "line_no", "elem",
        stable_id("scraper", key).alias("id"),
        pick("job_title", "title").alias("title"),
        pick("company_name", "company").alias("company"),
        pick("region", "location").alias("location"),
        pick("categories", "job_type").alias("job_type"),
        one("categories").alias("occupation"),
        pick("employment_type", "experience", "career_type").alias("career_type"),
        one("education").alias("education"),
        one("salary").alias("salary"),
        pick("job_description", "description").alias("description"),
        pick("requirements", "required_skills").alias("requirements"),
        one("preferred").alias("preferred"),
        one("benefits").alias("benefits"),
        one("process").alias("process"),
        pick("employment_deadline", "deadline").alias("deadline"),
        F.lit("scraper").alias("source"), url.alias("url"), F.lit(0).alias("view_count"))


def scraper_records(recs: DataFrame) -> DataFrame:
    return recs.filter(is_scraper_record(F.col("file_name"), F.col("value")))


def labeled_corpus(postings: DataFrame) -> DataFrame:
    """Each normalised posting with its export file's category as the gold label."""
    norm = normalize_postings(postings)
    cats = postings.select("source_file", "line_no", F.col("file_category").alias("gold_category"))
    return (norm.join(cats, ["source_file", "line_no"], "left")
            .select("source_file", "line_no", F.col("id").alias("doc_id"), "title", "gold_category"))


def known_companies(catalog: DataFrame, recs: DataFrame) -> DataFrame:
    """Every distinct non-empty company name in the catalog and in generated posting files."""
    v = F.col("value")
    co = V.member(v, "$.company")
    from_files = (recs.filter(F.col("file_name").startswith("dummy-jobs-"))
                  .select(F.when(V.is_object(co), F.try_variant_get(v, "$.company.name", "string"))
                          .otherwise(V.text(co)).alias("company_name")))
    names = catalog.select(F.col("company").alias("company_name")).unionByName(from_files)
    return names.filter(F.col("company_name").isNotNull() & (F.col("company_name") != "")).distinct()


SCRAPED_TEXT_FIELDS = ["company_name", "job_title", "categories", "employment_type", "employment_deadline",
                       "region", "required_skills", "experience", "education", "job_description",
                       "requirements", "scraped_at"]


def _order() -> Column:
    return F.struct("file_name", "line_no", "elem")


def scraped_first_write(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First record per (company_id, company_url) is saved, the rest skipped.

    Values are kept as the record holds them (text as is, lists and objects
    as their JSON text).  Returns (saved rows, counts).  The first record per key is found with a
    partial ``min`` aggregate over the record order, so a company with many
    records never lands in one task.
    """
    v = F.col("value")
    cand = recs.filter(V.has_member(v, "company_url")).select(
        "file_name", "line_no", "elem",
        F.try_variant_get(v, "$.company_id", "int").alias("company_id"),
        F.try_variant_get(v, "$.company_url", "string").alias("company_url"),
        *[F.try_variant_get(v, f"$.{c}", "string").alias(c) for c in SCRAPED_TEXT_FIELDS])
    keyed = cand.filter(F.col("company_id").isNotNull() & F.col("company_url").isNotNull())
    first = (keyed.groupBy("company_id", "company_url")
             .agg(F.min(F.struct(_order().alias("o"), *SCRAPED_TEXT_FIELDS)).alias("r"))
             .select("company_id", "company_url", *[F.col(f"r.{c}").alias(c) for c in SCRAPED_TEXT_FIELDS]))
    counts = cand.agg(F.count(F.lit(1)).alias("records")).crossJoin(
        first.agg(F.count(F.lit(1)).alias("saved"))) \
        .select("saved", (F.col("records") - F.col("saved")).alias("skipped"))
    return first, counts


def company_registry_upsert(recs: DataFrame) -> DataFrame:
    """One row per company name: the first record's id, the latest record's URL."""
    v = F.col("value")
    cand = recs.filter(V.has_member(v, "company_url")).select(
        "file_name", "line_no", "elem",
        V.text(V.member(v, "$.company_name")).alias("company_name"),
        F.try_variant_get(v, "$.company_id", "int").alias("company_id"),
        V.text(V.member(v, "$.company_url")).alias("company_url"))
    cand = cand.filter(F.col("company_name").isNotNull() & (F.col("company_name") != ""))
    return (cand.groupBy("company_name")
            .agg(F.min(F.struct(_order().alias("o"), F.col("company_id").alias("x"))).alias("f"),
                 F.max(F.struct(_order().alias("o"), F.col("company_url").alias("x"))).alias("l"))
            .select("company_name", F.col("f.x").alias("company_id"), F.col("l.x").alias("base_url")))


def search_text_column() -> Column:
    """Index text of a catalog row: its searchable fields joined by spaces."""
    c = F.col
    return join_nonempty(c("title"), c("job_type"), c("occupation"), c("career_type"), c("location"),
                         c("description"), c("requirements"), c("preferred"))


def compose_search_text(catalog: DataFrame) -> DataFrame:
    """The index, similar-posting and offline embedding texts of each catalog row."""
    c = F.col
    return catalog.select(
        "id",
        search_text_column().alias("index_text"),
        join_nonempty(c("title"), c("job_type"), c("occupation"), c("career_type"), c("location"),
                      c("description"), c("requirements")).alias("similar_text"),
        join_nonempty(c("title"), c("job_type"), c("occupation"), c("career_type"), c("education"),
                      c("location"), first_chars(c("description"), 300),
                      first_chars(c("requirements"), 200)).alias("offline_text"))


def stamp_catalog(norm: DataFrame, as_of) -> DataFrame:
    """Normalised rows with catalog timestamps set to the run's as-of time."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    return norm.withColumn("created_at", ts).withColumn("updated_at", ts)


# Python's str.strip() white space, as an RE2 class for the SQL checks below.
_SQL_WS = r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_clean(expr: str) -> str:
    s = f"regexp_replace({expr}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"
    return f"NULLIF({s}, '')"


def _sql_uuid(text: str) -> str:
    h = f"md5({text})"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


_SQL_KEY = f"COALESCE({_sql_clean('position.title')}, 'None') || COALESCE({_sql_clean('company.name')}, 'None')"

ASSIGN_STABLE_IDS_SQL = f"""
SELECT source_file, line_no, {_sql_uuid("'dummy::' || " + _SQL_KEY)} AS stable_id FROM raw_postings
"""


def _sql_placeholder(col: str, prefix: str) -> str:
    return (f"COALESCE({col} IS NULL OR {col} = '' OR starts_with({col}, '{prefix}') OR starts_with({col}, 'UUID') "
            f"OR starts_with({col}, 'xxx') OR NOT contains({col}, '-'), true)")


REPAIR_PLACEHOLDER_IDS_SQL = f"""
SELECT source_file, line_no,
       CASE WHEN {_sql_placeholder('job_id', 'job_')} THEN {_sql_uuid("'dummy::' || " + _SQL_KEY)} ELSE job_id END AS job_id,
       CASE WHEN {_sql_placeholder('company.id', 'company_')}
            THEN {_sql_uuid("'company::' || COALESCE(" + _sql_clean('company.name') + ", 'None')")}
            ELSE company.id END AS company_id,
       {_sql_placeholder('job_id', 'job_')} AS job_repaired,
       {_sql_placeholder('company.id', 'company_')} AS company_repaired
FROM raw_postings
"""


def _sql_join(*parts: str) -> str:
    inner = ", ".join(f"NULLIF({p}, '')" for p in parts)
    s = f"concat_ws(' ', {inner})"
    return f"regexp_replace({s}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


COMPOSE_SEARCH_TEXT_SQL = f"""
SELECT id,
       {_sql_join('title', 'job_type', 'occupation', 'career_type', 'location', 'description', 'requirements',
                  'preferred')} AS index_text,
       {_sql_join('title', 'job_type', 'occupation', 'career_type', 'location', 'description', 'requirements')}
         AS similar_text,
       {_sql_join('title', 'job_type', 'occupation', 'career_type', 'education', 'location',
                  'substr(description, 1, 300)', 'substr(requirements, 1, 200)')} AS offline_text
FROM job_catalog
"""
