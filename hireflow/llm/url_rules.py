"""URL filtering by given rules and by association rules mined from them.

A short list of hosts and paths decides the URLs that it covers.  Those serve
as labelled examples: frequent combinations of URL tokens are mined from them,
and combinations that nearly always come with one verdict become rules for
the URLs that no given rule covers.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Rules with a smaller share of the labelled URLs, or less often right, are pruned.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
_VERDICT = "verdict:"


def with_host_and_path(rows: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return rows.withColumn("host", host).withColumn("path", F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def given_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; NULL if none fits.

    A rule is (verdict, host and path), as in ``("block", "example.org/es/")``.
    It fits its host and all subdomains, for paths that start with its own.
    """
    fitting = None
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, found) if fitting is None else fitting.when(fits, found)
    return fitting


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: labels of the host, and words of the path without digits."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.translate(path, "0123456789", ""), "[^\\p{L}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.isin("host:", "path:")))


def token_items(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """One row with ``items``, a map from each frequent token to the item that stands for it.

    Tokens that occur in exactly the same labelled URLs share an item, the
    first of them.  Otherwise mining would list every combination of them,
    twice as many with each further token.  The support bounds the map.
    """
    least = F.ceil(F.lit(labelled.count()) * min_support)
    numbered = labelled.select("tokens", F.xxhash64(F.monotonically_increasing_id()).alias("url"))
    seen = (numbered.select("url", F.explode("tokens").alias("token"))
                    .groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("url").alias("urls")).where(F.col("n") >= least))
    together = seen.groupBy("n", "urls").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    pairs = together.select(F.explode("tokens").alias("token"), F.col("tokens")[0].alias("item"))
    return pairs.agg(F.map_from_entries(F.collect_list(F.struct("token", "item"))).alias("items"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``needs`` (tokens), ``says`` (verdict) and ``confidence`` from rows with ``tokens`` and ``verdict``.

    The support bounds their number whatever the size of the table.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    told = F.element_at("consequent", 1)
    return (model.associationRules.where(told.startswith(_VERDICT))
                 .select(F.col("antecedent").alias("needs"), F.substring(told, len(_VERDICT) + 1, 100).alias("says"), "confidence"))


def judge_by_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict per distinct ``known`` (tokens that occur in rules): ``known``, ``judged``.

    An inverted index from tokens to rules finds the candidates; a rule
    applies when all of its tokens were met.  The most confident rule wins,
    then the one with more tokens, then ``block``.
    """
    index = rules.withColumn("rule_id", F.xxhash64("needs", "says")).withColumn("token", F.explode("needs"))
    met = (rows.select("known").distinct().select("known", F.explode("known").alias("token")).join(index, "token")
               .groupBy("known", "rule_id").agg(F.count(F.lit(1)).alias("n"), F.first("needs").alias("needs"),
                                                F.first("says").alias("says"), F.first("confidence").alias("confidence"))
               .where(F.col("n") == F.size("needs")))
    return met.groupBy("known").agg(F.max_by("says", F.struct("confidence", F.size("needs"), "says")).alias("judged"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url", min_support: float = MIN_SUPPORT,
                min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    URLs that neither a given nor a mined rule covers are allowed, among them
    NULL and malformed ones.
    """
    fields = ["host", "path", "rule", "verdict"]
    whole = F.struct(F.lit(None).alias("__none"), *[F.col(f"`{c}`") for c in pages.columns if c not in fields]).alias("row")
    rows = with_host_and_path(pages.select(whole, F.col(url_col).alias("url")))
    rows = (rows.withColumn("given", given_rule(F.col("host"), F.col("path"), rules))
                .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    items = token_items(rows.where("given is not null").select("tokens"), min_support).checkpoint()
    rows = (rows.crossJoin(F.broadcast(items))  # one row, at most 1 / min_support tokens per token of a URL
                .withColumn("tokens", F.array_distinct(F.array_compact(F.transform("tokens", lambda t: F.try_element_at("items", t))))).drop("items"))
    labelled = rows.where("given is not null").select("tokens", F.col("given.verdict").alias("verdict"))
    mined = mine_rules(labelled, min_support, min_confidence).checkpoint()
    used = mined.select(F.explode("needs").alias("token")).agg(F.sort_array(F.collect_set("token")).alias("used"))
    rows = rows.crossJoin(F.broadcast(used)).withColumn("known", F.sort_array(F.array_intersect("tokens", "used")))
    judged = judge_by_rules(rows.where("given is null"), mined)
    return (rows.join(judged, "known", "left")
                .select("row.*", "host", "path", F.col("given.rule").alias("rule"),
                        F.coalesce("given.verdict", "judged", F.lit(ALLOW)).alias("verdict")).drop("__none"))
