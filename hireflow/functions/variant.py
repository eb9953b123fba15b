"""Helpers for JSON records held as Variant values.

The import folder mixes shapes: a member may be an object in one record and
plain text in the next.  Variant keeps each record as parsed JSON so these
helpers can ask, per row, what a member holds.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parse_json(text: Column) -> Column:
    """The text as a Variant when it is one JSON value and nothing else; NULL otherwise.

    Spark's parser ignores what follows the first value.  Inside brackets and
    as a member of an object such a rest is a syntax error for at least one
    of the two, so both have to parse.  Of repeated member names the last
    value counts, as in common JSON readers.
    """
    SparkSession.getActiveSession().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(whole, F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant"))


def member(v: Column, path: str) -> Column:
    """The member at a JSON path as a Variant; SQL NULL when the member is absent."""
    return F.try_variant_get(v, path, "variant")


def has_member(v: Column, name: str) -> Column:
    """True when the object has the member, even if its value is JSON null."""
    return F.coalesce(member(v, f"$.{name}").isNotNull(), F.lit(False))


def kind(v: Column) -> Column:
    """Type name of a Variant value ('STRING', 'BIGINT', 'ARRAY<...>', 'OBJECT<...>', 'VOID', ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def _scalar_text(v: Column) -> Column:
    k = kind(v)
    txt = F.try_variant_get(v, "$", "string")
    return (F.when(k == "BOOLEAN", F.when(txt == "true", F.lit("True")).otherwise(F.lit("False")))
             .when(k == "VOID", F.lit(None).cast("string"))
             .otherwise(txt))


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: NULL, '', 0, false, [] and {} are false."""
    k = kind(v)
    txt = F.try_variant_get(v, "$", "string")
    num = F.try_variant_get(v, "$", "double")
    size = F.coalesce(F.size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0))
    return F.coalesce(
        F.when(v.isNull(), F.lit(False))
         .when(k == "VOID", F.lit(False))
         .when(k == "STRING", txt != "")
         .when(k == "BOOLEAN", txt == "true")
         .when(k.startswith("ARRAY"), size > 0)
         .when(k.startswith("OBJECT"), F.length(F.to_json(v)) > 2)
         .otherwise(num != 0),
        F.lit(False))


def text(v: Column) -> Column:
    """A JSON value as text: strings as they are, numbers as written, a list as its
    truthy items joined by ', ', an object as JSON; NULL for absent or null."""
    items = F.try_variant_get(v, "$", "array<variant>")
    joined = F.array_join(F.transform(F.filter(items, truthy),
                                      lambda e: F.coalesce(_scalar_text(e), F.lit(""))), ", ")
    return (F.when(is_array(v), joined)
             .when(is_object(v), F.to_json(v))
             .otherwise(_scalar_text(v)))


def first_truthy(v: Column, *names: str) -> Column:
    """First member among ``names`` whose value is truthy (like chained Python ``or``)."""
    expr = None
    for name in reversed(names):
        m = member(v, f"$.{name}")
        expr = F.when(truthy(m), m) if expr is None else F.when(truthy(m), m).otherwise(expr)
    return expr


def member_table(v: Column, names: list[str]) -> Column:
    """Array of (present, truthy, text) structs, one per member name, in the given order.

    The per-member logic is one lambda applied to an array of members, so
    Spark generates its code once instead of once per member.
    """
    arr = F.array(*[F.struct(has_member(v, n).alias("p"), member(v, f"$.{n}").alias("m")) for n in names])
    return F.transform(arr, lambda e: F.struct(e["p"].alias("p"), truthy(e["m"]).alias("t"),
                                               text(e["m"]).alias("x")))


def pick_text(table: Column, names: list[str], *wanted: str) -> Column:
    """Text of the first truthy member among ``wanted`` from a member table."""
    out = None
    for name in reversed(wanted):
        e = table[names.index(name)]
        out = F.when(e["t"], e["x"]) if out is None else F.when(e["t"], e["x"]).otherwise(out)
    return out


def member_text(table: Column, names: list[str], name: str) -> Column:
    """Text of one member from a member table (NULL when absent or null)."""
    return table[names.index(name)]["x"]


def member_present(table: Column, names: list[str], name: str) -> Column:
    return table[names.index(name)]["p"]
