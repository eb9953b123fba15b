"""Text rules shared by the normalisers, search and prompt builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space (str.isspace), written
# as a Java regex class so Spark strips exactly the same set.
_WS = "[\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

# Search tokens: maximal runs of Unicode letters and digits.
TOKEN_PATTERN = "[\\p{L}\\p{N}]+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode, like Python's strip)."""
    return F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")


def clean(col: Column) -> Column:
    """Strip surrounding white space; an empty result becomes NULL."""
    s = strip_ws(col)
    return F.when(s == "", F.lit(None)).otherwise(s)


def none_text(col: Column) -> Column:
    """Write NULL as the text 'None', as string formatting of a missing value does."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def nonempty(col: Column) -> Column:
    """NULL for NULL or the empty string, else the value unchanged."""
    return F.when(col == "", F.lit(None)).otherwise(col)


def join_nonempty(*cols: Column, sep: str = " ") -> Column:
    """Join the non-NULL, non-empty parts with ``sep`` and strip the result.

    Parts are not trimmed themselves; an all-empty list gives ''.
    """
    return strip_ws(F.concat_ws(sep, *[nonempty(c) for c in cols]))


def bullet_lines(arr: Column) -> Column:
    """Non-empty items as '- item' lines joined by newline; NULL when none."""
    items = F.filter(arr, lambda x: x.isNotNull() & (x != ""))
    text = F.array_join(F.transform(items, lambda x: F.concat(F.lit("- "), x)), "\n")
    return F.when(F.size(items) > 0, text)


def tokens(col: Column) -> Column:
    """Lower-cased letter/digit runs of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


def first_chars(col: Column, n: int) -> Column:
    """First ``n`` characters (code points)."""
    return F.substring(col, 1, n)
