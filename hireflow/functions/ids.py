"""Deterministic ids derived from content, so task retries always agree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_uuid(text: Column) -> Column:
    """MD5 of the UTF-8 text as 32 lower-case hex digits printed 8-4-4-4-12.

    No version bits are set; the digest is only re-grouped with dashes.
    """
    h = F.md5(text.cast("string"))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def stable_id(source: str, key: Column) -> Column:
    """Id of ``'<source>::<key>'``."""
    return md5_uuid(F.concat(F.lit(f"{source}::"), key))
