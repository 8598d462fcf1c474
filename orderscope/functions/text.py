"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading run of ASCII letters, spaces and dots: the family part of a browser string.
BROWSER_FAMILY_PATTERN = r"^[A-Za-z. ]+"


def browser_family(c: Column | str) -> Column:
    """'Mobile Safari 17.1' -> 'Mobile Safari'; NULL when the text starts with anything else."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_substr(col, F.lit(BROWSER_FAMILY_PATTERN)))


def clean_code(c: Column | str, unknown: str = "UNKNOWN") -> Column:
    """Upper-cased, trimmed code; NULL or blank becomes ``unknown``."""
    col = F.col(c) if isinstance(c, str) else c
    v = F.upper(F.trim(col))
    return F.when(v.isNull() | (v == ""), F.lit(unknown)).otherwise(v)
