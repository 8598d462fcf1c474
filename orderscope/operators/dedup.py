"""Dropping delivered copies of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows with equal keys are exact copies.

    Rows move to their key's partition before copies are dropped.  Keeping a first
    row that has text columns takes a sort, which would otherwise hold a whole
    input split, many times larger in memory than in its file.  For a few columns
    that are known to be equal, ``distinct()`` can be cheaper.  Project the needed
    columns first, so that the shuffle carries only those.
    """
    return df.repartition(*keys).dropDuplicates(list(keys))
