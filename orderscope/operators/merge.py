"""Keyed merges expressed as joins: insert-only and upsert-if-changed.

Both return the rows to write and never delete.  They read the target as a
DataFrame, so the caller decides how to store the result (see ``sources.sinks``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, TimestampNTZType, TimestampType)

_EPOCH = dt.date(1970, 1, 1)


def missing_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Source rows whose key is not in the target (insert-only merge).

    Keys compare with ``=``: a NULL key never matches, so such rows are
    inserted again on every run.  With ``null_safe`` NULL equals NULL and a
    rerun inserts nothing.
    """
    if not null_safe:
        return source.join(target.select(*keys), list(keys), "left_anti")
    tgt = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = None
    for k in keys:
        c = source[k].eqNullSafe(tgt[f"_t_{k}"])
        cond = c if cond is None else cond & c
    return source.join(tgt, cond, "left_anti")


def _null_default(dtype) -> Column:
    if isinstance(dtype, StringType):
        return F.lit("")
    if isinstance(dtype, (LongType, IntegerType, ShortType, DoubleType, FloatType, DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, DateType):
        return F.lit(_EPOCH)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.lit(_EPOCH).cast(dtype)
    if isinstance(dtype, BooleanType):
        return F.lit(False)
    raise TypeError(f"no NULL default for {dtype}")


def changed_condition(old: DataFrame, new: DataFrame, columns: Sequence[str],
                      null_as_default: bool = True) -> Column:
    """True when any column differs once NULL is read as '', 0 or 1970-01-01.

    So a change between NULL and its default is not a change.  With
    ``null_as_default=False`` every change counts, NULL included.
    """
    types = {f.name: f.dataType for f in new.schema.fields}
    cond = F.lit(False)
    if not null_as_default:
        for c in columns:
            cond = cond | ~old[c].eqNullSafe(new[c])
        return cond
    for c in columns:
        d = _null_default(types[c])
        cond = cond | (F.coalesce(old[c], d) != F.coalesce(new[c], d))
    return cond


def upsert_changed(target: DataFrame, source: DataFrame, keys: Sequence[str], compare: Sequence[str],
                   as_of: dt.date, created: str = "created_date", modified: str = "date_last_modified") -> DataFrame:
    """Rows that an upsert writes: new keys, and existing keys whose compared columns changed.

    An inserted row gets ``created`` and ``modified`` = ``as_of``; an updated row
    keeps the target's ``created`` and gets ``modified`` = ``as_of``.  Unchanged
    and target-only rows are not returned.  Keys compare with ``=``.
    """
    tgt = target.alias("t")
    src = source.alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = src.join(tgt, cond, "left")
    matched = F.col(f"t.{keys[0]}").isNotNull()
    for k in keys[1:]:
        matched = matched & F.col(f"t.{k}").isNotNull()
    changed = changed_condition(tgt, src, compare)
    keep = ~matched | changed
    out = []
    for c in source.columns:
        if c == created:
            out.append(F.when(matched, F.col(f"t.{created}")).otherwise(F.lit(as_of)).alias(created))
        elif c == modified:
            out.append(F.lit(as_of).alias(modified))
        else:
            out.append(F.col(f"s.{c}").alias(c))
    return j.filter(keep).select(*out)


def apply_upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after an upsert: target rows not replaced, plus the changed rows."""
    return target.join(changes.select(*keys), list(keys), "left_anti").unionByName(changes)
