"""Unpivoting column groups into rows, and pivots with stable column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def unpivot_groups(df: DataFrame, ids: Sequence[str], label: str,
                   groups: dict[object, dict[str, str | None]], types: dict[str, DataType | str]) -> DataFrame:
    """Turn column tuples into rows: one output row per input row and group.

    ``groups`` maps a label value to ``{output column: input column or None}``.
    A tuple whose values are all NULL is skipped.  Runs as a row-local
    ``inline`` of an array of structs, so it needs no shuffle.
    """
    out_cols = list(types)
    structs = []
    for value, mapping in groups.items():
        fields = [F.lit(value).alias(label)]
        for name in out_cols:
            src = mapping.get(name)
            c: Column = F.col(src) if src else F.lit(None)
            fields.append(c.cast(types[name]).alias(name))
        structs.append(F.struct(*fields))
    exploded = df.select(*ids, F.inline(F.array(*structs)))
    any_value = None
    for name in out_cols:
        cond = F.col(name).isNotNull()
        any_value = cond if any_value is None else (any_value | cond)
    return exploded.filter(any_value)


def pivot_renamed(grouped, pivot_col: str, values: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Pivot over fixed values with columns named ``<alias>_<value>`` in lower case.

    Spark names a multi-aggregate pivot ``<value>_<alias>``; this renames to a
    fixed scheme so callers do not depend on it.
    """
    exprs = [a.alias(name) for name, a in aggs.items()]
    df = grouped.pivot(pivot_col, list(values)).agg(*exprs)
    for v in values:
        for name in aggs:
            src = f"{v}_{name}" if len(aggs) > 1 else v
            df = df.withColumnRenamed(src, f"{name}_{str(v).lower()}")
    return df
