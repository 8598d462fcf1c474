"""Dense daily series and running totals over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_days(daily: DataFrame, keys: Sequence[str], day: str, measures: Sequence[str], last: Column) -> DataFrame:
    """One row per key and day from the key's first day through ``last``; added days have zeros.

    ``daily`` has one row per key and day, so a window holds no more than the
    days of the history.  Each row fills the gap up to the key's next one,
    which needs no join with a calendar.
    """
    following = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    spread = (daily.withColumn("_until", F.date_sub(following, 1))
              .select(*keys, *measures, F.col(day).alias("_own"),
                      F.explode(F.sequence(F.col(day), F.coalesce("_until", last))).alias(day)))
    return spread.select(*keys, day, *[F.when(F.col("_own") == F.col(day), F.col(m)).otherwise(0).alias(m) for m in measures])


def running_total(measure: str, period: Sequence[str | Column], day: str) -> Column:
    """Sum of ``measure`` from the first row of the period through the row's day."""
    return F.sum(measure).over(Window.partitionBy(*period).orderBy(day).rowsBetween(Window.unboundedPreceding, 0))
