"""Unbroken runs of consecutive positions (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(rows: DataFrame, day: str, position: str, last: str) -> DataFrame:
    """``rows`` with the place of their ``day`` among all distinct days of ``rows``, from 0, and the ``last`` place.

    The list of days is as long as the history, not as the table, so it is
    broadcast; rows without a day are dropped.
    """
    days = (rows.agg(F.array_sort(F.collect_set(day)).alias("days"))
            .select((F.size("days") - 1).alias(last), F.posexplode("days").alias(position, day)))
    return rows.join(F.broadcast(days), day)


def with_runs(rows: DataFrame, keys: Sequence[str], position: str, run: str) -> DataFrame:
    """``rows`` with a number that rows of one key share if no position is missing between them.

    Rows that repeat a position are told apart by nothing and share their run.
    A key has at most one position per day, so no window grows with the table.
    """
    place = F.dense_rank().over(Window.partitionBy(*keys).orderBy(position))
    return rows.withColumn(run, F.col(position) - place)
