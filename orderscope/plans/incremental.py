"""Incremental loads that absorb late data by recomputing recent days.

* Segment staging appends only unseen (date, store, order) keys.
* The order match table is rebuilt for a lookback and its dates replaced.
* The marketing summary is recomputed for a lookback and upserted, updating a
  row only when one of its columns really changed.

Results that depend on the table they replace are first materialised in a
staging folder, so the overwrite never reads its own output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope import config
from orderscope.config import DateWindow
from orderscope.operators.merge import apply_upsert, missing_rows, upsert_changed
from orderscope.plans import clickstream, marketing
from orderscope.sources import sinks
from orderscope.sources.tables import Tables

SEGMENT_KEYS = ("tran_date", "_webstore_key", "_order_id")
SEGMENT_SCHEMA = "tran_date DATE, _webstore_key BIGINT, _order_id BIGINT"


def segment_orders(t: Tables, segment: str, window: DateWindow) -> DataFrame:
    """Distinct (date, store, order) keys of a segment's order-bearing hits in the window."""
    return (t.site_hit.filter(window.contains("tran_date") & F.col("_order_id").isNotNull()
                              & F.array_contains("segments", segment))
            .select(*SEGMENT_KEYS).distinct())


def stage_segment_orders(spark: SparkSession, t: Tables, target: str, as_of: dt.date,
                         segment: str = "app_main", days: int = config.REFRESH_LOOKBACK_DAYS) -> DataFrame:
    """Append a segment's unseen keys of run date - ``days`` through run date to ``target``.

    Creates the typed table when absent.  Insert-only: nothing is updated or
    deleted, and a key with a NULL part never matches, so it is appended again
    on every run.  Returns the target table.
    """
    sinks.create_table(spark, target, SEGMENT_SCHEMA)
    current = sinks.read_output(spark, target, SEGMENT_SCHEMA)
    source = segment_orders(t, segment, config.lookback(as_of, days, include_today=True))
    sinks.append_rows(missing_rows(current, source, SEGMENT_KEYS), target)
    return sinks.read_output(spark, target, SEGMENT_SCHEMA)


def refresh_order_match(spark: SparkSession, t: Tables, target: str, window: DateWindow, staff_from: dt.date) -> None:
    """Recompute the order match for ``window`` and replace those dates in ``target``."""
    rows = sinks.stage(spark, clickstream.complete_order_match(t, window, staff_from), "order-match")
    dates = spark.createDataFrame([(window.start + dt.timedelta(days=k),) for k in range(window.days)], "match_date date")
    sinks.replace_dates(rows, target, "match_date", dates)


def order_match_refresh(spark: SparkSession, t: Tables, target: str, as_of: dt.date,
                        backfill: DateWindow = config.RECONCILIATION_WINDOW,
                        days: int = config.REFRESH_LOOKBACK_DAYS) -> DataFrame:
    """Keep the order match table current: backfill it when absent, then rebuild the
    last ``days`` days before the run date so late hits and orders are absorbed."""
    if not sinks.path_exists(spark, target):
        refresh_order_match(spark, t, target, backfill, backfill.start)
    refresh_order_match(spark, t, target, config.lookback(as_of, days, include_today=False), backfill.start)
    return sinks.read_output(spark, target).select(*clickstream.order_match(t, backfill).columns)


def upsert_partitions(spark: SparkSession, target: str, source: DataFrame, keys: Sequence[str],
                      compare: Sequence[str], as_of: dt.date, partition_col: str) -> DataFrame:
    """Upsert ``source`` into the partitioned table ``target`` and return the changed rows.

    Only partitions that gain a row, or lose one because an update moved it to
    another partition, are rewritten.
    """
    current = sinks.read_output(spark, target)
    changes = sinks.stage(spark, upsert_changed(current, source, keys, compare, as_of), "upsert-changes")
    moved_from = current.join(changes.select(*keys), list(keys), "left_semi").select(partition_col)
    touched = changes.select(partition_col).union(moved_from).distinct()
    affected = current.join(touched, partition_col, "left_semi")
    rewritten = sinks.stage(spark, apply_upsert(affected, changes, keys), "upsert-partitions")
    sinks.replace_dates(rewritten, target, partition_col, touched)
    return changes


SUMMARY_KEYS = ("order_header_key",)


def summary_compare_columns() -> list[str]:
    return [c for c in marketing.summary_columns()
            if c not in (*SUMMARY_KEYS, "created_date", "date_last_modified")]


def order_marketing_refresh(spark: SparkSession, t: Tables, target: str, as_of: dt.date,
                            days: int = config.REFRESH_LOOKBACK_DAYS) -> DataFrame:
    """Recompute the marketing summary for the last ``days`` days (not before the fiscal
    year start) and upsert the changed rows into the fiscal-year table ``target``.

    A missing table is first backfilled with the summary as of the previous day.
    """
    if not sinks.path_exists(spark, target):
        prev = as_of - dt.timedelta(days=1)
        year = config.year_to_yesterday(prev)
        first = marketing.order_marketing_summary(t, year, prev, clickstream.complete_order_match(t, year, year.start))
        sinks.replace_table(sinks.stage(spark, first, "marketing-year"), target, ["order_date"])
    window = config.lookback(as_of, days, include_today=False, clamp_to_fiscal_start=True)
    matched = clickstream.complete_order_match(t, window, config.fiscal_start(window.end))
    recent = marketing.order_marketing_summary(t, window, as_of, matched)
    upsert_partitions(spark, target, recent, SUMMARY_KEYS, summary_compare_columns(), as_of, "order_date")
    return sinks.read_output(spark, target).select(*marketing.summary_columns())
