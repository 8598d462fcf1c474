"""Store fulfilment eligibility."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.sources.tables import Tables, snapshot_day

PRIMARY_SOURCE_SYSTEM = "OMS"


def eligibility_days(t: Tables, day: dt.date | None = None, source: str = PRIMARY_SOURCE_SYSTEM) -> DataFrame:
    """In-stock eligibility rows of the primary source system for each day, or for ``day`` only, with the
    product's on-hand total over the reported stores.

    The total is a grouped sum joined back rather than a window, so a product
    stocked in every store is summed with map-side partial aggregation instead
    of being sorted in one task.
    """
    rows = (t.store_inventory if day is None else snapshot_day(t.store_inventory, day)).filter(
        (F.col("source_system_cd") == source) & (F.col("onhand_qty") > 0)).dropDuplicates(
        ["inv_date", "organization_hierarchy_id", "product_id", "source_system_cd"])
    totals = rows.groupBy("inv_date", "product_id").agg(F.sum("onhand_qty").alias("product_onhand_total"))
    return rows.join(totals, ["inv_date", "product_id"]).select(*rows.columns, "product_onhand_total")


def store_eligibility_report(t: Tables, as_of: dt.date, source: str = PRIMARY_SOURCE_SYSTEM) -> DataFrame:
    """Yesterday's eligibility rows (see ``eligibility_days``)."""
    return eligibility_days(t, as_of - dt.timedelta(days=1), source)
