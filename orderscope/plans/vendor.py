"""Vendor-direct (drop-ship) order lines: ship deadlines, on-time shipping and the
line lifecycle of demand, cancels, declines, open and fulfilled units.

Amounts that are summed read one ledger row per ``txn_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope import config
from orderscope.config import DateWindow
from orderscope.functions import dates as D
from orderscope.functions.money import MONEY, capped, cost_of, prorate, unit_cost
from orderscope.operators.dedup import one_per_key
from orderscope.sources.tables import Tables, snapshot_day


def _ledger(t: Tables, txn_type: str, *, distinct: bool = True) -> DataFrame:
    df = t.line_txn.filter(F.col("txn_type") == txn_type)
    return one_per_key(df, ["txn_id"]) if distinct else df


def _vendor_fulfilments(t: Tables) -> DataFrame:
    return t.fulfillment.filter(F.col("fulfill_channel") == config.VENDOR_CHANNEL)


def _cost(units: str | F.Column) -> F.Column:
    return cost_of(F.col(units) if isinstance(units, str) else units, unit_cost())


def ship_deadline(t: Tables, grace_all_days: bool = False) -> DataFrame:
    """Ship deadline (23:59:59 on the estimated ship day) and the Friday grace
    deadline (Monday noon) per vendor allocation; see ``dates.grace_deadline``."""
    alloc = (_ledger(t, "ALLOC", distinct=False)
             .join(_vendor_fulfilments(t).select("order_fulfill_key"), "order_fulfill_key", "left_semi")
             .select("order_sku_key", "order_fulfill_key", F.col("txn_date").alias("alloc_date"),
                     F.col("vdc_estimated_ship_dttm").alias("est_ship_dttm"))
             .distinct())
    return alloc.select("*", D.ship_deadline("est_ship_dttm").alias("ship_deadline"),
                        D.grace_deadline("est_ship_dttm", grace_all_days).alias("grace_deadline"))


def vendor_on_time_shipped(t: Tables, grace_all_days: bool = False) -> DataFrame:
    """Whether each vendor-shipped line met its ship deadline and Friday grace deadline
    under every allocation it had; NULL when it had none."""
    ship = (_ledger(t, "SHIP", distinct=False).filter(F.col("order_delivery_key") != -1)
            .join(_vendor_fulfilments(t).select("order_fulfill_key"), "order_fulfill_key", "left_semi")
            .select("order_delivery_key", "order_fulfill_key", "order_sku_key").distinct())
    shipped = ship.join(t.parcel.select("order_delivery_key", "actual_shipped_dttm"), "order_delivery_key", "left")
    j = shipped.join(ship_deadline(t, grace_all_days), ["order_sku_key", "order_fulfill_key"], "left")
    s = F.col("actual_shipped_dttm")

    def all_pass(cond):
        passed = F.min(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")
        return F.when(F.count("alloc_date") > 0, passed)

    return j.groupBy("order_delivery_key", "order_fulfill_key", "order_sku_key").agg(
        all_pass(s <= F.col("ship_deadline")).alias("shipped_on_time"),
        all_pass(s <= F.col("grace_deadline")).alias("shipped_on_time_grace"))


def line_demand(t: Tables, window: DateWindow) -> DataFrame:
    """Ordered units, amount and cost per line; cost at average else current cost."""
    return (t.order_line.filter(window.contains("order_date"))
            .select("order_sku_key", F.col("orig_tot_units").alias("demand_units"),
                    F.col("orig_tot_extended_amt").alias("demand_amt"),
                    unit_cost().alias("unit_cost"), _cost("orig_tot_units").alias("demand_cost")))


def line_cancels(t: Tables, window: DateWindow) -> DataFrame:
    """Cancelled units, amount and cost per vendor-designated line, each cancel capped
    at what was ordered; the greatest reason, NULL read as 'Unk'."""
    lines = (t.order_line.filter(window.contains("order_date")
                                 & F.col("designated_ff_channel").isin(config.VENDOR_CHANNEL, "MULT"))
             .select("order_sku_key", "orig_tot_units", "orig_tot_extended_amt", "sku_average_cost",
                     "sku_current_cost"))
    cancels = (_ledger(t, "CANCEL").filter(window.contains("txn_date"))
               .select("order_sku_key", "units", "amount", "reason_code", "reason_desc"))
    j = cancels.join(lines, "order_sku_key")
    g = j.groupBy("order_sku_key", "sku_average_cost", "sku_current_cost").agg(
        F.sum(capped(F.col("units"), F.col("orig_tot_units"))).alias("cancel_units"),
        F.sum(capped(F.col("amount"), F.col("orig_tot_extended_amt"))).cast(MONEY).alias("cancel_amt"),
        F.max(F.coalesce("reason_code", F.lit("Unk"))).alias("cancel_reason_code"),
        F.max(F.coalesce("reason_desc", F.lit("Unk"))).alias("cancel_reason_desc"))
    return g.select("order_sku_key", "cancel_units", "cancel_amt", _cost("cancel_units").alias("cancel_cost"),
                    "cancel_reason_code", "cancel_reason_desc")


def line_declines(t: Tables) -> DataFrame:
    """Units declined by the vendor per (line, fulfilment, reason), over all dates."""
    return (_ledger(t, "ALLOC").filter(F.col("reason_code").isNotNull())
            .groupBy("order_sku_key", "order_fulfill_key", "reason_code")
            .agg(F.max("reason_desc").alias("decline_reason_desc"),
                 F.sum("decline_units").alias("declined_units")))


def open_allocated(t: Tables, window: DateWindow) -> DataFrame:
    """Open vendor allocations per (line, fulfilment): units net of declines, with the
    line amount prorated to them and their cost."""
    ful = (_vendor_fulfilments(t)
           .filter(F.col("distribution_fulfill_status_cd").isin(*config.OPEN_FULFILL_STATUSES))
           .select("order_fulfill_key"))
    status = F.col("order_sku_status_desc")
    lines = (t.order_line
             .filter(window.contains("order_date")
                     & (status.isNull() | ~status.isin(*config.CLOSED_LINE_STATUSES)))
             .select("order_sku_key", "orig_tot_units", "orig_tot_extended_amt", "sku_average_cost",
                     "sku_current_cost"))
    alloc = (_ledger(t, "ALLOC").select("order_sku_key", "order_fulfill_key", "units", "decline_units")
             .join(ful, "order_fulfill_key", "left_semi").join(lines, "order_sku_key"))
    net = F.col("units") - F.coalesce("decline_units", F.lit(0))
    rows = alloc.select("order_sku_key", "order_fulfill_key", net.alias("net"),
                        prorate(F.col("orig_tot_extended_amt"), net, F.col("orig_tot_units")).alias("amt"),
                        _cost(net).alias("cost"))
    return rows.groupBy("order_sku_key", "order_fulfill_key").agg(
        F.sum("net").alias("open_units"), F.sum("amt").cast(MONEY).alias("open_amt"),
        F.sum("cost").cast(MONEY).alias("open_cost"))


def open_orders(t: Tables, window: DateWindow) -> DataFrame:
    """Open vendor-direct demand per line: open allocations, plus open VDC lines with
    nothing allocated at full value; only for reportable order sources."""
    allocated = open_allocated(t, window)
    lines = (t.order_line
             .filter(window.contains("order_date") & (F.col("designated_ff_channel") == config.VENDOR_CHANNEL)
                     & F.col("order_sku_status_desc").isin(*config.OPEN_LINE_STATUSES)))
    unallocated = (lines.join(allocated.select("order_sku_key"), "order_sku_key", "left_anti")
                   .select("order_sku_key", F.col("orig_tot_units").alias("open_units"),
                           F.col("orig_tot_extended_amt").alias("open_amt"),
                           _cost("orig_tot_units").alias("open_cost")))
    both = allocated.drop("order_fulfill_key").unionByName(unallocated)
    src = F.col("order_source_code")
    reportable = (t.order_line.select("order_sku_key", "order_header_key")
                  .join(t.order_header.filter(src.isNotNull() & (src != "RESHIP")).select("order_header_key"),
                        "order_header_key", "left_semi")
                  .select("order_sku_key"))
    return (both.join(reportable, "order_sku_key", "left_semi")
            .groupBy("order_sku_key")
            .agg(F.sum("open_units").alias("open_units"), F.sum("open_amt").cast(MONEY).alias("open_amt"),
                 F.sum("open_cost").cast(MONEY).alias("open_cost")))


def line_fulfilled(t: Tables, window: DateWindow) -> DataFrame:
    """Shipped units, amount and cost per (line, fulfilment, channel) within the window."""
    ship = (_ledger(t, "SHIP").filter(window.contains("txn_date"))
            .select("order_sku_key", "order_fulfill_key", "order_delivery_key", "units", "amount", "unit_cost")
            .join(t.parcel.select("order_delivery_key"), "order_delivery_key", "left_semi")
            .join(t.fulfillment.select("order_fulfill_key", "fulfill_channel"), "order_fulfill_key"))
    return ship.groupBy("order_sku_key", "order_fulfill_key", "fulfill_channel").agg(
        F.sum("units").alias("fulfilled_units"), F.sum("amount").cast(MONEY).alias("fulfilled_amt"),
        F.sum((F.col("units").cast("decimal(20,0)") * F.col("unit_cost")).cast(MONEY))
         .cast(MONEY).alias("fulfilled_cost"))


def vendor_ship_compliance_weekly(t: Tables) -> DataFrame:
    """Weekly scorecard per drop-ship vendor: shipped lines, on-time and grace on-time
    lines, on-time rate and units the vendor declined that week."""
    vendors = t.fulfillment.select("order_fulfill_key", "fulfill_vendor_key")
    shipped = (vendor_on_time_shipped(t)
               .join(vendors, "order_fulfill_key")
               .filter(F.col("fulfill_vendor_key").isNotNull())
               .join(t.parcel.select("order_delivery_key", "actual_shipped_date"), "order_delivery_key", "left")
               .withColumn("week_start", D.week_start("actual_shipped_date")))
    g = shipped.groupBy("fulfill_vendor_key", "week_start").agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.count(F.when(F.col("shipped_on_time") == 1, F.lit(1))).alias("on_time_lines"),
        F.count(F.when(F.col("shipped_on_time_grace") == 1, F.lit(1))).alias("grace_lines"))
    declines = (_ledger(t, "ALLOC").select("order_fulfill_key", "txn_date", "decline_units")
                .join(vendors.filter(F.col("fulfill_vendor_key").isNotNull()), "order_fulfill_key")
                .groupBy("fulfill_vendor_key", D.week_start("txn_date").alias("week_start"))
                .agg(F.sum("decline_units").alias("declined")))
    j = g.join(declines, ["fulfill_vendor_key", "week_start"], "left")
    return j.select("fulfill_vendor_key", "week_start", "shipped_lines", "on_time_lines", "grace_lines",
                    (F.col("on_time_lines") / F.col("shipped_lines")).cast("double").alias("on_time_rate"),
                    F.coalesce("declined", F.lit(0)).cast("long").alias("declined_units"))


# Age buckets of open demand, in days since the order: (label, first day, last day).
AGE_BUCKETS = (("0-2", 0, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11+", 11, None))


def cancel_reasons_weekly(t: Tables, window: DateWindow) -> DataFrame:
    """Weekly cancels of vendor-designated lines per reason: lines hit, and units and
    amount with each cancel capped at what was ordered."""
    lines = (t.order_line.filter(window.contains("order_date")
                                 & F.col("designated_ff_channel").isin(config.VENDOR_CHANNEL, "MULT"))
             .select("order_sku_key", "orig_tot_units", "orig_tot_extended_amt"))
    cancels = (_ledger(t, "CANCEL").filter(window.contains("txn_date"))
               .select("order_sku_key", "txn_date", "units", "amount", "reason_code")
               .join(lines, "order_sku_key"))
    return (cancels.groupBy(D.week_start("txn_date").alias("week_start"),
                            F.coalesce("reason_code", F.lit("Unk")).alias("cancel_reason_code"))
            .agg(F.count_distinct("order_sku_key").alias("lines"),
                 F.sum(capped(F.col("units"), F.col("orig_tot_units"))).alias("cancel_units"),
                 F.sum(capped(F.col("amount"), F.col("orig_tot_extended_amt"))).cast(MONEY).alias("cancel_amt")))


def open_order_aging(t: Tables, window: DateWindow, as_of) -> DataFrame:
    """Open vendor-direct demand per store and age bucket (days from order to run date)."""
    age = F.datediff(F.lit(as_of), F.col("order_date"))
    bucket = None
    for label, lo, hi in AGE_BUCKETS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    lines = t.order_line.select("order_sku_key", "webstore_key", "order_date")
    return (open_orders(t, window).join(lines, "order_sku_key")
            .groupBy("webstore_key", bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("open_units").alias("open_units"),
                 F.sum("open_amt").cast(MONEY).alias("open_amt")))


def vendor_stock_shortfall(t: Tables, window: DateWindow, day) -> DataFrame:
    """Open vendor-direct demand per product against the vendor's available stock on ``day``.

    Unknown or negative stock counts as none.
    """
    demand = (open_orders(t, window).join(t.order_line.select("order_sku_key", "product_id"), "order_sku_key").groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("open_lines"), F.sum(F.coalesce("open_units", F.lit(0))).alias("open_units"),
                   F.sum(F.coalesce("open_amt", F.lit(0))).cast(MONEY).alias("open_amt")))
    stock = (snapshot_day(t.catalog_snapshot, day)
             .select("product_id", F.col("primary_vendor_number").alias("vendor_number"), F.col("primary_vendor_name").alias("vendor_name"),
                     "vdc_atp_qty").distinct())
    short = F.col("open_units") - F.greatest(F.coalesce("vdc_atp_qty", F.lit(0)), F.lit(0))
    return demand.join(stock, "product_id", "left").select(
        "product_id", "vendor_number", "vendor_name", "open_lines", "open_units", "open_amt", "vdc_atp_qty",
        F.greatest(short, F.lit(0)).alias("shortfall_units"))
