"""Wide fact tables built from the delivery and vendor building blocks.

* ``otd_package_fact``: one row per shipped (parcel, fulfilment) with dates,
  promise range, delivery class, counters, lead times, flags and margin.
* ``vendor_package_line_fact``: one row per vendor-shipped (parcel,
  fulfilment, line) with ship deadlines and on-time ship flags.
* ``vendor_order_line_fact``: one row per vendor allocation with the line's
  demand, cancels, declines, open and fulfilled quantities.

The line-level sums are taken on one ledger row per ``txn_id`` and the rollups
run on the parcel key, so the joins that follow keep the parcel partitioning
where the planner can reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope import config
from orderscope.config import DateWindow
from orderscope.functions import dates as D
from orderscope.functions.money import MONEY, capped, cost_of, prorate, unit_cost
from orderscope.plans import delivery, vendor
from orderscope.sources.tables import Tables


def _shipped_line_measures(t: Tables) -> DataFrame:
    """Per shipped (parcel, fulfilment, line): units, revenue and cost at ordered units."""
    return (delivery.ship_rows(t, distinct=True)
            .groupBy("order_delivery_key", "order_fulfill_key", "order_sku_key", "order_header_key")
            .agg(F.sum("units").alias("units"), F.sum("amount").alias("revenue"),
                 F.max("unit_cost").alias("ship_unit_cost")))


def _parcels_per_order() -> Column:
    """Distinct parcels of each row's order, in one pass over the rows.

    An order has few parcels, so the set stays small.  Order numbers won't do
    as a key: different orders can share one.
    """
    order = Window.partitionBy("order_header_key")
    return F.size(F.collect_set("order_delivery_key").over(order)).cast("long")


def _modes(t: Tables, prefix: str = "") -> DataFrame:
    m = t.shipping_mode.select("fulfillment_mode_key", "fulfillment_mode_code", "shipping_definition",
                               "service_level_desc")
    if prefix:
        m = m.select(*[F.col(c).alias(prefix + c) for c in m.columns])
    return m


def otd_package_fact(t: Tables, window: DateWindow, *, partner_feed: bool = False) -> DataFrame:
    """Package-level delivery fact over lines ordered in ``window``.

    Requested and actual shipping modes and the first allocation are required
    (inner joins), so parcels of lines never allocated or with an unknown mode
    are left out.  With ``partner_feed`` the partner's DELIVERED feed
    overrides the delivery status and fills a missing delivery date.
    """
    lines = (t.order_line.filter(window.contains("order_date"))
             .select("order_sku_key", "order_date", "promise_date", "start_promise_date", "po_box_cd",
                     "web_special_order_flg", "hot_market_flg", "presale_flg", "clearance_type_key",
                     "cust_req_fulfillment_mode_key", "orig_tot_units", "product_id",
                     F.col("webstore_key").alias("line_webstore_key")))
    orders = t.order_header.select("order_header_key", "web_ord_num", "order_source_code", "order_status_desc",
                                   "demand_ind", "order_placed_dttm", "order_dmd_units", "order_dmd_amt",
                                   "order_dmd_sku_cnt")
    ful = (t.fulfillment.filter(F.col("fulfill_channel").isin(*config.SHIP_CHANNELS))
           .select("order_fulfill_key", "order_fulfill_number", "fulfill_channel", "fulfillment_location_cd",
                   "fulfill_organization_hierarchy_id", "fulfill_vendor_key", "ship_state", "ship_zip",
                   "distribution_fulfill_status", "distribution_create_dttm", "first_distribution_ind"))
    parcels = (t.parcel.filter(F.col("order_delivery_key") != -1)
               .select("order_delivery_key", "tracking_number", "sci_tc_lpn_id", "carrier_code",
                       "fulfillment_mode_key", "package_type_descr", "delivery_status_cd", "delivery_status",
                       "parcel_zone", "carrier_billed_weight_lbs", "actual_shipped_date", "actual_shipped_dttm",
                       "local_origin_scan_date", "local_delivery_date", "local_delivery_dttm")
               .join(delivery.carrier_pickup_dates(t).drop("pickup_missing"), "order_delivery_key", "left"))
    if partner_feed:
        override = delivery.partner_deliveries(t)
        parcels = (parcels.drop("delivery_status_cd", "delivery_status", "local_delivery_date")
                   .join(override, "order_delivery_key", "left")
                   .withColumn("partner_confirmed", F.coalesce("partner_confirmed", F.lit(0)).cast("long"))
                   .withColumn("local_delivery_dttm", F.coalesce("local_delivery_dttm", "partner_dttm")).drop("partner_dttm"))
    promise = delivery.promise_context(t, window).withColumnRenamed("tran_date", "order_date") \
        .withColumnRenamed("_order_id", "web_ord_num").withColumnRenamed("_sku", "product_id") \
        .withColumnRenamed("_webstore_key", "line_webstore_key")
    rows = (_shipped_line_measures(t)
            .join(lines, "order_sku_key")
            .join(orders, "order_header_key")
            .join(ful, "order_fulfill_key")
            .join(delivery.first_allocation_date(t), "order_sku_key")
            .join(_modes(t, "req_"), F.col("cust_req_fulfillment_mode_key") == F.col("req_fulfillment_mode_key"))
            .join(promise, ["order_date", "web_ord_num", "product_id", "line_webstore_key"], "left")
            .join(parcels, "order_delivery_key")
            .join(_modes(t), "fulfillment_mode_key"))
    valid_start = F.col("order_date") >= F.lit(config.START_PROMISE_VALID_FROM)
    rows = rows.withColumn("start_promise_date", F.when(valid_start, F.col("start_promise_date")))
    flags = delivery.line_flag_columns()
    line_cost = F.round(F.col("ship_unit_cost") * F.col("orig_tot_units"), 2).cast(MONEY)
    # What describes a package is the same on all its lines, or the earliest counts.
    per_line = {"order_sku_key", "product_id", "units", "revenue", "ship_unit_cost", "orig_tot_units", "po_box_cd", "clearance_type_key",
                "web_special_order_flg", "hot_market_flg", "presale_flg", "start_promise_date", "line_webstore_key"}
    greatest = ["demand_ind", "sa_shown", "calendar_offset", "order_dmd_units", "order_dmd_amt", "order_dmd_sku_cnt"]
    mins = [c for c in rows.columns if c not in per_line and c not in greatest and c != "partner_confirmed"
            and not c.startswith("req_") and c not in ("order_delivery_key", "order_fulfill_key", "fulfillment_mode_key", "first_alloc_dttm")]
    aggs = [F.min(c).alias(c) for c in mins]
    aggs += [F.min("req_shipping_definition").alias("cust_req_shipping_definition"),
             F.min("line_webstore_key").alias("webstore_key"),
             F.min("start_promise_date").alias("raw_start_promise_date"),
             F.max(F.col("start_promise_date").isNull().cast("int")).alias("_open_range"),
             F.min(delivery.address_type_expr()).alias("address_type"),
             *[F.max(c).alias(n) for n, c in flags.items()],
             *[F.max(c).alias(c) for c in greatest],
             F.sum("units").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"),
             F.sum(line_cost).cast(MONEY).alias("cost")]
    if partner_feed:
        aggs.append(F.max("partner_confirmed").alias("partner_confirmed"))
    pkg = (rows.groupBy("order_delivery_key", "order_fulfill_key").agg(*aggs)
           .withColumnRenamed("order_placed_dttm", "click_dttm")
           .withColumnRenamed("first_alloc_date", "alloc_date")
           .withColumn("range_type", F.when(F.col("_open_range") == 1, "no-range").otherwise("range"))
           .withColumn("start_promise_date", F.col("raw_start_promise_date"))
           .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY)))
    # Lead times read the start promise before a mixed parcel's range is masked.
    pkg = pkg.select("*", *delivery.lead_time_columns(), *delivery.business_lead_time_columns())
    pkg = pkg.withColumn("start_promise_date",
                         F.when(F.col("range_type") == "range", F.col("raw_start_promise_date")))
    rc = delivery.range_columns()
    lo = F.when(F.col("range_type") == "range", F.col("start_promise_date")).otherwise(F.col("promise_date"))
    d, p = F.col("local_delivery_date"), F.col("promise_date")
    pkg = pkg.select(
        "*", *[c.alias(n) for n, c in rc.items()],
        F.when(d < p, F.datediff(p, d)).alias("days_early"),
        F.when(d < lo, F.datediff(lo, d)).alias("range_days_early"),
        F.when(d > p, F.datediff(d, p)).alias("days_late"),
        F.abs(F.datediff(lo, F.col("order_date"))).alias("order_to_lo_days"),
        F.col("promise_date").isNull().cast("long").alias("missing_promise"),
        F.col("raw_start_promise_date").isNull().cast("long").alias("missing_start_promise"),
        F.col("carrier_pickup_dttm").isNull().cast("long").alias("missing_pickup"),
        F.col("local_delivery_date").isNull().cast("long").alias("missing_delivery"))
    out = (pkg.withColumn("package_count", _parcels_per_order())
           .withColumn("multi_packages", F.when(F.col("package_count") > 1, "Y").otherwise("N"))
           .drop("_open_range", "raw_start_promise_date", "order_header_key"))
    keys = ["order_delivery_key", "order_fulfill_key"]
    return out.select(*keys, *[c for c in out.columns if c not in keys])


def vendor_package_line_fact(t: Tables, window: DateWindow) -> DataFrame:
    """Vendor-shipped (parcel, fulfilment, line) rows with ship deadlines, on-time ship
    flags, plain on-time delivery counters, lead times, package count and margin."""
    shipped = vendor.vendor_on_time_shipped(t)
    deadlines = (vendor.ship_deadline(t).groupBy("order_sku_key", "order_fulfill_key")
                 .agg(F.min("alloc_date").alias("alloc_date"), F.min("est_ship_dttm").alias("est_ship_dttm"),
                      F.min("ship_deadline").alias("ship_deadline"), F.min("grace_deadline").alias("grace_deadline")))
    lines = (t.order_line.filter(window.contains("order_date"))
             .select("order_sku_key", "web_ord_num", "product_id", "order_date", "promise_date", "po_box_cd",
                     "orig_tot_units", "webstore_key"))
    orders = t.order_header.select("order_header_key", "order_placed_dttm", "order_source_code")
    measures = _shipped_line_measures(t)
    ful = t.fulfillment.select("order_fulfill_key", "order_fulfill_number", "fulfill_vendor_key", "ship_state",
                               "distribution_create_dttm")
    parcels = (t.parcel.select("order_delivery_key", "carrier_code", "tracking_number", "actual_shipped_date",
                               "actual_shipped_dttm", "local_delivery_date", "carrier_billed_weight_lbs")
               .join(delivery.carrier_pickup_dates(t), "order_delivery_key", "left"))
    rows = (shipped.join(measures, ["order_delivery_key", "order_fulfill_key", "order_sku_key"])
            .join(lines, "order_sku_key").join(orders, "order_header_key", "left")
            .join(ful, "order_fulfill_key", "left").join(parcels, "order_delivery_key", "left")
            .join(deadlines, ["order_sku_key", "order_fulfill_key"], "left")
            .withColumnRenamed("order_placed_dttm", "click_dttm"))
    d, p = F.col("local_delivery_date"), F.col("promise_date")

    def flag(c):
        return F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("long")

    cost = F.round(F.col("ship_unit_cost") * F.col("orig_tot_units"), 2).cast(MONEY)
    return (rows.withColumn("package_count", _parcels_per_order())
            .select("order_delivery_key", "order_fulfill_key", "order_sku_key", "web_ord_num", "product_id",
                    "order_header_key", "webstore_key", "order_source_code", "order_fulfill_number",
                    "fulfill_vendor_key", "order_date", "promise_date", "click_dttm", "alloc_date",
                    "distribution_create_dttm", "est_ship_dttm", "ship_deadline", "grace_deadline",
                    "actual_shipped_dttm", "pickup_date", "local_delivery_date", "carrier_code", "tracking_number",
                    "carrier_billed_weight_lbs", delivery.address_type_expr().alias("address_type"),
                    "shipped_on_time", "shipped_on_time_grace",
                    flag(d <= p).alias("on_time"), flag(d < p).alias("early"), flag(d > p).alias("late"),
                    F.col("promise_date").isNull().cast("long").alias("missing_promise"),
                    F.col("carrier_pickup_dttm").isNull().cast("long").alias("missing_pickup"),
                    F.col("local_delivery_date").isNull().cast("long").alias("missing_delivery"),
                    F.col("est_ship_dttm").isNull().cast("long").alias("missing_est_ship"),
                    *delivery.lead_time_columns(exclude=("order_to_start_promise_days",)),
                    *delivery.business_lead_time_columns(),
                    "package_count", "units", F.col("revenue").cast(MONEY).alias("revenue"), cost.alias("cost"),
                    (F.col("revenue") - cost).cast(MONEY).alias("margin")))


# A line's key names its order too: all joins then have the order in common, and inputs stored by it need no shuffle.
LINE_KEY = ("order_header_key", "order_sku_key")


def vendor_transactions(t: Tables) -> DataFrame:
    """Each ledger transaction with its order line as the struct ``line`` and what it adds to the line's lifecycle.

    Values that a transaction has no say in are NULL.  Repeated ledger rows are copies and count once.
    """
    source, status = F.col("order_source_code"), F.col("order_sku_status_desc")
    reportable = t.order_header.select("order_header_key", (source.isNotNull() & (source != "RESHIP")).alias("reportable"))
    by_vendor = F.col("designated_ff_channel") == config.VENDOR_CHANNEL
    line = F.struct("order_header_key", "web_ord_num", "product_id", "order_date", "designated_ff_channel",
                    F.coalesce("web_special_order_flg", F.lit("N")).alias("web_special_order_flg"),
                    F.col("orig_tot_units").alias("units"), F.col("orig_tot_extended_amt").alias("amt"), unit_cost().alias("unit_cost"),
                    cost_of(F.col("orig_tot_units"), unit_cost()).alias("cost"), "reportable",
                    (status.isNull() | ~status.isin(*config.CLOSED_LINE_STATUSES)).alias("is_open"),
                    (by_vendor & status.isin(*config.OPEN_LINE_STATUSES)).alias("awaits_vendor"))
    lines = t.order_line.join(reportable, "order_header_key", "left").select("order_header_key", "order_sku_key", "order_date", line.alias("line"))
    ledger = t.line_txn.select("txn_id", "txn_type", "order_header_key", "order_sku_key", "order_fulfill_key", "order_delivery_key", "txn_date",
                               "units", "amount", "unit_cost", "decline_units", "reason_code", "reason_desc",
                               F.col("vdc_estimated_ship_dttm").alias("est_ship_dttm")).distinct()
    alloc = F.col("txn_type") == "ALLOC"
    declined = alloc & F.col("reason_code").isNotNull()
    shipped = (F.col("txn_type") == "SHIP") & F.col("order_delivery_key").isNotNull()
    cancelled = (F.col("txn_type") == "CANCEL") & F.col("line.designated_ff_channel").isin(config.VENDOR_CHANNEL, "MULT")
    net = F.col("units") - F.coalesce("decline_units", F.lit(0))
    allocation = F.struct(F.col("txn_date").alias("alloc_date"), "est_ship_dttm", D.ship_deadline("est_ship_dttm").alias("ship_deadline"),
                          D.grace_deadline("est_ship_dttm").alias("grace_deadline"))
    measures = {
        "allocation": (alloc, allocation), "net_units": (alloc, net),
        "net_amt": (alloc, prorate(F.col("line.amt"), net, F.col("line.units"))), "net_cost": (alloc, cost_of(net, F.col("line.unit_cost"))),
        "declined_units": (declined, F.col("decline_units")), "decline": (declined, F.struct("reason_code", "reason_desc")),
        "fulfilled_units": (shipped, F.col("units")), "fulfilled_amt": (shipped, F.col("amount")),
        "fulfilled_cost": (shipped, cost_of(F.col("units"), F.col("unit_cost"))),
        "cancel_units": (cancelled, capped(F.col("units"), F.col("line.units"))),
        "cancel_amt": (cancelled, capped(F.col("amount"), F.col("line.amt"))),
        "cancel_reason_code": (cancelled, F.coalesce("reason_code", F.lit("Unk"))),
        "cancel_reason_desc": (cancelled, F.coalesce("reason_desc", F.lit("Unk"))),
    }
    return ledger.join(lines, list(LINE_KEY)).select(*LINE_KEY, "order_fulfill_key", "order_date", "txn_date", "line",
                                                      *[F.when(when, value).alias(name) for name, (when, value) in measures.items()])


def vendor_fulfilments(t: Tables) -> DataFrame:
    """Fulfilments by a vendor, and whether their allocations are still open."""
    return t.fulfillment.filter(F.col("fulfill_channel") == config.VENDOR_CHANNEL).select(
        "order_header_key", "order_fulfill_key", "fulfill_vendor_key", "fulfill_vendor_number", "fulfill_vendor_name",
        F.col("distribution_fulfill_status_cd").isin(*config.OPEN_FULFILL_STATUSES).alias("pending"))


# The vendor order-line fact over ``vendor_transactions`` and ``vendor_fulfilments``, for lines ordered, and shipped or
# cancelled, from :first through :last.  It is SQL, so that SQL users can call it with a run date of their own.
VENDOR_ORDER_LINE_FACT = """
WITH activity AS (  -- one row per line and fulfilment; cancels have no fulfilment
    SELECT order_header_key, order_sku_key, order_fulfill_key, first(line) AS line, collect_set(allocation) AS allocations, sum(net_units) AS net_units,
           sum(net_amt) AS net_amt, sum(net_cost) AS net_cost, sum(declined_units) AS declined_units, max(decline) AS decline,
           sum(fulfilled_units) FILTER (WHERE recent) AS fulfilled_units, sum(fulfilled_amt) FILTER (WHERE recent) AS fulfilled_amt,
           sum(fulfilled_cost) FILTER (WHERE recent) AS fulfilled_cost, sum(cancel_units) FILTER (WHERE recent) AS cancel_units,
           sum(cancel_amt) FILTER (WHERE recent) AS cancel_amt, max(cancel_reason_code) FILTER (WHERE recent) AS cancel_reason_code,
           max(cancel_reason_desc) FILTER (WHERE recent) AS cancel_reason_desc
    FROM (SELECT *, txn_date BETWEEN :first AND :last AS recent FROM {transactions} WHERE order_date BETWEEN :first AND :last)
    GROUP BY order_header_key, order_sku_key, order_fulfill_key
), vendors AS (
    SELECT *, coalesce(pending AND line.is_open AND size(allocations) > 0, false) AS waiting
    FROM activity LEFT JOIN {fulfilments} USING (order_header_key, order_fulfill_key)
), lines AS (  -- sums over a line are windows over its few fulfilments
    SELECT order_sku_key, order_fulfill_key, line, allocations, fulfill_vendor_key, fulfill_vendor_number, fulfill_vendor_name, pending,
           declined_units, decline, fulfilled_units, fulfilled_amt, fulfilled_cost,
           sum(cancel_units) OVER whole AS cancel_units, sum(cancel_amt) OVER whole AS cancel_amt,
           max(cancel_reason_code) OVER whole AS cancel_reason_code, max(cancel_reason_desc) OVER whole AS cancel_reason_desc,
           max(waiting) OVER whole AS allocated, sum(CASE WHEN waiting THEN net_units END) OVER whole AS net_units,
           sum(CASE WHEN waiting THEN net_amt END) OVER whole AS net_amt, sum(CASE WHEN waiting THEN net_cost END) OVER whole AS net_cost
    FROM vendors WINDOW whole AS (PARTITION BY order_header_key, order_sku_key)
), rows AS (
    SELECT *, inline(allocations) FROM lines WHERE pending IS NOT NULL
)
SELECT order_sku_key, order_fulfill_key, alloc_date, est_ship_dttm, ship_deadline, grace_deadline, line.order_header_key, line.web_ord_num,
       line.product_id, line.order_date, line.designated_ff_channel, line.web_special_order_flg, fulfill_vendor_key,
       fulfill_vendor_number, fulfill_vendor_name, line.units AS demand_units, line.amt AS demand_amt, line.cost AS demand_cost,
       cancel_units, CAST(cancel_amt AS DECIMAL(18, 2)) AS cancel_amt,
       CAST(CAST(cancel_units AS DECIMAL(20, 0)) * line.unit_cost AS DECIMAL(18, 2)) AS cancel_cost, cancel_reason_code, cancel_reason_desc,
       declined_units, decline.reason_code AS decline_reason_code, decline.reason_desc AS decline_reason_desc,
       CASE WHEN line.reportable AND allocated THEN net_units WHEN line.reportable AND line.awaits_vendor THEN line.units END AS open_units,
       CAST(CASE WHEN line.reportable AND allocated THEN net_amt WHEN line.reportable AND line.awaits_vendor THEN line.amt END
            AS DECIMAL(18, 2)) AS open_amt,
       CAST(CASE WHEN line.reportable AND allocated THEN net_cost WHEN line.reportable AND line.awaits_vendor THEN line.cost END
            AS DECIMAL(18, 2)) AS open_cost,
       fulfilled_units, CAST(fulfilled_amt AS DECIMAL(18, 2)) AS fulfilled_amt, CAST(fulfilled_cost AS DECIMAL(18, 2)) AS fulfilled_cost
FROM rows
"""


def vendor_order_line_fact(t: Tables, window: DateWindow) -> DataFrame:
    """One row per vendor allocation with the line's vendor, demand, cancels, declines,
    open and fulfilled units and amounts.

    Line-level figures (demand, cancels, open) repeat on each of a line's
    allocation rows, so they must not be summed across allocations.  The
    ledger is read and shuffled once.
    """
    return t.spark.sql(VENDOR_ORDER_LINE_FACT, {"first": window.start, "last": window.end},
                       transactions=vendor_transactions(t), fulfilments=vendor_fulfilments(t))
