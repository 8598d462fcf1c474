"""Marketing attribution per order: touches, device profile, acquisition flags and
the one-row-per-order marketing summary that combines them with the order match."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope import config
from orderscope.config import DateWindow
from orderscope.functions.money import MONEY
from orderscope.functions.text import browser_family, clean_code
from orderscope.plans import clickstream
from orderscope.sources.tables import Tables

ACQUISITION_KINDS = (("new", "new"), ("reactivated", "lapsed"), ("repeat", "repeat"))
ACQUISITION_SCOPES = ("all", "online")


def acquisition_columns(chains=config.ACQUISITION_CHAINS) -> list[str]:
    """Output flag names: company flags, then each chain's flags."""
    cols = [f"{k}_co_{s}" for k, _ in ACQUISITION_KINDS for s in ACQUISITION_SCOPES]
    for n in chains:
        cols += [f"{k}_c{n}_{s}" for k, _ in ACQUISITION_KINDS for s in ACQUISITION_SCOPES]
    return cols


def touch_attribution(t: Tables, window: DateWindow) -> DataFrame:
    """First- and last-touch channel and campaign per order, both touches in the hierarchy."""
    return (t.order_marketing
            .filter(window.contains("order_date") & F.col("order_header_key").isNotNull()
                    & F.col("ft_channel_key").isNotNull() & F.col("lt_channel_key").isNotNull())
            .select("order_header_key", "order_date", "report_suite", "ft_channel_key", "lt_channel_key",
                    "ft_campaign", "lt_campaign")
            .distinct())


def order_device_profile(t: Tables, window: DateWindow) -> DataFrame:
    """Device, browser and market of each order from its same-day hits in the same store.

    Stores number their orders independently, so a hit without a store belongs to no order.
    """
    orders = t.order_header.filter(window.contains("order_date")).select(
        "order_header_key", F.col("web_ord_num").alias("_order_id"), F.col("order_date").alias("tran_date"),
        F.col("webstore_key").alias("_webstore_key"))
    hits = (t.site_hit.filter(window.contains("tran_date") & F.col("_order_id").isNotNull())
            .select("_order_id", "tran_date", "_webstore_key", "_report_suite", "browser_name", "device_name", "device_type",
                    "visit_num", "geo_dma_name"))
    g = orders.join(hits, ["_order_id", "tran_date", "_webstore_key"]).groupBy("order_header_key").agg(
        F.max("_report_suite").alias("report_suite"), F.max("browser_name").alias("browser_name"),
        F.max("device_name").alias("device_name"), F.max("device_type").alias("device_type"),
        F.max("visit_num").alias("visit_num"), F.max("geo_dma_name").alias("geo_dma_name"))
    return g.select("order_header_key", "report_suite", "browser_name",
                    browser_family("browser_name").alias("browser_family"), "device_name", "device_type",
                    "visit_num", "geo_dma_name")


def acquisition_flags(t: Tables, window: DateWindow, chains=config.ACQUISITION_CHAINS) -> DataFrame:
    """New, reactivated and repeat customer flags per order, company-wide and per chain."""
    orders = (t.order_header.filter(window.contains("order_date"))
              .select(F.col("web_ord_num").cast("string").alias("transaction_id")).distinct())
    rows = (t.order_marketing.filter(F.col("chain_number").isNotNull() & window.contains("order_date"))
            .join(orders, "transaction_id", "left_semi"))
    aggs = []
    for out, src in ACQUISITION_KINDS:
        for s in ACQUISITION_SCOPES:
            aggs.append(F.max(f"{src}_co_{s}_flg").alias(f"{out}_co_{s}"))
    for n in chains:
        for out, src in ACQUISITION_KINDS:
            for s in ACQUISITION_SCOPES:
                aggs.append(F.max(F.when(F.col("chain_number") == n, F.col(f"{src}_chain_{s}_flg")))
                            .alias(f"{out}_c{n}_{s}"))
    return (rows.groupBy("transaction_id", F.col("order_date").alias("transaction_date")).agg(*aggs))


def first_touch_channel_demand(t: Tables, window: DateWindow) -> DataFrame:
    """Monthly demand orders and amount per first-touch channel."""
    touches = touch_attribution(t, window).select("order_header_key", "ft_channel_key").distinct()
    orders = t.order_header.filter(F.col("demand_ind") == 1).select("order_header_key", "order_date",
                                                                     "order_dmd_amt")
    j = touches.join(orders, "order_header_key")
    return (j.groupBy(F.trunc("order_date", "month").alias("month"), "ft_channel_key")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_dmd_amt").cast(MONEY).alias("demand_amt")))


def daily_demand_by_source(t: Tables) -> DataFrame:
    """Daily demand orders, units and amount per store and cleaned order source."""
    return (t.order_header.filter(F.col("demand_ind") == 1)
            .groupBy("order_date", "webstore_key", clean_code("order_source_code").alias("source"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_dmd_units").alias("units"),
                 F.sum("order_dmd_amt").cast(MONEY).alias("demand_amt")))


# ------------------------------------------------------------ order summary

MATCH_FLAGS = {  # summary column -> order match column
    "ecommerce_flag": "flag_ecomm", "web_only_flag": "flag_web_only",
    "computer_tablet_flag": "flag_computer_tablet", "mobile_flag": "flag_mobile", "aos_flag": "flag_aos",
    "app_main_flag": "flag_app_main", "app_second_flag": "flag_app_second",
}
SUMMARY_EXCLUDED_STATUSES = ("ods missing", "test order")


def summary_columns(chains=config.ACQUISITION_CHAINS) -> list[str]:
    return (["order_header_key", "order_date", "webstore_key", "report_suite", "match_status",
             "browser_version", "browser_name", "device_name", "device_type", "visit_num", "geo_dma_name",
             "checkout_type", "internal_flag", "payment_methods", *MATCH_FLAGS,
             "ft_channel_key", "ft_campaign", "lt_channel_key", "lt_campaign",
             *[f"{c}_ind" for c in acquisition_columns(chains)], "created_date", "date_last_modified"])


def first_complete(values: Sequence[tuple[Column, Column]]) -> Column:
    """The first source's value; each source is its greatest value and whether all its rows have one.

    Rows without a value fall back on the next source, so a source that also
    has such rows competes with the ones after it.
    """
    value = F.lit(None)
    for greatest, complete in reversed(values):
        value = F.when(complete, greatest).otherwise(F.greatest(greatest, value))
    return value


def first_source(column: str, sources: int, source: str = "_src") -> Column:
    """Greatest value of a group's first source (0, 1, ...) that has one (see ``first_complete``)."""
    own = [F.when(F.col(source) == number, F.col(column)) for number in range(sources)]
    has = [F.when(F.col(source) == number, F.col(column).isNotNull()) for number in range(sources)]
    return first_complete([(F.max(value), F.min(there)) for value, there in zip(own, has)]).alias(column)


def per_order(rows: DataFrame, source: str, shared: Sequence[str]) -> DataFrame:
    """Greatest value of each column per order.

    The ``shared`` columns, which other sources have too, are named after the
    ``source``, with whether all rows have a value beside them.
    """
    own = [c for c in rows.columns if c not in ("order_header_key", *shared)]
    return rows.groupBy("order_header_key").agg(
        *[F.max(c).alias(c) for c in own], *[F.max(c).alias(f"{source}_{c}") for c in shared],
        *[F.min(F.col(c).isNotNull()).alias(f"{source}_has_{c}") for c in shared])


def order_marketing_summary(t: Tables, window: DateWindow, as_of: dt.date,
                            matched: DataFrame | None = None) -> DataFrame:
    """One marketing row per order combining four partial views of it.

    The sources are the order match (reportable statuses, flags recoded Y/N),
    touches, the device profile and acquisition flags.  Each is reduced to one
    row per order by itself, with its own few columns, before they are joined:
    rows as wide as the summary would take much memory to sort.  Each column
    takes its greatest value, and date, store and suite come from the first
    source, in that order, that has a value (see ``first_complete``).
    ``matched`` is a stored order match table; without it the match is
    computed over ``window``.
    """
    orders = t.order_header.filter(window.contains("order_date")).select(
        "order_header_key", "web_ord_num", "order_date", "webstore_key")
    m = matched if matched is not None else clickstream.order_match(t, window)
    match = per_order(
        m.filter(F.col("order_header_key").isNotNull() & window.contains("match_date")
                 & ~F.col("status").isin(*SUMMARY_EXCLUDED_STATUSES))
        .select("order_header_key", F.col("match_date").alias("order_date"), "webstore_key", "report_suite",
                F.col("status").alias("match_status"), "checkout_type", "internal_flag", "payment_methods",
                *[F.when(F.col(src) == 1, "Y").otherwise("N").alias(dst) for dst, src in MATCH_FLAGS.items()]),
        "match", ["order_date", "webstore_key", "report_suite"])
    touch = per_order(touch_attribution(t, window).drop("order_date").withColumn("touched", F.lit(True)),
                      "touch", ["report_suite"])
    device = order_device_profile(t, window).select(
        "order_header_key", F.col("report_suite").alias("device_report_suite"), F.col("browser_name").alias("browser_version"),
        F.col("browser_family").alias("browser_name"), "device_name", "device_type", "visit_num", "geo_dma_name",
        F.lit(True).alias("profiled"))
    acquired = per_order(
        acquisition_flags(t, window)
        .join(orders.withColumn("transaction_id", F.col("web_ord_num").cast("string")), "transaction_id")
        .select("order_header_key", "order_date", "webstore_key", *[F.col(c).alias(f"{c}_ind") for c in acquisition_columns()]),
        "acquired", ["order_date", "webstore_key"])
    placed = per_order(orders.drop("web_ord_num"), "placed", ["order_date", "webstore_key"])
    # Orders without a key can only have acquisition flags, hence the outer join.
    rows = (placed.join(match, "order_header_key", "left").join(touch, "order_header_key", "left")
            .join(device, "order_header_key", "left").join(acquired, "order_header_key", "full"))

    def given(source: str, column: str) -> tuple[Column, Column]:
        return F.col(f"{source}_{column}"), F.col(f"{source}_has_{column}")

    visited = F.coalesce("touched", "profiled")

    def from_first(column: str) -> Column:
        placed_value = tuple(F.when(visited, x) for x in given("placed", column))
        return first_complete([given("match", column), placed_value, given("acquired", column)])

    suite = F.col("device_report_suite")
    firsts = {"order_date": from_first("order_date"), "webstore_key": from_first("webstore_key"),
              "report_suite": first_complete([given("match", "report_suite"), given("touch", "report_suite"),
                                              (suite, suite.isNotNull())])}
    dates = {c: F.lit(as_of) for c in ("created_date", "date_last_modified")}
    return (rows.select(*[(firsts | dates).get(c, F.col(c)).alias(c) for c in summary_columns()])
            .filter(F.col("order_date").isNotNull()))
