"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Every job reads the tables it needs with their declared schemas, applies the
default reporting parameters (overridable by keyword) and returns the result
DataFrame without collecting it.  Sinks are separate (see ``sources.sinks``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderscope import config, reports
from orderscope.plans import (clickstream, delivery, demand, facts, freight, incremental, ingest, inventory, ledger, margin,
                              marketing, prices, quality, reach, scorecards, vendor)
from orderscope.sources import sinks
from orderscope.streaming import deadlines, segments, tracking
from orderscope.sources.tables import Tables


def _fiscal(as_of: dt.date) -> config.DateWindow:
    return config.year_to_yesterday(as_of)


# ------------------------------------------------------------------ delivery

def otd_exec_summary(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE,
                     target: str | None = None) -> DataFrame:
    """The executive summary, written as the whole table ``target``."""
    target = target or sinks.new_folder(spark, "otd-exec-summary")
    sinks.replace_table(delivery.otd_exec_summary(Tables(spark, data_dir), _fiscal(as_of)), target)
    return sinks.read_output(spark, target)


def otd_presale_channels(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return delivery.otd_presale_channels(Tables(spark, data_dir), _fiscal(as_of))


def carrier_pickup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.carrier_pickup_dates(Tables(spark, data_dir))


def partner_delivery_override(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.partner_delivery_override(Tables(spark, data_dir))


def package_delivery_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.package_delivery_class(Tables(spark, data_dir))


def first_allocation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.first_allocation_date(Tables(spark, data_dir))


def promise_context(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return delivery.promise_context(Tables(spark, data_dir), _fiscal(as_of))


def shown_promise_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.shown_promise_accuracy(Tables(spark, data_dir))


def delivery_speed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.delivery_speed_buckets(Tables(spark, data_dir))


def package_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.package_lead_times(Tables(spark, data_dir))


def business_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.business_lead_times(Tables(spark, data_dir))


def missing_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.missing_milestones(Tables(spark, data_dir))


def address_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.address_type(Tables(spark, data_dir))


def package_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.package_flags(Tables(spark, data_dir))


def split_shipments(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return delivery.split_shipments(Tables(spark, data_dir), _fiscal(as_of))


def package_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.package_margin(Tables(spark, data_dir))


# -------------------------------------------------------- vendor and freight

def ship_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.ship_deadline(Tables(spark, data_dir))


def vendor_on_time_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.vendor_on_time_shipped(Tables(spark, data_dir))


def line_demand(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return vendor.line_demand(Tables(spark, data_dir), _fiscal(as_of))


def line_cancels(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return vendor.line_cancels(Tables(spark, data_dir), _fiscal(as_of))


def line_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.line_declines(Tables(spark, data_dir))


def open_allocated(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return vendor.open_allocated(Tables(spark, data_dir), _fiscal(as_of))


def open_orders(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return vendor.open_orders(Tables(spark, data_dir), _fiscal(as_of))


def line_fulfilled(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return vendor.line_fulfilled(Tables(spark, data_dir), _fiscal(as_of))


def vendor_ship_compliance_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.vendor_ship_compliance_weekly(Tables(spark, data_dir))


def vendor_stock_shortfall(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return vendor.vendor_stock_shortfall(Tables(spark, data_dir), _fiscal(as_of), as_of)


def freight_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return freight.freight_split(Tables(spark, data_dir))


def delivery_cost_by_line(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return freight.delivery_cost_by_line(Tables(spark, data_dir), _fiscal(as_of))


def carrier_otd_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.carrier_otd_scorecard(Tables(spark, data_dir))


def lead_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.lead_time_quantiles_approx(Tables(spark, data_dir))


# ---------------------------------------------------------------- clickstream

def reconcilable_records(spark: SparkSession, data_dir: str,
                         window: config.DateWindow = config.RECONCILIATION_WINDOW) -> DataFrame:
    return clickstream.reconcilable_records(Tables(spark, data_dir), window)


def match_status(spark: SparkSession, data_dir: str,
                 window: config.DateWindow = config.RECONCILIATION_WINDOW) -> DataFrame:
    return clickstream.match_status(Tables(spark, data_dir), window)


def order_match_daily_status(spark: SparkSession, data_dir: str,
                             window: config.DateWindow = config.RECONCILIATION_WINDOW) -> DataFrame:
    return clickstream.order_match_daily_status(Tables(spark, data_dir), window)


def purchase_rollup(spark: SparkSession, data_dir: str,
                    window: config.DateWindow = config.RECONCILIATION_WINDOW) -> DataFrame:
    return clickstream.purchase_rollup(Tables(spark, data_dir), window)


def segment_flags(spark: SparkSession, data_dir: str,
                  window: config.DateWindow = config.RECONCILIATION_WINDOW) -> DataFrame:
    return clickstream.segment_flags(Tables(spark, data_dir), window)


def exclude_moved_visits(spark: SparkSession, data_dir: str,
                         window: config.DateWindow = config.RECONCILIATION_WINDOW) -> DataFrame:
    return clickstream.exclude_moved_visits(Tables(spark, data_dir), window)


def employee_orders(spark: SparkSession, data_dir: str,
                    window: config.DateWindow = config.RECONCILIATION_WINDOW) -> DataFrame:
    return clickstream.employee_orders(Tables(spark, data_dir), window)


def daily_traffic_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickstream.daily_traffic_by_segment(Tables(spark, data_dir))


def order_match(spark: SparkSession, data_dir: str,
                window: config.DateWindow = config.RECONCILIATION_WINDOW) -> DataFrame:
    return clickstream.order_match(Tables(spark, data_dir), window)


def order_match_audit(spark: SparkSession, data_dir: str,
                      window: config.DateWindow = config.RECONCILIATION_WINDOW) -> DataFrame:
    return clickstream.order_match_audit(clickstream.order_match(Tables(spark, data_dir), window))


def order_revenue_reconciliation(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return clickstream.order_revenue_reconciliation(Tables(spark, data_dir), _fiscal(as_of))


# ------------------------------------------------------------------ marketing

def touch_attribution(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return marketing.touch_attribution(Tables(spark, data_dir), _fiscal(as_of))


def order_device_profile(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return marketing.order_device_profile(Tables(spark, data_dir), _fiscal(as_of))


def acquisition_flags(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return marketing.acquisition_flags(Tables(spark, data_dir), _fiscal(as_of))


def first_touch_channel_demand(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return marketing.first_touch_channel_demand(Tables(spark, data_dir), _fiscal(as_of))


def daily_demand_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketing.daily_demand_by_source(Tables(spark, data_dir))


def order_marketing_summary(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return marketing.order_marketing_summary(Tables(spark, data_dir), _fiscal(as_of), as_of)


# -------------------------------------------------------- margin and inventory

def catalog_by_banner(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.catalog_by_banner(Tables(spark, data_dir), as_of)


def margin_watchlist(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.margin_watchlist(Tables(spark, data_dir), as_of)


def margin_alerts(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.margin_alerts(Tables(spark, data_dir), as_of, config.WEB_BANNERS)


def margin_alerts_all_banners(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.margin_alerts(Tables(spark, data_dir), as_of, config.BANNERS)


def margin_loss_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return margin.margin_loss_spells(Tables(spark, data_dir))


def order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.order_price_check(Tables(spark, data_dir))


def negative_margin_lines(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.negative_margin_lines(Tables(spark, data_dir), _fiscal(as_of))


def negative_margin_impact(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.negative_margin_impact(Tables(spark, data_dir), _fiscal(as_of))


def negative_margin_history(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.negative_margin_history(Tables(spark, data_dir), _fiscal(as_of))


def negative_margin_daily(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.negative_margin_daily(Tables(spark, data_dir), _fiscal(as_of))


def negative_margin_quarter_pivot(spark: SparkSession, data_dir: str,
                                  as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.negative_margin_quarter_pivot(Tables(spark, data_dir), _fiscal(as_of))


def approx_negative_margin_customers(spark: SparkSession, data_dir: str,
                                     as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.approx_negative_margin_customers(Tables(spark, data_dir), _fiscal(as_of))


def negative_margin_history_fulfilled(spark: SparkSession, data_dir: str,
                                      as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return margin.negative_margin_history_fulfilled(Tables(spark, data_dir), _fiscal(as_of), as_of)


def store_eligibility_report(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return inventory.store_eligibility_report(Tables(spark, data_dir), as_of)


# --------------------------------------------------------- demand and customers

def late_delivery_reorder_effect(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return demand.late_delivery_reorder_effect(Tables(spark, data_dir), _fiscal(as_of).end)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.products_bought_together(Tables(spark, data_dir))


def fiscal_demand_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.fiscal_demand_to_date(Tables(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.customer_retention_cohorts(Tables(spark, data_dir))


# ------------------------------------------------- loads, quality and streams
# Jobs that write take their output folders as arguments; without them they
# write to fresh folders under the session's shared checkpoint folder.

def stage_segment_orders(spark: SparkSession, data_dir: str, target: str | None = None,
                         as_of: dt.date = config.RUN_DATE, segment: str = "app_main") -> DataFrame:
    target = target or sinks.new_folder(spark, "segment-orders")
    return incremental.stage_segment_orders(spark, Tables(spark, data_dir), target, as_of, segment)


def stream_segment_orders(spark: SparkSession, data_dir: str, sink: str | None = None,
                          checkpoint: str | None = None, segment: str = "app_main") -> DataFrame:
    sink = sink or sinks.new_folder(spark, "segment-orders-stream")
    checkpoint = checkpoint or f"{sink}-checkpoint"
    return segments.run_segment_staging(spark, data_dir, sink, checkpoint, segment)


def order_match_refresh(spark: SparkSession, data_dir: str, target: str | None = None,
                        as_of: dt.date = config.RECONCILIATION_WINDOW.end + dt.timedelta(days=1)) -> DataFrame:
    target = target or sinks.new_folder(spark, "order-match")
    return incremental.order_match_refresh(spark, Tables(spark, data_dir), target, as_of)


def order_marketing_refresh(spark: SparkSession, data_dir: str, target: str | None = None,
                            as_of: dt.date = config.RUN_DATE) -> DataFrame:
    target = target or sinks.new_folder(spark, "order-marketing-summary")
    return incremental.order_marketing_refresh(spark, Tables(spark, data_dir), target, as_of)


def ingest_line_txn(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_line_txn(spark, data_dir, out_dir or sinks.new_folder(spark, "ingest"))


def ingest_site_hits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_site_hits(spark, data_dir, out_dir or sinks.new_folder(spark, "ingest"))


def ingest_order_marketing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_order_marketing(spark, data_dir, out_dir or sinks.new_folder(spark, "ingest"))


def ledger_daily_refresh(spark: SparkSession, data_dir: str, target: str | None = None,
                         loaded_before: Sequence[dt.datetime | None] = (dt.datetime(2024, 1, 15), None)) -> DataFrame:
    """Daily ledger totals after one run per load time in ``loaded_before`` (None: everything loaded so far)."""
    target = target or sinks.new_folder(spark, "ledger-totals")
    for until in loaded_before:
        totals = ledger.refresh_daily_totals(spark, Tables(spark, data_dir).line_txn, target, until)
    return totals


def product_customer_reach(spark: SparkSession, data_dir: str, summaries: str | None = None,
                           as_of: dt.date = config.RUN_DATE) -> DataFrame:
    """Customers per product for each week of the fiscal year; adds the days that ``summaries`` lacks first."""
    summaries = summaries or sinks.new_folder(spark, "product-reach")
    year = _fiscal(as_of)
    first = year.start - dt.timedelta(days=7 * max(reach.PERIODS))
    reach.add_days(spark, Tables(spark, data_dir), summaries, config.DateWindow(first, year.end))
    return reach.product_customer_reach(sinks.read_output(spark, summaries, reach.REACH_SCHEMA), year)


def order_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_reference_check(Tables(spark, data_dir))


def line_txn_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.line_txn_late_arrivals(Tables(spark, data_dir))


def stream_tracking_latest_status(spark: SparkSession, data_dir: str, table: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    table = table or sinks.new_folder(spark, "tracking-status")
    checkpoint = checkpoint or f"{table}-checkpoint"
    return tracking.run_tracking_status(spark, data_dir, table, checkpoint)


def stream_missed_ship_deadlines(spark: SparkSession, data_dir: str, table: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    table = table or sinks.new_folder(spark, "ship-deadlines")
    return deadlines.run_missed_deadlines(spark, data_dir, table, checkpoint or f"{table}-checkpoint")


# ---------------------------------------------------------------- fact tables

def otd_package_fact(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return facts.otd_package_fact(Tables(spark, data_dir), _fiscal(as_of))


def otd_package_fact_partner(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return facts.otd_package_fact(Tables(spark, data_dir), _fiscal(as_of), partner_feed=True)


def vendor_package_line_fact(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return facts.vendor_package_line_fact(Tables(spark, data_dir), _fiscal(as_of))


def vendor_order_line_fact(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return facts.vendor_order_line_fact(Tables(spark, data_dir), _fiscal(as_of))


def cancel_reasons_weekly(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return vendor.cancel_reasons_weekly(Tables(spark, data_dir), _fiscal(as_of))


def open_order_aging(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    return vendor.open_order_aging(Tables(spark, data_dir), _fiscal(as_of), as_of)


def sql_reports_by_run_date(spark: SparkSession, data_dir: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    """Size of each SQL report for the run date, the day before and the day after."""
    return reports.report_sizes(Tables(spark, data_dir), [as_of + dt.timedelta(days=k) for k in (-1, 0, 1)])
