"""Reports that SQL users call by name with a run date, such as ``SELECT * FROM margin_watchlist(DATE'2024-01-28')``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderscope import config
from orderscope.functions.sql import register_sql_functions
from orderscope.plans import facts, inventory, margin
from orderscope.sources.sinks import publish_view
from orderscope.sources.tables import Tables

REPORTS = ("margin_watchlist", "store_eligibility_report", "vendor_order_line_fact")


def _create(spark: SparkSession, name: str, like: DataFrame, body: str) -> None:
    """A table function of the run date that returns the columns of ``like``."""
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in like.schema.fields)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(run_date DATE) RETURNS TABLE ({columns}) RETURN {body}")


def register_reports(t: Tables) -> None:
    """Create the functions in ``REPORTS`` over the tables ``t``, for the rest of the session.

    They read views that hold every day; a call's run date is put into the plan
    as a constant, so only the days it needs are read.
    """
    spark = t.spark
    register_sql_functions(spark)
    for name, days in (("margin_watchlist", margin.watchlist_days(t)), ("store_eligibility_report", inventory.eligibility_days(t))):
        publish_view(days, f"{name}_days")
        report = days if name == "store_eligibility_report" else days.drop("inv_date")
        _create(spark, name, report, f"SELECT {', '.join(report.columns)} FROM {name}_days WHERE inv_date = date_sub(run_date, 1)")
    publish_view(facts.vendor_transactions(t), "vendor_transactions")
    publish_view(facts.vendor_fulfilments(t), "vendor_fulfilments")
    fact = facts.VENDOR_ORDER_LINE_FACT.format(transactions="vendor_transactions", fulfilments="vendor_fulfilments")
    _create(spark, "vendor_order_line_fact", facts.vendor_order_line_fact(t, config.year_to_yesterday(config.RUN_DATE)),
            fact.replace(":first", "fiscal_year_start(date_sub(run_date, 1))").replace(":last", "date_sub(run_date, 1)"))


def report_sizes(t: Tables, run_dates: Sequence[dt.date]) -> DataFrame:
    """Rows and distinct products of each report for each run date, by calling the reports in SQL."""
    register_reports(t)
    counts = [f"SELECT '{name}' AS report, DATE'{day}' AS run_date, count(*) AS row_count, count(DISTINCT product_id) AS product_count "
              f"FROM {name}(DATE'{day}')" for name in REPORTS for day in run_dates]
    return t.spark.sql(" UNION ALL ".join(counts))
