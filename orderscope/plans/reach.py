"""How many different customers bought a product, from small stored summaries.

Distinct counts of single days don't add up, but their sketches merge.  One
sketch per day and product is stored; any period's count is merged from those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.config import DateWindow
from orderscope.functions import dates as D
from orderscope.plans.demand import demand_orders, known_customer
from orderscope.plans.margin import HLL_LG_K
from orderscope.sources import sinks
from orderscope.sources.tables import Tables

REACH_SCHEMA = "order_date DATE, product_id BIGINT, lines BIGINT, customers BINARY"

# Length of the reported periods, in weeks.
PERIODS = (1, 4, 13)


def daily_reach(t: Tables, days: Column) -> DataFrame:
    """Order lines and a sketch of their customers per day and product, for orders whose date meets ``days``."""
    orders = demand_orders(t).filter(known_customer() & days).select("order_header_key", "order_date", "web_cust_num")
    return (t.order_line.select("order_header_key", "product_id").join(orders, "order_header_key")
            .groupBy("order_date", "product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("web_cust_num", HLL_LG_K).alias("customers")))


def add_days(spark: SparkSession, t: Tables, target: str, window: DateWindow, again: DateWindow | None = None) -> list[dt.date]:
    """Store the summaries of the window's days that ``target`` lacks, and of those in ``again``; returns the days."""
    sinks.create_table(spark, target, REACH_SCHEMA, ["order_date"])
    stored = {row.order_date for row in sinks.read_output(spark, target, REACH_SCHEMA).select("order_date").distinct().collect()}
    days = [day for day in (window.start + dt.timedelta(days=k) for k in range(window.days))
            if day not in stored or again and again.start <= day <= again.end]
    if days:
        sinks.replace_partitions(daily_reach(t, F.col("order_date").isin(days)), target, ["order_date"])
    return days


def product_customer_reach(stored: DataFrame, week_ends: DateWindow) -> DataFrame:
    """Order lines of 13 weeks and customers of 1, 4 and 13 weeks per product, for each Saturday in ``week_ends``.

    Days are merged into weeks first, so that a sketch enters 13 periods once
    per week and not once per day.
    """
    saturday = F.date_add(D.week_start("order_date"), 6)
    weeks = stored.groupBy(saturday.alias("week"), "product_id").agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("customers").alias("customers"))
    spread = (weeks.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(PERIODS) - 1))).alias("age"))
              .withColumn("week_end", F.date_add("week", F.col("age") * 7)).filter(week_ends.contains("week_end")))

    def reach(n: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).alias(f"customers_{n}w")

    return spread.groupBy("week_end", "product_id").agg(F.sum("lines").alias(f"lines_{max(PERIODS)}w"), *map(reach, PERIODS))
