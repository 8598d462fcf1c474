"""Demand over time: fiscal to-date totals per store, how customers come back, and what they buy together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions import dates as D
from orderscope.functions.money import MONEY
from orderscope.operators.calendar import fill_days, running_total
from orderscope.plans.delivery import shipped_parcels
from orderscope.sources.tables import Tables

# The web_cust_num that all guest checkouts share.
GUEST = 0


def demand_orders(t: Tables) -> DataFrame:
    return t.order_header.filter(F.col("demand_ind") == 1)


def known_customer(customer: str = "web_cust_num") -> Column:
    return F.col(customer).isNotNull() & (F.col(customer) != GUEST)


def fiscal_demand_to_date(t: Tables) -> DataFrame:
    """Orders and amount per store and day, with totals since the start of the fiscal quarter and year.

    Every store has a row for each day from its first order to the latest order
    of any store.  Orders are summed per day before anything else, so all later
    steps work on stores x days.
    """
    orders = demand_orders(t)
    daily = orders.groupBy("webstore_key", F.col("order_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("day_orders"), F.sum(F.coalesce("order_dmd_amt", F.lit(0))).alias("day_amt"))
    days = fill_days(daily, ["webstore_key"], "calendar_date", ["day_orders", "day_amt"],
                     orders.select(F.max("order_date")).scalar())
    days = (days.withColumn("year_start", D.fiscal_year_start("calendar_date"))
            .withColumn("fiscal_week", D.fiscal_week("calendar_date"))
            .withColumn("fiscal_quarter", D.quarter_of_week("fiscal_week")))
    year = ["webstore_key", "year_start"]
    totals = {"qtd": [*year, "fiscal_quarter"], "ytd": year}
    return days.select(
        "webstore_key", "calendar_date", F.year("year_start").cast("long").alias("fiscal_year"), "fiscal_quarter",
        "fiscal_week", "day_orders", F.col("day_amt").cast(MONEY).alias("day_amt"),
        *[running_total(f"day_{what}", period, "calendar_date").cast(kind).alias(f"{name}_{what}")
          for name, period in totals.items() for what, kind in (("orders", "long"), ("amt", MONEY))])


def customer_months(t: Tables) -> DataFrame:
    """Orders and amount per known customer and calendar month, with the month of the customer's first order."""
    months = (demand_orders(t).filter(known_customer())
              .groupBy("web_cust_num", D.month_start("order_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("order_dmd_amt", F.lit(0))).alias("demand_amt")))
    return months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("web_cust_num")))


def customer_retention_cohorts(t: Tables) -> DataFrame:
    """Customers, orders and spend of each first-order month's customers, by months since then.

    With one row per customer and month, distinct customers are plain counts.
    Guests are left out first: they share one number, which would be a hot key.
    """
    offset = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (customer_months(t).groupBy("cohort_month", offset.alias("month_offset"))
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"),
                    F.sum("demand_amt").cast(MONEY).alias("demand_amt")))
    # Everyone in a cohort ordered in its first month.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (cohorts.withColumn("cohort_customers", size)
            .select("cohort_month", "month_offset", "cohort_customers", "active_customers", "orders", "demand_amt",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention")))


def late_delivery_reorder_effect(t: Tables, until: dt.date, days: int = 90) -> DataFrame:
    """Per store and delivery outcome: how many orders were followed by another within ``days`` days of delivery.

    Only orders delivered at least ``days`` days before ``until`` count, so
    each is followed equally long.  An order is late if any of its lines came
    after its promise.
    """
    orders = demand_orders(t).filter(known_customer()).select("order_header_key", "webstore_key", "web_cust_num", "order_date")
    lines = shipped_parcels(t).join(t.order_line.select("order_sku_key", "promise_date"), "order_sku_key")
    arrived, promise = F.col("local_delivery_date"), F.col("promise_date")
    outcome = (F.when(F.max(arrived > promise), "late").when(F.max(promise.isNull()), "no promise").otherwise("on time"))
    delivered = (lines.groupBy("order_header_key").agg(F.max(arrived).alias("delivered"), F.max(arrived.isNull()).alias("_under_way"), outcome.alias("outcome"))
                 .filter(~F.col("_under_way") & (F.col("delivered") <= F.lit(until - dt.timedelta(days=days)))).drop("_under_way")
                 .join(orders.drop("order_date"), "order_header_key"))
    # Orders and deliveries of a customer on one time line, latest first: the least order date seen before a delivery is the next order.
    timeline = delivered.unionByName(orders.select("web_cust_num", "order_date"), allowMissingColumns=True)
    backwards = -F.datediff(F.coalesce("order_date", "delivered"), F.lit(dt.date(1970, 1, 1)))
    later = Window.partitionBy("web_cust_num").orderBy(backwards).rangeBetween(Window.unboundedPreceding, -1)
    followed = (timeline.withColumn("next_order", F.min("order_date").over(later)).filter(F.col("delivered").isNotNull())
                .withColumn("wait", F.datediff("next_order", "delivered")))
    again = F.col("wait") <= days
    return followed.groupBy("webstore_key", "outcome").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(again, F.lit(1))).alias("reordered"),
        (F.count(F.when(again, F.lit(1))) / F.count(F.lit(1))).alias("reorder_share"), F.avg(F.when(again, F.col("wait"))).alias("mean_days"))


def products_bought_together(t: Tables) -> DataFrame:
    """Every pair of products that some order holds, with how much more often than chance that happens.

    The products of an order are gathered once; its pairs are made in place and
    summed before they are shuffled.
    """
    baskets = (t.order_line.select("order_header_key", "product_id")
               .join(demand_orders(t).select("order_header_key"), "order_header_key", "left_semi")
               .groupBy("order_header_key").agg(F.array_sort(F.collect_set("product_id")).alias("products")))
    pairs = (baskets.select("products", F.posexplode("products").alias("place", "product_a"))
             .select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    sizes = [single.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")) for side in "ab"]
    everything = baskets.select(F.count(F.lit(1))).scalar()
    both, a, b = F.col("orders_both"), F.col("orders_a"), F.col("orders_b")
    return pairs.join(sizes[0], "product_a").join(sizes[1], "product_b").select(
        "product_a", "product_b", both, a, b, (both / a).alias("share_a"), (both / b).alias("share_b"),
        (both * everything / (a * b)).alias("lift"))
