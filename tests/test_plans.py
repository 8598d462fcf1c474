"""Physical-plan checks: every job plans without Cartesian products, nested-loop
joins or Python UDFs, and reads only the columns it needs."""

import inspect
import os
import re

import pytest

from orderscope import jobs
from orderscope.operators.dedup import one_per_key
from orderscope.plans import marketing

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_"))


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_banned_operators(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BANNED if b in plan], plan


def test_projection_reaches_the_scan(spark, small_dir):
    df = jobs.first_allocation_date(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<txn_type:string,order_sku_key:bigint,txn_date:date,txn_dttm:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(txn_type), EqualTo(txn_type,ALLOC)]" in plan


def test_dropping_copies_sorts_no_whole_input_split(spark):
    """Rows are sorted in their key's partition only, after the shuffle."""
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")], "id long, text string")
    once = one_per_key(rows, ["id"])
    before_shuffle = once._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle
    assert {tuple(r) for r in once.collect()} == {(1, "a"), (2, "b"), (None, "c")} and once.count() == 3


def test_marketing_summary_sorts_no_rows_as_wide_as_itself(spark, small_dir):
    """Each source is reduced with its own few columns; wide, mostly null rows take much memory to sort."""
    query = jobs.order_marketing_summary(spark, small_dir)._jdf.queryExecution()
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(query, "formatted")
    widths = [int(n) for n in re.findall(r"\) (?:Sort|Exchange)\nInput \[(\d+)\]", plan)]
    assert widths and max(widths) < 0.75 * len(marketing.summary_columns())
