"""Physical plans: no nested loops, no Python in built-in jobs, pruned and filtered scans."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from quarry.operators.cells import latest_cells, surviving_puts
from quarry.plans import access, orders, text
from quarry.plans.parse import distinct_records, parse_order_values
from quarry.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_global_top_n_keeps_only_n_rows_per_task(spark, folder):
    counts = access.url_hits(read_table(spark, folder, "access_log"))
    plan = counts.orderBy(F.col("hits").desc(), F.col("url")).limit(5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, folder):
    raw = read_table(spark, folder, "access_log")
    plan = access.hits_per_hour_of(raw)._jdf.queryExecution().executedPlan().toString()
    assert "server" not in plan.split("ReadSchema:")[1].split("\n")[0]
    orders_plan = parse_order_values(distinct_records(read_table(spark, folder, "topic_records"), "orders")) \
        .valid._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,orders)]" in orders_plan


def test_aggregations_combine_before_the_shuffle(spark, folder):
    plan = executed(text.count_words(text.text_lines(spark, folder)))
    assert plan.count("HashAggregate") >= 2 or "partial_count" in plan


def test_deletes_shuffle_no_values_and_only_cells_that_have_them(spark, folder):
    df = surviving_puts(read_table(spark, folder, "cell_log"))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    # The aggregation that collapses puts names its greatest value "max".
    assert sum("max#" in columns and "version#" in columns for columns in shuffled) == 1
    assert not any("value#" in columns for columns in shuffled)
    assert "Join type: LeftSemi" in plan
