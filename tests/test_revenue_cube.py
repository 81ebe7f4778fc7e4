"""Tests that the revenue cube computes exact distinct counts without expanding orders per grouping set."""

from __future__ import annotations

import random
from starloom.reports.queries import order_revenue_cube
from starloom.schemas import RAW_ORDERS
from tests.support.rows import order, write_source
from tests.support.sessions import settings


def get_max_output_rows(plan) -> int:
    row_metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_max_rows = [
        get_max_output_rows(children.apply(i)) for i in range(children.size())
    ]
    return max(
        [row_metric.get().value() if row_metric.isDefined() else 0, *child_max_rows]
    )


def test_no_plan_node_exceeds_input_row_count(spark, tmp_path):
    rows = [
        order(f"o{i}", customer_id=f"c{i}", customer_state=f"S{i % 3}")
        for i in range(600)
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cube_df = order_revenue_cube(spark, write_source(tmp_path, RAW_ORDERS, rows))
        (grand_total,) = [row for row in cube_df.collect() if row.rolled_up == 7]
    assert (grand_total.order_count, grand_total.customer_count) == (600, 600)
    assert get_max_output_rows(cube_df._jdf.queryExecution().executedPlan()) == len(
        rows
    )
