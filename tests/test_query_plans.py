"""Test that reports scan each table once, with predicate pushdown and column pruning."""

import re
from datetime import date

import pytest

from tests.support import create_df, physical_plan, rows_read, settings, tuples
from tillbook.functions.dates import in_months
from tillbook.health.dependencies import drop_cascade_impact
from tillbook.registry import JOBS
from tillbook.sources.schema import ORDERS, STORED_OBJECTS
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import read_table


def get_order_file_scans(spark, job_name: str, source: str) -> list[str]:
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(JOBS[job_name](spark, source))
    return re.findall(r"FileScan.*shop_orders\.parquet.*", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("customer_report", "EqualTo(status,completed), GreaterThan(order_date"),
        ("recent_monthly_revenue", "GreaterThan(order_date"),
        ("top_products", "GreaterThan(order_date"),
        ("frequent_high_value_customers", "GreaterThan(total_amount"),
        ("sales_summary", "EqualTo(status,completed)"),
        ("cohort_retention", "EqualTo(status,completed)"),
        ("repeat_customers", ""),
        ("repeat_customers_by_month", ""),
        ("customer_summary", ""),
        ("customer_lifetime_value", ""),
        ("customer_order_patterns", ""),
    ],
)
def test_orders_are_scanned_once_with_pushdown_and_column_pruning(
    spark, awkward, name, pushed
):
    (scan,) = get_order_file_scans(spark, name, awkward)
    assert pushed in scan
    assert "notes" not in scan


@pytest.mark.parametrize(
    "name",
    ["top_products", "orders_per_customer", "slowest_statements", "least_used_objects"],
)
def test_top_n_reports_avoid_global_sort(spark, awkward, name):
    plan = physical_plan(JOBS[name](spark, awkward))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_month_filter_is_pushed_down_as_range_predicates(spark, awkward):
    orders_df = read_table(spark, awkward, ORDERS)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(
            orders_df.filter(in_months("order_date", [date(2024, 12, 1), None]))
        )
    bounds = "GreaterThanOrEqual(order_date,2024-12-01T00:00),LessThan(order_date,2025-01-01T00:00)"
    assert f"PushedFilters: [Or(And({bounds}),IsNull(order_date))]" in plan


@pytest.mark.parametrize("hubs", [1, 2])
def test_drop_cascade_impact_scales_linearly_with_high_degree_views(spark, hubs):
    def make_object(object_id: int, kind: str, dependency_ids: range) -> dict:
        name_fields = {
            "schemaname": "s",
            "object_name": str(object_id),
            "depends_on": [f"s.{n}" for n in dependency_ids],
        }
        return {
            "object_id": object_id,
            "object_kind": kind,
            "size_bytes": 1,
        } | name_fields

    num_tables, impact_rows = 10_000, []
    rows = [make_object(key, "table", range(0)) for key in range(num_tables)]
    rows += [
        make_object(num_tables + key, "index", range(key, key + 1))
        for key in range(num_tables)
    ]
    rows += [make_object(key, "view", range(num_tables)) for key in range(-hubs, 0)]
    rows += [
        make_object(2 * num_tables + key, "view", range(-hubs, 0))
        for key in range(num_tables)
    ]
    objects_df = stage(create_df(spark, STORED_OBJECTS, rows))
    num_rows_read = rows_read(
        spark, lambda: impact_rows.extend(tuples(drop_cascade_impact(objects_df)))
    )
    num_views = num_tables + hubs
    assert sorted(impact_rows) == [
        (key, num_views + 1, num_views, num_views + 2, 2) for key in range(num_tables)
    ]
    assert num_rows_read < 40 * len(rows)
