"""The standard batch of reports."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import TODAY
from tillbook.operators.joins import union_all
from tillbook.plans.control_totals import compute_control_totals
from tillbook.reports.customers import (
    frequent_high_value_customers,
    orders_per_customer,
)
from tillbook.reports.jobs import count_rows
from tillbook.reports.orders import orders_above_customer_average
from tillbook.reports.products import top_products
from tillbook.reports.sales import recent_monthly_revenue
from tillbook.sources.schema import SHOP_TABLES
from tillbook.sources.warehouse import Warehouse, open_target

logger = logging.getLogger(__name__)

# Maps each report in the batch to the column summed for its control total.
CONTROL_COLUMNS = {
    "table_counts": "row_count",
    "orders_per_customer": "order_count",
    "recent_monthly_revenue": "revenue",
    "frequent_high_value_customers": None,
    "top_products": "total_sold",
    "orders_above_customer_average": "total_amount",
}

_PROGRESS_KEY = "report batch"


def run_report_batch(
    spark: SparkSession, source: str, target: str | None = None, *, today: date = TODAY
) -> DataFrame:
    """Write each of the six standard reports to a table of the same name; return control totals.

    After an interruption, only the missing reports run. If the date or the input tables have since
    changed, all reports are rerun so that a batch always reflects a single snapshot of the data.
    """
    warehouse = open_target(spark, source, target)
    input_state = [today.isoformat(), *map(warehouse.stamp, SHOP_TABLES)]
    progress = warehouse.notes.get(_PROGRESS_KEY, {})
    completed = progress["complete"] if progress.get("state") == input_state else []

    for name, build_report in _get_report_builders(warehouse, today).items():
        if name in completed:
            continue
        completed = [*completed, name]
        with warehouse.transaction():
            warehouse.replace(name, build_report())
            warehouse.notes[_PROGRESS_KEY] = {
                "state": input_state,
                "complete": completed,
            }
        logger.info("Report %s is complete.", name)
    return union_all(
        compute_control_totals(warehouse.read(name), column, report_name=name)
        for name, column in CONTROL_COLUMNS.items()
    )


def _get_report_builders(
    warehouse: Warehouse, today: date
) -> dict[str, Callable[[], DataFrame]]:
    customers, products, orders, items = map(warehouse.read, SHOP_TABLES)
    return {
        "table_counts": lambda: count_rows(
            customers=customers, orders=orders, products=products
        ),
        "orders_per_customer": lambda: orders_per_customer(customers, orders),
        "recent_monthly_revenue": lambda: recent_monthly_revenue(orders, today),
        "frequent_high_value_customers": lambda: frequent_high_value_customers(
            customers, orders
        ),
        "top_products": lambda: top_products(products, items, orders, today),
        "orders_above_customer_average": lambda: orders_above_customer_average(orders),
    }
