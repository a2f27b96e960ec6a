"""Publish the reports as views and functions for SQL users.

The definitions in the ``published`` folder are SQL text rather than registered DataFrames, because
SQL can be persisted in a catalog and is resolved against the latest table version on every query.
"""

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillbook.defaults import TODAY
from tillbook.functions.dates import within_last_days
from tillbook.operators.joins import lookup_join, matching, union_all
from tillbook.plans.control_totals import compute_control_totals
from tillbook.plans.summary_refresh import SALES_SUMMARY, store_sales_summary
from tillbook.sources import catalog
from tillbook.sources.schema import (
    AUDIT_LOG,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from tillbook.sources.scratch import stage
from tillbook.sources.warehouse import open_target

# The kind and source tables of each SQL object, listed in dependency order.
DEFINITIONS = {
    "order_analysis": ("view", (ORDERS, ORDER_ITEMS, CUSTOMERS)),
    "customer_summary": ("view", (CUSTOMERS, ORDERS)),
    "customer_order_patterns": ("view", (CUSTOMERS, ORDERS)),
    "customer_report": ("function", (CUSTOMERS, ORDERS)),
    "repeat_customers": ("function", (CUSTOMERS, ORDERS)),
    "customer_lifetime_value": ("function", (ORDERS,)),
}

# Objects to query after publishing, as (name, kind, column to sum for the control total).
READ_BACK_CHECKS = (
    ("order_analysis", "view", "total_amount"),
    ("customer_summary", "view", "total_spent"),
    ("customer_order_patterns", "view", "total_orders"),
    ("customer_report", "function", "total_spent"),
    ("repeat_customers", "function", "total_spent"),
    (SALES_SUMMARY, "summary", "total_sales"),
    (AUDIT_LOG.name, "table", None),
)


def build_sql_objects(today: date, *names: str) -> list[catalog.SqlObject]:
    """Build the named SQL objects, with ``today`` as the default date of the report functions."""

    def render_ddl(name: str) -> str:
        ddl = (files("tillbook.plans") / "published" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        return ddl.replace("{today}", today.isoformat())

    return [
        catalog.SqlObject(name, *DEFINITIONS[name], render_ddl(name)) for name in names
    ]


def publish_reporting_layer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date = TODAY,
    database: str | None = None,
) -> DataFrame:
    """Publish the reports, shop tables, sales summary and audit table to a catalog database.

    Views and functions always read the latest version of each table, from the target if it exists
    there and otherwise from the source. The summary is materialized and only changes on refresh.
    The summary and the audit table are populated only if they do not already exist. Returns control
    totals for each object, computed by querying it by name through SQL.
    """
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        if not warehouse.has(AUDIT_LOG):
            warehouse.replace(AUDIT_LOG, warehouse.read(AUDIT_LOG))
        store_sales_summary(warehouse)
    tables = [*SHOP_TABLES, SALES_SUMMARY, AUDIT_LOG]
    database = catalog.publish(
        warehouse, build_sql_objects(today, *DEFINITIONS), tables, database
    )

    def query_control_totals(name: str, kind: str, column: str | None) -> DataFrame:
        df = spark.sql(f"SELECT * FROM {name}{'()' if kind == 'function' else ''}")
        return compute_control_totals(df, column, object_name=name, kind=kind)

    with catalog.using(spark, database):
        return union_all(query_control_totals(*check) for check in READ_BACK_CHECKS)


def publish_shop_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    today: date = TODAY,
    database: str | None = None,
) -> DataFrame:
    """Register the four shop tables in the catalog for SQL users, without copying the data.

    As in ``publish_reporting_layer``, the names always resolve to the latest table version. Returns
    each table's column names and row count as read through SQL. To verify that the tables join, it
    also counts the rows of each that contribute to the best sellers of the last 30 days.
    """
    database = catalog.publish(
        open_target(spark, source, target), [], SHOP_TABLES, database
    )
    tables = {
        spec: spark.sql(f"SELECT * FROM {database}.{spec.name}") for spec in SHOP_TABLES
    }

    items = tables[ORDER_ITEMS]
    product_ids = tables[PRODUCTS].select("product_id")
    recent_orders = tables[ORDERS].filter(within_last_days("order_date", today, 30))
    joined = lookup_join(
        items, product_ids, "product_id", "left_semi", spread_by="order_item_id"
    )
    joined = lookup_join(
        joined, recent_orders, "order_id", spread_by="order_item_id", keys_like=items
    )
    joined_keys = stage(joined.select(*(spec.key for spec in SHOP_TABLES)))
    return union_all(
        df.agg(
            lit(spec.name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
            matching(df, joined_keys, spec.key)
            .agg(count("*"))
            .scalar()
            .alias("joined_rows"),
        )
        for spec, df in tables.items()
    )
