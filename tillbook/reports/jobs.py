"""Report jobs that run on the tables of a source directory or warehouse.

Reports on recent orders read only the months they need if the warehouse has an up-to-date copy
of the orders partitioned by month; see ``write_orders_by_month``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillbook.defaults import TODAY
from tillbook.maintenance.monthly_orders import read_recent_orders
from tillbook.operators.joins import union_all
from tillbook.reports import customers, orders, products, reach, sales
from tillbook.sources.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.warehouse import Warehouse, open_target, read_table, read_tables


def count_rows(**tables: DataFrame) -> DataFrame:
    """Return one row with ``table_name`` and ``row_count`` for each given table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows of the customer, order and product tables."""
    specs = (CUSTOMERS, ORDERS, PRODUCTS)
    tables = read_tables(spark, source, *specs)
    return count_rows(**{spec.name: df for spec, df in zip(specs, tables)})


def customer_report(
    spark: SparkSession, source: str, *, today: date = TODAY, days_back: int = 90
) -> DataFrame:
    """Summarize recent completed orders by customer name, highest spend first."""
    warehouse = Warehouse(spark, source)
    recent_orders = read_recent_orders(warehouse, today, days_back)
    return customers.customer_report(
        warehouse.read(CUSTOMERS), recent_orders, today, days_back
    )


def repeat_customers(
    spark: SparkSession,
    source: str,
    *,
    today: date = TODAY,
    days_back: int = 30,
    orders_over: int = 3,
) -> DataFrame:
    """Compute order totals by name for repeat customers who are still active."""
    tables = read_tables(spark, source, CUSTOMERS, ORDERS)
    return customers.repeat_customers(*tables, today, days_back, orders_over)


def customer_summary(spark: SparkSession, source: str) -> DataFrame:
    """Enrich every customer record with lifetime order metrics."""
    return customers.customer_summary(*read_tables(spark, source, CUSTOMERS, ORDERS))


def customer_lifetime_value(
    spark: SparkSession, source: str, *, customer_id: int | None = None
) -> DataFrame:
    """Compute the lifetime value of every customer, or only of ``customer_id`` if given."""
    if customer_id is not None:
        return customers.get_customer_lifetime_value(
            read_table(spark, source, ORDERS), customer_id
        )
    return customers.customer_lifetime_value(
        *read_tables(spark, source, CUSTOMERS, ORDERS)
    )


def customer_order_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each customer's order frequency and the variation in their order values."""
    return customers.customer_order_patterns(
        *read_tables(spark, source, CUSTOMERS, ORDERS)
    )


def orders_per_customer(
    spark: SparkSession, source: str, *, limit: int = 100
) -> DataFrame:
    """Count orders for the first ``limit`` customer names in sort order."""
    return customers.orders_per_customer(
        *read_tables(spark, source, CUSTOMERS, ORDERS), limit
    )


def frequent_high_value_customers(
    spark: SparkSession, source: str, *, amount_over: int = 500, orders_over: int = 5
) -> DataFrame:
    """List the names of customers who frequently place high-value orders."""
    tables = read_tables(spark, source, CUSTOMERS, ORDERS)
    return customers.frequent_high_value_customers(*tables, amount_over, orders_over)


def customer_spend_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank customers by spend to show revenue concentration."""
    return customers.customer_spend_ranking(
        *read_tables(spark, source, CUSTOMERS, ORDERS)
    )


def order_analysis(spark: SparkSession, source: str) -> DataFrame:
    """List each completed order with its size, customer and the customer's previous order count."""
    return orders.order_analysis(
        *read_tables(spark, source, ORDERS, ORDER_ITEMS, CUSTOMERS)
    )


def lifetime_value_before_each_order(spark: SparkSession, source: str) -> DataFrame:
    """Compute the customer's point-in-time lifetime value just before each order."""
    return orders.lifetime_value_before_each_order(read_table(spark, source, ORDERS))


def orders_above_customer_average(spark: SparkSession, source: str) -> DataFrame:
    """List the orders that exceed their customer's average order value."""
    return orders.orders_above_customer_average(read_table(spark, source, ORDERS))


def top_products(
    spark: SparkSession,
    source: str,
    *,
    today: date = TODAY,
    days_back: int = 30,
    limit: int = 20,
) -> DataFrame:
    """List the recent best-selling products with units sold and distinct customer counts."""
    warehouse = Warehouse(spark, source)
    tables = (
        warehouse.read(PRODUCTS),
        warehouse.read(ORDER_ITEMS),
        read_recent_orders(warehouse, today, days_back),
    )
    return products.top_products(*tables, today, days_back, limit)


def category_monthly_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write sales by category and month, with subtotals, to table ``category_monthly_sales``."""
    warehouse = open_target(spark, source, target)
    tables = map(warehouse.read, (PRODUCTS, ORDER_ITEMS, ORDERS))
    return warehouse.store(
        "category_monthly_sales", products.category_monthly_sales(*tables)
    )


def approx_product_reach(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write sketches to ``product_reach`` and estimate each product's yearly and overall buyers."""
    warehouse = open_target(spark, source, target)
    tables = map(warehouse.read, (PRODUCTS, ORDER_ITEMS, ORDERS))
    sketches = warehouse.store(
        "product_reach", reach.build_monthly_buyer_sketches(*tables)
    )
    return reach.estimate_reach_by_year(sketches)


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Find product pairs that are frequently bought together, with their lift."""
    return products.products_bought_together(read_table(spark, source, ORDER_ITEMS))


def recent_monthly_revenue(
    spark: SparkSession, source: str, *, today: date = TODAY, days_back: int = 90
) -> DataFrame:
    """Compute the count and revenue of recent orders per calendar month."""
    recent_orders = read_recent_orders(Warehouse(spark, source), today, days_back)
    return sales.recent_monthly_revenue(recent_orders, today, days_back)


def sales_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, sum, mean, min and max of completed order amounts per month."""
    return sales.sales_summary(read_table(spark, source, ORDERS))


def rolling_30_day_activity(
    spark: SparkSession, source: str, *, today: date = TODAY
) -> DataFrame:
    """Compute orders, revenue and active customers for each day over a trailing 30-day window."""
    return sales.rolling_30_day_activity(read_table(spark, source, ORDERS), today)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of new buyers."""
    return sales.cohort_retention(*read_tables(spark, source, CUSTOMERS, ORDERS))


def repeat_customers_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute the repeat-customer totals as of the end of every past month."""
    return sales.repeat_customers_by_month(
        *read_tables(spark, source, CUSTOMERS, ORDERS)
    )
