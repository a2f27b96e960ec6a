"""Jobs that generate synthetic tables with the source's row counts but none of its values.

To generate a table of a specific size, use ``generation.tables.TableGenerator``.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import LOAD_TIME, SEED, TODAY
from tillbook.generation.tables import TableGenerator
from tillbook.sources.schema import (
    AUDIT_LOG,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TableSpec,
)
from tillbook.sources.warehouse import read_tables


def get_row_counts(spark: SparkSession, source: str, *specs: TableSpec) -> list[int]:
    """Return the row count of each given source table."""
    return [df.count() for df in read_tables(spark, source, *specs)]


def generate_customers(
    spark: SparkSession, source: str, *, seed: int = SEED, now: datetime = LOAD_TIME
) -> DataFrame:
    """Generate synthetic customers, matching the source row count."""
    return TableGenerator(spark, seed, now=now).customers(
        *get_row_counts(spark, source, CUSTOMERS)
    )


def generate_products(
    spark: SparkSession, source: str, *, seed: int = SEED, now: datetime = LOAD_TIME
) -> DataFrame:
    """Generate synthetic products, matching the source row count."""
    return TableGenerator(spark, seed, now=now).products(
        *get_row_counts(spark, source, PRODUCTS)
    )


def generate_orders(
    spark: SparkSession,
    source: str,
    *,
    seed: int = SEED,
    today: date = TODAY,
    now: datetime = LOAD_TIME,
) -> DataFrame:
    """Generate a year of orders for the synthetic customers, matching the source row count."""
    return TableGenerator(spark, seed, today, now).orders(
        *get_row_counts(spark, source, ORDERS, CUSTOMERS)
    )


def generate_order_items(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Generate line items for the synthetic orders and products, matching the source row count."""
    row_counts = get_row_counts(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    return TableGenerator(spark, seed).order_items(*row_counts)


def generate_audit_log(
    spark: SparkSession, source: str, *, seed: int = SEED, now: datetime = LOAD_TIME
) -> DataFrame:
    """Generate synthetic audit entries, matching the source row count."""
    return TableGenerator(spark, seed, now=now).audit_log(
        *get_row_counts(spark, source, AUDIT_LOG)
    )
