"""Synthetic data generators for the shop's tables. Each is a shuffle-free projection of a range."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_sub,
    greatest,
    length,
    lit,
    lpad,
    struct,
    to_json,
)

from tillbook.defaults import LOAD_TIME, SEED, TODAY
from tillbook.functions.draws import RandomSampler
from tillbook.operators.inserts import apply_defaults
from tillbook.sources.schema import (
    AUDIT_LOG,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TableSpec,
)

# Values and sampling probabilities for each categorical column.
CITIES = {"Denver": 0.3, "Portland": 0.42, "Seattle": 0.224, "Austin": 0.056}
STATES = {"CO": 0.3, "OR": 0.42, "WA": 0.224, "TX": 0.056}
CATEGORIES = {
    "Climbing": 0.25,
    "Hiking": 0.375,
    "Camping": 0.28125,
    "Accessories": 0.09375,
}
STATUSES = {"completed": 0.7, "shipped": 0.27, "pending": 0.0285, "cancelled": 0.0015}
PAYMENT_METHODS = {"credit_card": 0.5, "paypal": 0.4, "bank_transfer": 0.1}
SHIPPING_METHODS = {"standard": 0.6, "express": 0.36, "overnight": 0.04}
AUDITED_TABLES = {"orders": 0.5, "customers": 0.5}
OPERATIONS = {"INSERT": 0.3, "UPDATE": 0.42, "SELECT": 0.252, "DELETE": 0.028}

# Padding that gives generated orders a realistic row size.
ORDER_NOTES = "Order data padding for bloat. " * 5

ROWS_PER_TASK = 2_000_000


def create_range_df(
    spark: SparkSession, first: int, last: int, name: str = "id"
) -> DataFrame:
    """Return one row per integer in the inclusive range, in partitions of bounded size."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (last - first) // ROWS_PER_TASK + 1
    )
    return spark.range(first, last + 1, numPartitions=num_partitions).toDF(name)


def padded(number: Column, width: int) -> Column:
    """Left-pad a number with zeros to ``width``. Unlike ``lpad``, this never truncates."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


@dataclass(frozen=True)
class TableGenerator:
    """Generates tables with ids starting at 1. Output is deterministic across clusters."""

    spark: SparkSession
    seed: int = SEED
    today: date = TODAY
    now: datetime = LOAD_TIME

    def customers(self, count: int = 5_000) -> DataFrame:
        """Generate customers with names and contact details derived from their ids."""
        sampler = RandomSampler(self.seed, CUSTOMERS.key)
        customer_id = col(CUSTOMERS.key)
        return self._table(
            CUSTOMERS,
            count,
            customer_name=_concat_as_string("Customer ", customer_id),
            email=_concat_as_string("customer", customer_id, "@example.com"),
            phone=_concat_as_string("555-", padded(customer_id, 4)),
            address=_concat_as_string(customer_id, " Main Street"),
            city=sampler.choice("city", CITIES),
            state=sampler.choice("state", STATES),
            zip_code=padded(sampler.whole("zip_code", 0, 99_999), 5),
        )

    def products(self, count: int = 100) -> DataFrame:
        """Generate products with random categories, prices and stock quantities."""
        sampler = RandomSampler(self.seed, PRODUCTS.key)
        product_id = col(PRODUCTS.key)
        return self._table(
            PRODUCTS,
            count,
            product_name=_concat_as_string("Product ", product_id),
            category=sampler.choice("category", CATEGORIES),
            price=sampler.between("price", 10, 510),
            stock_quantity=sampler.rounded("stock_quantity", 0, 1_000),
            sku=_concat_as_string("SKU-", padded(product_id, 6)),
        )

    def orders(self, count: int = 20_000, customers: int = 5_000) -> DataFrame:
        """Generate orders for random customers, dated at midnight in the year up to ``today``."""
        sampler = RandomSampler(self.seed, ORDERS.key)
        return self._table(
            ORDERS,
            count,
            customer_id=sampler.rounded("customer_id", 1, customers),
            order_date=date_sub(
                lit(self.today), sampler.whole("age", 0, 365).cast("int")
            ),
            status=sampler.choice("status", STATUSES),
            total_amount=sampler.between("total_amount", 10, 1_010),
            payment_method=sampler.choice("payment_method", PAYMENT_METHODS),
            shipping_method=sampler.choice("shipping_method", SHIPPING_METHODS),
            notes=lit(ORDER_NOTES),
        )

    def order_items(
        self, count: int = 50_000, orders: int = 20_000, products: int = 100
    ) -> DataFrame:
        """Generate undiscounted line items for random orders and products.

        Unit prices are independent of the product catalog.
        """
        sampler = RandomSampler(self.seed, ORDER_ITEMS.key)
        return self._table(
            ORDER_ITEMS,
            count,
            order_id=sampler.rounded("order_id", 1, orders),
            product_id=sampler.rounded("product_id", 1, products),
            quantity=sampler.rounded("quantity", 1, 6),
            unit_price=sampler.between("unit_price", 10, 510),
        )

    def audit_log(self, count: int = 1_000) -> DataFrame:
        """Generate audit log entries with before and after JSON documents."""
        sampler = RandomSampler(self.seed, AUDIT_LOG.key)
        id_col = col(AUDIT_LOG.key).alias("id")
        return self._table(
            AUDIT_LOG,
            count,
            table_name=sampler.choice("table_name", AUDITED_TABLES),
            operation=sampler.choice("operation", OPERATIONS),
            user_name=lit("app_user"),
            old_data=to_json(struct(id_col)),
            new_data=to_json(struct(id_col, lit(True).alias("modified"))),
        )

    def _table(self, spec: TableSpec, count: int, **columns: Column) -> DataFrame:
        df = create_range_df(self.spark, 1, count, spec.key).withColumns(columns)
        return apply_defaults(df, spec, self.now)


def _concat_as_string(*parts: Column | str) -> Column:
    return concat(*(lit(part).cast("string") for part in parts))
