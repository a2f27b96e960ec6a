"""Map an external order export's columns, codes and floating-point amounts to the shop's schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    map_from_arrays,
    nullif,
    try_element_at,
    when,
)

from tillbook.functions.money import AMOUNT_TYPE

# External status codes mapped to the shop's statuses, and the sentinel for a missing priority.
STATUS_CODES = {"F": "completed", "P": "shipped", "O": "pending"}
UNSPECIFIED_PRIORITY = "4-NOT SPECIFIED"


def split_valid_and_rejected(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows mapped to the shop's columns, and raw rejected rows with an ``outcome``."""
    price = col("o_totalprice")
    # The cast rounds the double's shortest decimal representation, so 1.005 becomes 1.01.
    amount = price.try_cast(AMOUNT_TYPE)
    outcome = when(isnull("o_custkey"), "null_value").when(
        price.isNotNull() & amount.isNull(), "bad_value"
    )
    status_map = map_from_arrays(
        lit(list(STATUS_CODES)), lit(list(STATUS_CODES.values()))
    )
    valid_orders = raw_orders.filter(outcome.isNull()).select(
        col("o_orderkey").alias("order_id"),
        col("o_custkey").alias("customer_id"),
        col("o_orderdate").alias("order_date"),
        try_element_at(status_map, "o_orderstatus").alias("status"),
        amount.alias("total_amount"),
        nullif("o_orderpriority", lit(UNSPECIFIED_PRIORITY)).alias("notes"),
    )
    return valid_orders, raw_orders.withColumn("outcome", outcome).filter(
        col("outcome").isNotNull()
    )
