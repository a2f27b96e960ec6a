"""Approximate distinct buyers per product over any period, from monthly HyperLogLog sketches.

Exact monthly distinct counts are not additive, because customers buy in multiple months. Sketches
are mergeable, so line items are scanned once and any period can be computed from a small table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    year,
)

from tillbook.functions.dates import trunc_to_month
from tillbook.reports.products import join_lines_to_dated_orders

# 2^13 HyperLogLog registers give a standard error of 1.2%, and are near exact at low cardinality.
BUYER_PRECISION = 13


def build_monthly_buyer_sketches(
    products: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute ``total_sold`` and a ``buyers`` sketch per catalog product and month."""
    return (
        join_lines_to_dated_orders(items, orders)
        .groupBy("product_id", trunc_to_month("order_date").alias("month"))
        .agg(
            F.sum("quantity").alias("total_sold"),
            hll_sketch_agg("customer_id", BUYER_PRECISION).alias("buyers"),
        )
        .join(products, "product_id", "left_semi")
    )


def estimate_reach_by_year(sketches: DataFrame) -> DataFrame:
    """Return units sold and estimated buyers per product for each calendar year and period 'all'."""
    periods = array(year("month").cast("string"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("product_id", "period")
        .agg(
            F.sum("total_sold").alias("total_sold"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
        )
    )
