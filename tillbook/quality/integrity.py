"""Referential integrity and consistency checks across tables, which have no enforced foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.functions.money import TOTAL_TYPE, coalesce_zero
from tillbook.maintenance.totals import compute_line_totals
from tillbook.operators.joins import lookup_join, union_all
from tillbook.sources.schema import ORDER_ITEMS, ORDERS, TableSpec


def find_orphan_rows(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per order or line item foreign key that is missing from its parent table."""

    def find_orphans(
        spec: TableSpec, child_df: DataFrame, foreign_key: str, parent_df: DataFrame
    ) -> DataFrame:
        return lookup_join(
            child_df,
            parent_df.select(foreign_key),
            foreign_key,
            "left_anti",
            spread_by=spec.key,
        ).select(
            lit(spec.stored_as).alias("table_name"),
            lit(foreign_key).alias("column_name"),
            col(spec.key).alias("row_id"),
            col(foreign_key).alias("missing_id"),
        )

    return union_all(
        [
            find_orphans(ORDERS, orders, "customer_id", customers),
            find_orphans(ORDER_ITEMS, items, "order_id", orders),
            find_orphans(ORDER_ITEMS, items, "product_id", products),
        ]
    )


def find_order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose stored total is null or differs from the sum of their line items."""
    stored_total = col("total_amount")
    computed_total = coalesce_zero("line_total")
    return (
        orders.join(compute_line_totals(items), "order_id", "left")
        .filter(~stored_total.eqNullSafe(computed_total))
        .select(
            "order_id",
            stored_total.alias("stored_total"),
            computed_total.cast(TOTAL_TYPE).alias("line_total"),
            (stored_total - computed_total).cast(TOTAL_TYPE).alias("difference"),
            coalesce_zero("line_count").alias("line_count"),
            coalesce_zero("null_discount_lines").alias("null_discount_lines"),
        )
    )
