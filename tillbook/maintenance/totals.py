"""Recalculate order totals from line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from tillbook.functions.money import AMOUNT_TYPE, coalesce_zero, sum_line_amounts


def compute_line_totals(items: DataFrame) -> DataFrame:
    """Compute ``line_total`` and line counts per ``order_id``, rounding after the exact sum."""
    return items.groupBy("order_id").agg(
        F.round(sum_line_amounts(), 2).alias("line_total"),
        count("*").alias("line_count"),
        count_if(col("discount").isNull()).alias("null_discount_lines"),
    )


def recalculate_order_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Set order totals from ``compute_line_totals``, keeping the previous value in ``old_total``.

    Orders without line items get a total of 0. A sum that overflows the column type is almost
    always caused by a mistyped price, so the order keeps its old total and is flagged as
    ``overflow`` instead of failing the whole update.
    """
    cast_total = coalesce_zero("line_total").try_cast(AMOUNT_TYPE)
    return orders.join(totals, "order_id", "left").withColumns(
        {
            "old_total": col("total_amount"),
            "total_amount": coalesce(cast_total, "total_amount"),
            "overflow": cast_total.isNull(),
        }
    )


def compute_total_updates(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Return ``old_total``, ``new_total`` and ``overflow`` for each recalculated order."""
    new_total = col("total_amount").alias("new_total")
    return recalculate_order_totals(orders, totals).select(
        "order_id", "old_total", new_total, "overflow"
    )


def is_total_changed() -> Column:
    """Return a null-safe check that ``new_total`` differs from ``old_total``."""
    return ~col("new_total").eqNullSafe(col("old_total"))


def filter_changed_totals(updates: DataFrame) -> DataFrame:
    """Keep the ``compute_total_updates`` rows whose total changed."""
    return updates.filter(is_total_changed())


def apply_total_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the ``compute_total_updates`` result to orders, changing only ``total_amount``.

    When few totals change, Spark broadcasts them and avoids shuffling the wide order rows.
    """
    changes = filter_changed_totals(updates).select("order_id", "new_total")
    joined_df = orders.join(changes, "order_id", "left")
    return joined_df.withColumn(
        "total_amount", coalesce("new_total", "total_amount")
    ).select(orders.columns)
