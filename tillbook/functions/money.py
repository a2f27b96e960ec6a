"""Business rules for monetary amounts. Money stays decimal; only means and scores are doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide

from tillbook.functions.dates import full_years_between

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def is_completed() -> Column:
    """Check whether an order is completed and therefore counts as a sale."""
    return col("status") == "completed"


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def round_to_cents(value: Column) -> Column:
    """Round a decimal to two places, half away from zero."""
    return F.round(value, 2).cast(TOTAL_TYPE)


def mean(column: str) -> Column:
    """Return the unrounded mean of a decimal column; ``avg`` keeps only four extra decimal places."""
    return try_divide(F.sum(column).cast("double"), count(column))


def sum_line_amounts() -> Column:
    """Sum order line amounts after percentage discounts, without rounding and ignoring nulls."""
    discounted_price_cents = col("unit_price") * (100 - col("discount"))
    return F.sum(col("quantity") * discounted_price_cents) * lit(Decimal("0.01"))


def lifetime_value() -> Column:
    """Estimate lifetime value as spend to date plus two years at the mean order value and annual frequency.

    Requires ``total_spent``, ``priced_orders`` (count of orders with an amount), ``order_count``,
    ``first_order`` and ``last_order``. Returns 0 if none of the customer's orders has an amount.
    """
    total_spent = col("total_spent").cast("double")
    active_years = greatest(full_years_between("first_order", "last_order"), lit(1))
    return coalesce_zero(
        total_spent
        + 2
        * try_divide(total_spent, "priced_orders")
        * col("order_count")
        / active_years
    )
