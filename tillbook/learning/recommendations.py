"""Recommendations of products that each customer is likely to buy for the first time.

The model is a Dirichlet-multinomial. A customer's category probabilities come from their purchase
history, smoothed with a shop-wide prior, and products within a category are weighted by buyer
count. The weight of a customer's own history is estimated from how often their purchases share a
category.

Candidate pruning avoids scoring each customer against the full catalog. The ranking within a
category is the same for all customers, so a customer's top k new products must be among the top k
unpurchased products of a category they buy from, or of the shop as a whole.

The ``shelf`` column identifies a ranking: either a category or ``ALL_CATEGORIES``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    lit,
    lower,
    row_number,
    sequence,
    trim,
    try_divide,
)

from tillbook.functions.money import coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import add_row_numbers
from tillbook.reports.products import join_lines_to_dated_orders
from tillbook.sources.scratch import stage

# Categories are lowercased, so this sentinel cannot collide with a real category.
ALL_CATEGORIES = "ALL"
MAX_LOYALTY = 100.0


def get_distinct_purchases(
    customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return distinct (customer_id, product_id, category) rows for lines with positive quantity."""
    order_lines = join_lines_to_dated_orders(items.filter("quantity > 0"), orders)
    pairs = order_lines.select("customer_id", "product_id").distinct()
    matched_pairs = pairs.join(customers, "customer_id", "left_semi")
    return lookup_join(
        matched_pairs,
        _get_product_categories(products),
        "product_id",
        spread_by="customer_id",
        keys_like=items,
    )


def recommend(purchases: DataFrame, products: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top unpurchased products per customer in ``purchases``, ranked from 1."""
    rankings = stage(_rank_products_by_popularity(purchases, products))
    purchase_counts = stage(
        purchases.withColumn("shelf", explode(array("category", lit(ALL_CATEGORIES))))
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    category_totals = purchase_counts.groupBy("shelf").agg(
        F.sum("owned").alias("shelf_buyers")
    )
    total_purchases, loyalty = _estimate_category_loyalty(
        purchase_counts, category_totals
    )

    is_category = (col("shelf") != ALL_CATEGORIES).cast("int")
    personal_affinity = is_category * loyalty * col("owned") / col("shelf_buyers")
    affinities = lookup_join(
        purchase_counts, category_totals, "shelf", spread_by="customer_id"
    ).select(
        "customer_id",
        "shelf",
        (personal_affinity + 1 / total_purchases).alias("affinity"),
        (col("owned") + top_k).alias("position"),
    )

    # A ranking has at least top_k unpurchased products up to that position, so the score there is
    # a threshold that the customer's candidates from every ranking must reach.
    join_keys = ["shelf", "position"]
    score = col("affinity") * col("buyers")
    customer_window = Window.partitionBy("customer_id")
    search_bounds = lookup_join(
        affinities, rankings, join_keys, "left", spread_by="customer_id"
    ).select(
        *affinities.columns,
        coalesce_zero(F.max(score).over(customer_window)).alias("bar")
    )
    candidates = stage(search_bounds).withColumn(
        "position", explode(sequence(lit(1), "position"))
    )
    rank_window = customer_window.orderBy(desc("score"), "product_id")
    return (
        lookup_join(candidates, rankings, join_keys, spread_by="customer_id")
        .filter(score >= col("bar"))
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("choice_rank"),
            "product_id",
        )
        .filter(col("choice_rank") <= top_k)
    )


def _get_product_categories(products: DataFrame) -> DataFrame:
    category = lower(trim(coalesce("category", lit(""))))
    return products.select("product_id", category.alias("category"))


def _rank_products_by_popularity(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Add each product's ``position`` by buyer count, both within its category and shop-wide."""
    buyer_counts = _get_product_categories(products).join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    )
    exploded = buyer_counts.select(
        explode(array("category", lit(ALL_CATEGORIES))).alias("shelf"),
        "product_id",
        coalesce_zero("count").alias("buyers"),
    )
    sort_keys = [-col("buyers"), "product_id"]
    return add_row_numbers(
        stage(exploded), "position", group_by=["shelf"], order_by=sort_keys
    )


def _estimate_category_loyalty(
    purchase_counts: DataFrame, category_totals: DataFrame
) -> tuple[int, float]:
    """Return the total purchase count and the weight of a customer's purchase relative to the prior.

    The weight is the method-of-moments estimate of the inverse Dirichlet concentration. It compares
    how often two purchases by the same customer share a category with how often any two do.
    """
    count = col("owned").cast("double")
    buyers = col("shelf_buyers").cast("double")
    is_category = col("shelf") != ALL_CATEGORIES
    same_category_rate = try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    customer_rates = (
        purchase_counts.filter(is_category)
        .groupBy("customer_id")
        .agg(same_category_rate.alias("share"))
    )
    observed_rate = customer_rates.agg(avg("share")).first()[0]
    categories = category_totals.filter(is_category)
    total, sum_of_squares = categories.agg(
        F.sum(buyers), F.sum(buyers * buyers)
    ).first()
    if observed_rate is None:
        return int(total or 1), 0.0
    loyalty = (observed_rate - sum_of_squares / total**2) / max(
        1 - observed_rate, 1 / MAX_LOYALTY
    )
    return int(total), round(max(loyalty, 0.0), 6)
