"""Data quality jobs. Jobs with a target write their result there, to a table named after the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from tillbook.defaults import SEED
from tillbook.operators import constraints
from tillbook.operators.joins import union_all
from tillbook.quality import accounts, estimates, integrity, people, profile, sampling
from tillbook.sources.schema import (
    CUSTOMER_INTAKE,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAPER_SIGNUPS,
    PRODUCTS,
    SHOP_TABLES,
    TableSpec,
)
from tillbook.sources.warehouse import Warehouse, open_target, read_table, read_tables

ALL_COLUMNS = {spec: spec.columns for spec in SHOP_TABLES}
MEASURES = {
    ORDERS: ["total_amount"],
    ORDER_ITEMS: ["quantity", "unit_price", "discount"],
    PRODUCTS: ["price", "stock_quantity"],
}
JOIN_AND_GROUP_KEYS = {
    ORDERS: ["customer_id", "status"],
    ORDER_ITEMS: ["order_id", "product_id"],
    CUSTOMERS: ["customer_name", "city"],
}


def store_column_stats(warehouse: Warehouse) -> DataFrame:
    """Profile the shop tables and overwrite ``column_stats``. Call this inside a transaction."""
    return warehouse.replace(
        "column_stats", profile.column_stats(_read_tables(warehouse, ALL_COLUMNS))
    )


def column_stats(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute the exact null count, distinct count, min and max of every shop column."""
    warehouse = open_target(spark, source, target)
    with warehouse.transaction():
        return store_column_stats(warehouse)


def approx_distinct_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the distinct count of every shop column without shuffling its values."""
    warehouse = open_target(spark, source, target)
    counts = estimates.estimate_distinct_counts(_read_tables(warehouse, ALL_COLUMNS))
    return warehouse.store("approx_distinct_counts", counts)


def approx_column_histograms(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the percentiles of every amount and quantity column."""
    warehouse = open_target(spark, source, target)
    histograms = estimates.estimate_histograms(_read_tables(warehouse, MEASURES))
    return warehouse.store("approx_column_histograms", histograms)


def approx_common_values(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the most frequent values of the join and grouping keys to detect data skew."""
    warehouse = open_target(spark, source, target)
    frequent_values = estimates.estimate_frequent_values(
        _read_tables(warehouse, JOIN_AND_GROUP_KEYS)
    )
    return warehouse.store("approx_common_values", frequent_values)


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count the staged sign-ups that violate each constraint, before they are loaded."""
    intake = read_table(spark, source, CUSTOMER_INTAKE)
    return constraints.count_constraint_violations(intake, CUSTOMER_INTAKE)


def shop_constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows of the four shop tables that violate each declared constraint."""
    return union_all(
        constraints.count_constraint_violations(df, spec).select(
            lit(spec.stored_as).alias("table_name"), "*"
        )
        for spec, df in zip(SHOP_TABLES, read_tables(spark, source, *SHOP_TABLES))
    )


def orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    """List orders with no matching customer and line items with no matching order or product."""
    return integrity.find_orphan_rows(*read_tables(spark, source, *SHOP_TABLES))


def order_total_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """List orders whose total does not match the sum of their line items, with the difference."""
    return integrity.find_order_total_mismatches(
        *read_tables(spark, source, ORDERS, ORDER_ITEMS)
    )


def duplicate_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that are transitively connected by a shared email or phone number."""
    return accounts.find_duplicate_groups(read_table(spark, source, CUSTOMERS))


def match_similar_customers(spark: SparkSession, source: str) -> DataFrame:
    """Fuzzy-match accounts and sign-ups by person, tolerating typos and formatting differences."""
    return people.match_similar_records(
        *read_tables(spark, source, CUSTOMERS, CUSTOMER_INTAKE)
    )


def match_paper_signups(
    spark: SparkSession, source: str, *, shop_address: str | None = None
) -> DataFrame:
    """Match each transcribed paper sign-up against existing accounts and earlier sign-ups.

    ``outcome`` is 'has_account' with the oldest ``customer_id``, 'repeat' with the
    ``first_signup_id``, or 'new'. Pass ``shop_address`` if staff use it as a placeholder address.
    """
    customers, signups = read_tables(spark, source, CUSTOMERS, PAPER_SIGNUPS)
    matches = people.match_similar_records(
        customers, signups, PAPER_SIGNUPS.key, shop_address
    )
    has_account = col("person_kind") == "account"
    person_id = col("person_id")
    matched_signups = matches.filter("record_kind = 'sign_up'").select(
        col("record_id").alias("signup_id"),
        when(has_account, person_id).alias("customer_id"),
        when(~has_account & (person_id < col("record_id")), person_id).alias(
            "first_signup_id"
        ),
        "matched_on",
    )
    outcome = when(isnotnull("customer_id"), "has_account")
    outcome = outcome.when(isnotnull("first_signup_id"), "repeat").otherwise("new")
    return (
        signups.select("signup_id")
        .join(matched_signups, "signup_id", "left")
        .withColumn("outcome", outcome)
    )


def sample_shop_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Copy a sample of customers with all their data and return the row counts per customer."""
    source_warehouse = Warehouse(spark, source)
    target_warehouse = open_target(spark, None, target)
    if target_warehouse.path == source_warehouse.path:
        raise ValueError("The sample would replace the tables it is drawn from.")
    sampling.copy_sample(source_warehouse, target_warehouse, fraction, seed)
    return sampling.count_rows_per_customer(
        *map(target_warehouse.read, (CUSTOMERS, ORDERS, ORDER_ITEMS))
    )


def _read_tables(
    warehouse: Warehouse, columns_by_table: Mapping[TableSpec, Sequence[str]]
) -> dict[str, DataFrame]:
    return {
        spec.stored_as: warehouse.read(spec).select(*columns)
        for spec, columns in columns_by_table.items()
    }
