"""Initialize the four shop tables from synthetic data or from existing files.

Both run in a single transaction. If a run is interrupted, the existing tables are left intact and
a rerun starts from the beginning.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit

from tillbook.defaults import LOAD_TIME, SEED, TODAY
from tillbook.functions.money import TOTAL_TYPE
from tillbook.generation.jobs import get_row_counts
from tillbook.generation.tables import TableGenerator
from tillbook.maintenance import steps
from tillbook.maintenance.totals import compute_line_totals, recalculate_order_totals
from tillbook.operators.constraints import (
    require_unique_key,
    require_valid,
    add_validation_outcome,
)
from tillbook.operators.joins import union_all
from tillbook.operators.mutations import delete_where
from tillbook.plans.bulk_maintenance import build_maintenance_steps
from tillbook.plans.reporting_layer import build_sql_objects
from tillbook.quality.jobs import store_column_stats
from tillbook.sources import catalog
from tillbook.sources.columns import require_columns
from tillbook.sources.counting import CountingWarehouse
from tillbook.sources.draft import DraftWarehouse
from tillbook.sources.quarantine import quarantine_table_name
from tillbook.sources.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    TableSpec,
)
from tillbook.sources.scratch import scratch_scope, create_local_df
from tillbook.sources.warehouse import Warehouse, open_target

LOAD_COLUMNS = {
    "table_name": "string",
    "rows_read": "bigint",
    "rows_rejected": "bigint",
    "rows_deleted": "bigint",
    "rows_written": "bigint",
    "amount_total": TOTAL_TYPE,
}


def build_shop(
    spark: SparkSession,
    target: str | None = None,
    *,
    customers: int = 5_000,
    products: int = 100,
    orders: int = 20_000,
    order_items: int = 50_000,
    seed: int = SEED,
    today: date = TODAY,
    now: datetime = LOAD_TIME,
    database: str | None = None,
) -> DataFrame:
    """Create synthetic shop tables of the given sizes and return a summary row per written table.

    The seven bulk updates are applied to the generated tables. Each table is then validated against
    its constraints, written once and profiled, and ``customer_report`` is published for SQL users.
    """
    warehouse = open_target(spark, None, target)
    generator = TableGenerator(spark, seed, today, now)
    generated = {
        CUSTOMERS: (customers, generator.customers(customers)),
        PRODUCTS: (products, generator.products(products)),
        ORDERS: (orders, generator.orders(orders, customers)),
        ORDER_ITEMS: (
            order_items,
            generator.order_items(order_items, orders, products),
        ),
    }
    with scratch_scope(), warehouse.transaction():
        draft = DraftWarehouse()
        for spec, (row_count, df) in generated.items():
            draft.replace(spec, df)
            draft.keep_next_id(spec, row_count + 1)
        for step in build_maintenance_steps(now):
            step.apply(draft)
        _recreate_tables(warehouse)
        for spec in SHOP_TABLES:
            require_valid(draft.read(spec), spec)
            warehouse.replace(spec, draft.read(spec))
            warehouse.keep_next_id(spec, draft.next_id(spec))
        store_column_stats(warehouse)
    catalog.publish(
        warehouse, build_sql_objects(today, "customer_report"), database=database
    )

    amounts = {
        ORDERS: col("total_amount"),
        ORDER_ITEMS: col("quantity") * col("unit_price"),
    }
    return union_all(
        warehouse.read(spec).agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.max(spec.key), lit(0)).alias("max_id"),
            lit(warehouse.next_id(spec)).cast("bigint").alias("next_id"),
            _amount_total(amounts.get(spec)),
        )
        for spec in SHOP_TABLES
    )


def init_shop_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    seed: int = SEED,
    today: date = TODAY,
    now: datetime = LOAD_TIME,
    database: str | None = None,
) -> DataFrame:
    """Run ``build_shop`` with the row counts of the source tables. No source data is copied."""
    sizes = dict(
        zip(
            (spec.name for spec in SHOP_TABLES),
            get_row_counts(spark, source, *SHOP_TABLES),
        )
    )
    return build_shop(
        spark, target, **sizes, seed=seed, today=today, now=now, database=database
    )


def load_shop_database(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load a cleaned, self-contained copy of the source tables and return per-table load metrics.

    Invalid rows go to ``<table>_quarantine``, order totals are recomputed from the line items,
    leftover cloned rows are deleted and the result is profiled. Each table is written once.
    A duplicate primary key fails the load, because the correct row cannot be determined.
    """
    raw, warehouse = Warehouse(spark, source), open_target(spark, source, target)
    raw, validated = CountingWarehouse(raw), {}
    with scratch_scope(), warehouse.transaction():
        _recreate_tables(warehouse)
        for spec in SHOP_TABLES:
            require_columns(raw, spec)
            df = raw.read(spec)
            require_unique_key(df, spec)
            unique_columns = [field.name for field in spec.fields if field.unique]
            validated[spec] = add_validation_outcome(df, spec, unique_columns)

        metrics = [_load_table(raw, warehouse, spec, validated) for spec in SHOP_TABLES]
        store_column_stats(warehouse)

    ddl = ", ".join(f"{name} {data_type}" for name, data_type in LOAD_COLUMNS.items())
    return create_local_df(
        spark, [[row[name] for name in LOAD_COLUMNS] for row in metrics], ddl
    )


def _load_table(
    raw: CountingWarehouse,
    warehouse: Warehouse,
    spec: TableSpec,
    validated: dict[TableSpec, DataFrame],
) -> dict:
    """Write a table and its quarantine table, and return the observed ``LOAD_COLUMNS`` metrics."""
    clone_filters = {
        ORDERS: steps.has_marker(),
        CUSTOMERS: steps.matches_name_pattern(),
    }
    is_invalid = isnotnull("outcome")
    is_clone = clone_filters.get(spec, lit(False))
    dropped, written = Observation(), Observation()

    def write_quarantine(df: DataFrame) -> None:
        warehouse.replace(quarantine_table_name(spec), df.filter(is_invalid))

    def write_table(df: DataFrame) -> None:
        valid_df = df.filter(~is_invalid).drop("outcome")
        amount = None
        if spec is ORDERS:
            totals = compute_line_totals(validated[ORDER_ITEMS].filter(~is_invalid))
            valid_df = recalculate_order_totals(valid_df, totals)
            amount = col("total_amount")
        metrics = count("*").alias("rows_written"), _amount_total(amount)
        warehouse.replace(
            spec, delete_where(valid_df, is_clone).observe(written, *metrics)
        )

    df = validated[spec]
    observed_df = df.observe(
        dropped,
        count_if(is_invalid).alias("rows_rejected"),
        count_if(~is_invalid & is_clone).alias("rows_deleted"),
    )
    if spec is ORDERS:
        # Joining orders to their totals adds a shuffle, so count them in the quarantine write.
        with raw.counting(spec, observed_df) as counted_df:
            write_quarantine(counted_df)
        write_table(df)
    else:
        with raw.counting(spec, observed_df) as counted_df:
            write_table(counted_df)
        write_quarantine(df if dropped.get["rows_rejected"] else df.limit(0))
    warehouse.keep_next_id(spec, raw.next_id(spec))
    return (
        {"table_name": spec.name, "rows_read": raw.row_count(spec)}
        | dropped.get
        | written.get
    )


def _recreate_tables(warehouse: Warehouse) -> None:
    for spec in SHOP_TABLES:
        catalog.drop_table(warehouse, spec, cascade=True)
        warehouse.create(spec)


def _amount_total(amount: Column | None) -> Column:
    return (
        (lit(None) if amount is None else F.sum(amount))
        .cast(TOTAL_TYPE)
        .alias("amount_total")
    )
