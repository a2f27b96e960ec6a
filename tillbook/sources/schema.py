"""Schemas for the shop's tables, input feeds and monitoring logs.

Parquet does not enforce keys, defaults or length limits, so they are declared here and applied by
``operators.inserts`` and ``operators.constraints``.
"""

from dataclasses import dataclass
from enum import Enum


class Default(Enum):
    """Column defaults that are evaluated at insert time."""

    NOW = "now"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. ``max_length`` is measured in code points."""

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: str | int | Default | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table schema whose first field is the primary key.

    In a source directory, the table is stored as ``file_name``.
    """

    name: str
    fields: tuple[Field, ...]
    stored_as: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def file_name(self) -> str:
        return f"{self.stored_as or self.name}.parquet"

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the given order."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


_AUDIT_TIMESTAMP_FIELDS = (
    Field("created_at", "timestamp_ntz", default=Default.NOW),
    Field("updated_at", "timestamp_ntz", default=Default.NOW),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("customer_name", required=True, max_length=255),
        Field("email", required=True, unique=True, max_length=255),
        Field("phone", max_length=50),
        Field("address"),
        Field("city", max_length=100),
        Field("state", max_length=50),
        Field("zip_code", max_length=20),
        Field("country", max_length=100, default="USA"),
        *_AUDIT_TIMESTAMP_FIELDS,
    ),
    stored_as="shop_customers",
)

# Columns provided by the customer at sign-up; the rest are populated on insert.
SIGN_UP_COLUMNS = (
    "customer_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", "bigint"),
        Field("product_name", required=True, max_length=255),
        Field("category", max_length=100),
        Field("price", "decimal(10,2)", required=True),
        Field("stock_quantity", "int", default=0),
        Field("description"),
        Field("sku", unique=True, max_length=50),
        *_AUDIT_TIMESTAMP_FIELDS,
    ),
    stored_as="shop_products",
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", required=True),
        Field("order_date", "timestamp_ntz", default=Default.NOW),
        Field("status", max_length=50, default="pending"),
        Field("total_amount", "decimal(10,2)"),
        Field("shipping_address"),
        Field("billing_address"),
        Field("payment_method", max_length=50),
        Field("shipping_method", max_length=50),
        Field("notes"),
        *_AUDIT_TIMESTAMP_FIELDS,
    ),
    stored_as="shop_orders",
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint", required=True),
        Field("product_id", "bigint", required=True),
        Field("quantity", "int", required=True),
        Field("unit_price", "decimal(10,2)", required=True),
        Field("discount", "decimal(5,2)", default=0),
    ),
    stored_as="shop_order_items",
)

SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

AUDIT_LOG = TableSpec(
    "audit_log",
    (
        Field("audit_id", "bigint"),
        Field("table_name", max_length=100),
        Field("operation", max_length=50),
        Field("user_name", max_length=100),
        Field("logged_at", "timestamp_ntz", default=Default.NOW),
        Field("old_data"),
        Field("new_data"),
    ),
)

# Declared tables that can be published to SQL users, keyed by name.
PUBLISHABLE_TABLES = {spec.name: spec for spec in (*SHOP_TABLES, AUDIT_LOG)}

# Orders exported from an external system, in that system's schema.
ORDER_EXPORT = TableSpec(
    "order_export",
    (
        Field("o_orderkey", "bigint"),
        Field("o_custkey", "bigint"),
        Field("o_orderstatus"),
        Field("o_totalprice", "double"),
        Field("o_orderdate", "timestamp_ntz"),
        Field("o_orderpriority"),
    ),
    stored_as="orders",
)

# Feeds and logs have at-least-once delivery: rows with the same key are exact duplicates.

CUSTOMER_INTAKE = TableSpec(
    "customer_intake",
    (
        Field("intake_id", "bigint"),
        Field("batch_id", "bigint"),
        Field("submitted_at", "timestamp_ntz"),
        *CUSTOMERS.pick(*SIGN_UP_COLUMNS),
    ),
)

PAPER_SIGNUPS = TableSpec(
    "paper_signups",
    (
        Field("signup_id", "bigint"),
        Field("entered_at", "timestamp_ntz"),
        *CUSTOMERS.pick(*SIGN_UP_COLUMNS),
    ),
)

ORDER_INTAKE = TableSpec(
    "order_intake",
    (
        Field("message_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("payload"),
    ),
)

ITEM_CSV_LINES = TableSpec(
    "item_csv_lines", (Field("line_id", "bigint"), Field("line_text"))
)

ORDER_CHANGES = TableSpec(
    "order_changes",
    (
        Field("change_id", "bigint"),
        Field("changed_at", "timestamp_ntz"),
        Field("operation"),
        Field("order_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("order_date", "timestamp_ntz"),
        Field("status"),
        Field("total_amount", "decimal(10,2)"),
    ),
)

STATEMENT_LOG = TableSpec(
    "statement_log",
    (
        Field("statement_id", "bigint"),
        Field("started_at", "timestamp_ntz"),
        Field("user_name"),
        Field("query_text"),
        Field("exec_ms", "decimal(12,3)"),
        Field("rows_returned", "bigint"),
    ),
)

OBJECT_SCANS = TableSpec(
    "object_scans",
    (
        Field("scan_id", "bigint"),
        Field("scanned_at", "timestamp_ntz"),
        Field("object_id", "bigint"),
        Field("statement_id", "bigint"),
    ),
)

STORED_OBJECTS = TableSpec(
    "stored_objects",
    (
        Field("object_id", "bigint"),
        Field("schemaname"),
        Field("tablename"),
        Field("object_name"),
        Field("object_kind"),
        Field("size_bytes", "bigint"),
        Field("live_rows", "bigint"),
        Field("dead_rows", "bigint"),
        Field("depends_on", "array<string>"),
    ),
)
