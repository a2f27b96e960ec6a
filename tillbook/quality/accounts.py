"""Detect duplicate customer accounts by shared contact details.

Accounts are linked by shared match keys rather than compared pairwise, so a phone number or email
address shared by millions of accounts produces only one edge per account.
"""

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    posexplode,
    trim,
    udf,
)

from tillbook.functions.contacts import (
    normalize_email,
    is_ascii,
    normalize_personal_phone,
    normalize_phone,
)
from tillbook.operators.components import connected_components, build_edges_by_key
from tillbook.sources.scratch import stage


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Group customers transitively by shared email or phone; ``group_id`` is the lowest id."""
    match_keys = array(normalize_email(col("email")), normalize_phone(col("phone")))
    node_keys = customers.select(
        col("customer_id").alias("node"), posexplode(match_keys).alias("kind", "key")
    ).filter(col("key").isNotNull())
    groups = connected_components(build_edges_by_key(node_keys, ["kind", "key"]))
    return customers.join(groups, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def find_mergeable_accounts(customers: DataFrame) -> DataFrame:
    """Return each ``customer_id`` that can safely be merged into an older ``kept_customer_id``.

    This is stricter than ``find_duplicate_groups``. Households can share a phone number, so a phone
    match also requires the same name, and the placeholder phone number never matches.
    """
    node = col("customer_id").alias("node")
    emails = customers.select(
        node, normalize_email(col("email")).alias("email")
    ).dropna()
    phones = customers.select(
        node,
        normalize_personal_phone(col("phone")).alias("phone"),
        nullif(trim(lower("customer_name")), lit("")).alias("name"),
    ).dropna()
    email_edges = build_edges_by_key(emails, ["email"]).select("node", "other")
    phone_edges = build_edges_by_key(
        _normalize_nfc(phones, "name"), ["phone", "name"]
    ).select("node", "other")
    groups = connected_components(email_edges.union(phone_edges)).filter(
        "node != component"
    )
    return groups.selectExpr("node AS customer_id", "component AS kept_customer_id")


def _normalize_nfc(df: DataFrame, column: str) -> DataFrame:
    """Normalize a string column to Unicode NFC.

    Spark has no built-in for this, so a Python UDF is used, but only on non-ASCII values.
    """
    nfc_udf = udf(
        lambda text: text and unicodedata.normalize("NFC", text), useArrow=True
    )
    ascii_only = is_ascii(col(column))
    return df.filter(ascii_only).union(
        stage(df.filter(~ascii_only).withColumn(column, nfc_udf(column)))
    )
