"""Rules for loading staged sign-ups into the customer table. Emails are always matched exactly."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from tillbook.functions.dates import timestamp_literal
from tillbook.ingest.receipts import INSERTED
from tillbook.operators.constraints import any_of, get_rejection_reason
from tillbook.operators.joins import lookup_join, matching, union_all
from tillbook.operators.mutations import update_where
from tillbook.operators.ordered import get_latest_per_key
from tillbook.sources.schema import CUSTOMERS, SIGN_UP_COLUMNS

SIGN_UP_FIELDS = CUSTOMERS.pick(*SIGN_UP_COLUMNS)
SIGN_UP_SORT_COLUMNS = ("submitted_at", "intake_id")
BATCH_REJECTED = "batch_refused"


def validate_sign_ups(
    sign_ups: DataFrame, customers: DataFrame, email_claims: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to each sign-up: 'null_value', 'too_long', 'email_taken' or 'inserted'.

    An email is taken if it belongs to an existing customer, or to a row of ``email_claims`` with a
    lower ``intake_id``.
    """
    existing_emails = _get_existing_emails(customers, email_claims).withColumn(
        "has_account", lit(True)
    )
    email_lookup = (
        email_claims.groupBy("email")
        .agg(F.min("intake_id").alias("first_claim"))
        .join(existing_emails, "email", "left")
    )
    is_taken = any_of([col("has_account"), col("first_claim") < col("intake_id")])
    outcome = (
        get_rejection_reason(SIGN_UP_FIELDS)
        .when(is_taken, "email_taken")
        .otherwise(INSERTED)
    )
    joined = lookup_join(sign_ups, email_lookup, "email", "left", spread_by="intake_id")
    return joined.select(*sign_ups.columns, outcome.alias("outcome"))


def get_valid_sign_ups(sign_ups: DataFrame) -> DataFrame:
    """Return the sign-ups that satisfy the not-null and length constraints."""
    return sign_ups.filter(get_rejection_reason(SIGN_UP_FIELDS).isNull())


def get_invalid_sign_ups(sign_ups: DataFrame) -> DataFrame:
    """Return the distinct invalid sign-ups, with the rejection reason as ``outcome``."""
    validated = sign_ups.withColumn("outcome", get_rejection_reason(SIGN_UP_FIELDS))
    return validated.filter(col("outcome").isNotNull()).distinct()


def reject_invalid_batches(
    validated: DataFrame, *previous_receipts: DataFrame
) -> DataFrame:
    """Change 'inserted' to 'batch_refused' in batches with a current or previous rejected row."""
    is_valid = col("outcome") == INSERTED
    invalid_rows = union_all([validated, *previous_receipts]).filter(~is_valid)
    invalid_batches = invalid_rows.select(
        "batch_id", lit(True).alias("spoiled")
    ).distinct()
    joined = lookup_join(
        validated, invalid_batches, "batch_id", "left", spread_by="intake_id"
    )
    updated = update_where(
        joined, is_valid & col("spoiled"), {"outcome": lit(BATCH_REJECTED)}
    )
    return updated.select(validated.columns)


def summarize_batches(receipts: DataFrame) -> DataFrame:
    """Return each batch's total and invalid row counts, acceptance status and assigned id range."""
    return receipts.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        count_if(~col("outcome").isin(INSERTED, BATCH_REJECTED)).alias("bad_rows"),
        bool_or(col("outcome") == INSERTED).alias("accepted"),
        F.min("customer_id").alias("first_customer_id"),
        F.max("customer_id").alias("last_customer_id"),
    )


def get_latest_per_email(sign_ups: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the latest valid sign-up per email, with upsert ``action`` 'updated' or 'inserted'."""
    latest = get_latest_per_key(
        get_valid_sign_ups(sign_ups), ["email"], SIGN_UP_SORT_COLUMNS
    )
    existing_emails = _get_existing_emails(customers, sign_ups).withColumn(
        "action", lit("updated")
    )
    return latest.join(existing_emails, "email", "left").fillna({"action": INSERTED})


def update_customer_details(
    customers: DataFrame, sign_ups: DataFrame, now: datetime
) -> DataFrame:
    """Update customers from the sign-up with a matching email. Nulls overwrite existing values."""
    updates = sign_ups.select("email", struct(*SIGN_UP_COLUMNS).alias("new"))
    assignments = {column: col("new")[column] for column in SIGN_UP_COLUMNS}
    joined = lookup_join(customers, updates, "email", "left", spread_by="customer_id")
    updated = update_where(
        joined,
        col("new").isNotNull(),
        {**assignments, "updated_at": timestamp_literal(now)},
    )
    return updated.select(customers.columns)


def _get_existing_emails(customers: DataFrame, sign_ups: DataFrame) -> DataFrame:
    """Return the sign-up emails that have an account, deduplicated as accounts can share one."""
    return matching(customers.select("email").distinct(), sign_ups, "email")
