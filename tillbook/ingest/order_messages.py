"""Parse and validate JSON order messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from tillbook.functions import documents
from tillbook.ingest.receipts import INSERTED
from tillbook.operators.constraints import (
    any_of,
    exceeds_max_length,
    has_missing_required_value,
)
from tillbook.operators.inserts import default_value
from tillbook.sources.schema import ORDERS, Field

MESSAGE_FIELDS = ORDERS.pick(
    "customer_id",
    "order_date",
    "status",
    "total_amount",
    "payment_method",
    "shipping_method",
    "notes",
)


def validate_messages(messages: DataFrame, now: datetime) -> DataFrame:
    """Parse ``payload`` into typed order columns and add a validation ``outcome``.

    The outcome is 'malformed' unless the payload is a single JSON object, 'bad_value' if a value
    has the wrong type or does not fit its column, 'null_value' if ``customer_id`` is missing, and
    'inserted' otherwise. An omitted key takes the column's default; an explicit null stays null.
    """
    field_names = [field.name for field in MESSAGE_FIELDS]
    message = col("_message")
    parsed = messages.withColumn(
        "_message", documents.parse_fields(col("payload"), *field_names)
    )
    typed = parsed.withColumns(
        {
            field.name: _parse_field(message[field.name], field, now)
            for field in MESSAGE_FIELDS
        }
    )
    has_parse_error = any_of(
        documents.has_value(message[name]) & isnull(name) for name in field_names
    )
    outcome = (
        when(message.isNull(), "malformed")
        .when(has_parse_error | exceeds_max_length(MESSAGE_FIELDS), "bad_value")
        .when(has_missing_required_value(MESSAGE_FIELDS), "null_value")
        .otherwise(INSERTED)
    )
    return typed.withColumn("outcome", outcome).drop("_message")


def _parse_field(raw_value: Column, field: Field, now: datetime) -> Column:
    parsers = {
        "bigint": documents.as_integer,
        "string": documents.as_text,
        "timestamp_ntz": documents.as_timestamp,
    }
    parse = parsers.get(
        field.type, lambda value: documents.as_decimal(value, field.type)
    )
    return when(raw_value.isNull(), default_value(field, now)).otherwise(
        parse(raw_value)
    )
