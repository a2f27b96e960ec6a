"""Parse and validate order items from raw CSV lines.

Spark's CSV reader cannot distinguish an omitted trailing field from an empty one, and accepts
number formats such as 1e3 that are invalid in these exports, so lines are parsed manually.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, get, isnull, lit, split, trim, when

from tillbook.ingest.receipts import INSERTED
from tillbook.operators.constraints import any_of, has_missing_required_value
from tillbook.sources.schema import ORDER_ITEMS, Field

# Fields in CSV column order. The last one is optional.
LINE_FIELDS = ORDER_ITEMS.pick(
    "order_id", "product_id", "quantity", "unit_price", "discount"
)

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns and add a validation ``outcome``.

    The outcome is 'malformed' unless there are four or five fields, 'bad_value' if a field is
    non-numeric (as in a header row) or does not fit its column type, 'null_value' if a required
    field is empty, and 'inserted' otherwise.
    """
    tokenized = lines.withColumn("_parts", split("line_text", ","))
    tokens = {
        field: trim(get("_parts", index)) for index, field in enumerate(LINE_FIELDS)
    }
    typed = tokenized.withColumns(
        {field.name: _parse_field(token, field) for field, token in tokens.items()}
    )
    is_well_formed = array_size("_parts").between(
        len(LINE_FIELDS) - 1, len(LINE_FIELDS)
    )
    has_parse_error = any_of(
        (token != "") & isnull(field.name) for field, token in tokens.items()
    )
    outcome = (
        when(~any_of([is_well_formed]), "malformed")
        .when(has_parse_error, "bad_value")
        .when(has_missing_required_value(LINE_FIELDS), "null_value")
        .otherwise(INSERTED)
    )
    return typed.withColumn("outcome", outcome).drop("_parts")


def _parse_field(token: Column, field: Field) -> Column:
    pattern = DECIMAL_PATTERN if field.type.startswith("decimal") else INTEGER_PATTERN
    default = lit(field.default).cast(field.type)
    return when(token.isNull(), default).when(
        token.rlike(pattern), token.try_cast(field.type)
    )
