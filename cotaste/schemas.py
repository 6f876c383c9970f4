"""Required schemas of the input tables, validated before any processing starts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

HISTORY = {"user_id": "bigint", "item_id": "bigint"}
RATINGS = {**HISTORY, "rating": "double"}
TITLES = {"seq": "bigint", "item_id": "bigint", "title": "string"}
TIMED_RATINGS = {**RATINGS, "rated_at": "timestamp"}
DELIVERED_RATINGS = {**TIMED_RATINGS, "received_at": "timestamp"}
TIMED_WATCHES = {**HISTORY, "watched_at": "timestamp"}
LINES = {"line_no": "bigint", "line": "string"}

_ACCEPTED_TYPES = {
    "bigint": IntegralType,
    "double": NumericType,
    "string": StringType,
    "timestamp": (TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def enforce_schema(
    df: DataFrame, schema: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select the ``schema`` columns from ``df``, widening narrower numeric types and rejecting incompatible types."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for column, expected_type in schema.items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif not isinstance(actual_types[column], _ACCEPTED_TYPES[expected_type]):
            errors.append(
                f"column {column} is {actual_types[column].simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            _cast_expr(column, actual_types[column], expected_type)
            for column, expected_type in schema.items()
        )
    )


def _cast_expr(column: str, actual_type: DataType, expected_type: str) -> str:
    if isinstance(actual_type, TimestampNTZType):
        # Interpret TIMESTAMP_NTZ values as UTC; a plain cast would use the session time zone.
        return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {column})) AS {column}"
    return f"CAST({column} AS {expected_type}) AS {column}"
