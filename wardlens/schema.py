"""Input table schemas, column groups and schema validation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("blood_type", StringType()),
        StructField("medical_condition", StringType()),
        StructField("date_of_admission", StringType()),
        StructField("doctor", StringType()),
        StructField("hospital", StringType()),
        StructField("insurance_provider", StringType()),
        StructField("billing_amount", DoubleType()),
        StructField("room_number", IntegerType()),
        StructField("admission_type", StringType()),
        StructField("discharge_date", StringType()),
        StructField("test_results", StringType()),
        StructField("readmission", StringType()),
        StructField("survived", StringType()),
        StructField("treatment", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *RECORD_SCHEMA.fields,
    ]
)

LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

FILTERS_SCHEMA = (
    "filter_id bigint, dashboard string, hospitals array<string>, treatments array<string>, "
    "conditions array<string>, readmissions array<string>, survivals array<string>"
)

CONDITION = "medical_condition"
INSURER = "insurance_provider"
ADMITTED = "date_of_admission"
DISCHARGED = "discharge_date"
BILL = "billing_amount"
STAY = "length_of_stay"

RECORD_COLUMNS = tuple(RECORD_SCHEMA.fieldNames())
REQUIRED_COLUMNS = tuple(name for name in RECORD_COLUMNS if name != "treatment")

# Hospitals revise these values after first reporting a stay; the other columns form its key.
REVISABLE_COLUMNS = ("age", "readmission", "survived", "treatment")
ADMISSION_KEY = tuple(name for name in RECORD_COLUMNS if name not in REVISABLE_COLUMNS)

# Sort order for feed messages about the same admission; the latest message takes precedence.
MESSAGE_ORDER = ("sent_at", "message_id")

CATEGORIES = (
    "gender",
    "blood_type",
    CONDITION,
    "hospital",
    INSURER,
    "admission_type",
    "test_results",
    "readmission",
    "survived",
    "treatment",
)
DATE_COLUMNS = (ADMITTED, DISCHARGED)
MEASURES = ("age", BILL, STAY)
NUMERIC_COLUMNS = ("age", BILL, "room_number", STAY)


class SchemaError(ValueError):
    """Raised when an input's schema is incompatible with the requested operation."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` if it has all ``columns``, or raise ``SchemaError`` listing the missing ones."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return df


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_version_columns(columns: Sequence[str]) -> list[str]:
    """Return the non-key columns, in the order used to rank rows with the same admission key."""
    revisable_columns = [name for name in REVISABLE_COLUMNS if name in columns]
    return revisable_columns + [name for name in columns if name not in RECORD_COLUMNS]
