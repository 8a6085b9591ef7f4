"""Read a single admissions export, stored as Parquet or as CSV with a header."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from wardlens.functions.columns import column
from wardlens.functions.csv_fields import parse_field
from wardlens.operators.csv_records import infer_column_types
from wardlens.operators.headers import format_headers
from wardlens.schema import (
    DATE_COLUMNS,
    RECORD_SCHEMA,
    REQUIRED_COLUMNS,
    require_columns,
)
from wardlens.sources import files

_CSV_NAME_PATTERN = re.compile(r"\.(csv|txt)(\.(gz|bz2|zst))?$", re.IGNORECASE)

# Spark's string representations of non-finite doubles.
_NON_FINITE_VALUES = ("NaN", "Infinity", "-Infinity")


def read_admissions(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str] = REQUIRED_COLUMNS,
    infer_schema: bool = False,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read raw records from a file or folder, using canonical column names and types.

    Headers such as ``Blood Type`` become ``blood_type``. ``schema`` can set the type of any column
    by name. Other unknown columns pass through; from CSV they are read as strings unless
    ``infer_schema`` is set, which costs an extra pass. In numeric columns, strings that are not
    plain numbers of the column's type become null. NaN and infinities are preserved so that a
    table and its CSV copy have the same duplicates. All files in a CSV folder must share one
    header; use ``sources.csv_folder`` for folders with mixed headers.

    Raises ``SchemaError`` if required columns are missing or two headers map to the same name.
    """
    path = str(path)
    is_csv = _is_csv_source(spark, path)
    df = _read_csv_as_strings(spark, path) if is_csv else spark.read.parquet(path)
    names = format_headers(df.columns, "canonical")
    df = require_columns(
        df if names == df.columns else df.toDF(*names), required_columns
    )

    user_schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or StructType()
    )
    fields = [
        field for field in RECORD_SCHEMA if field.name not in DATE_COLUMNS
    ] + user_schema.fields
    known_types = {
        format_headers([field.name], "underscore")[0].lower(): field.dataType
        for field in fields
    }
    target_types = {
        name: known_types[name.lower()] for name in names if name.lower() in known_types
    }
    if infer_schema and is_csv:
        target_types |= infer_column_types(
            df, [n for n in names if n not in (*target_types, *DATE_COLUMNS)]
        )
    casts = {
        name: _cast_column(name, df.schema[name].dataType, target_type)
        for name, target_type in target_types.items()
        if df.schema[name].dataType != target_type
    }
    return df.withColumns(casts) if casts else df


def _is_csv_source(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return False
    return bool(
        _CSV_NAME_PATTERN.search(path)
        or _CSV_NAME_PATTERN.search(files.first_file_name(spark, path))
    )


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as strings, validating the raw header because Spark would rename duplicates."""
    first_line = tuple(spark.read.csv(path, escape='"').first() or ())
    headers = [header or f"_c{i}" for i, header in enumerate(first_line)]
    format_headers(headers, "canonical")
    string_schema = StructType(
        [StructField(header, StringType()) for header in headers]
    )
    # Spark validates each file's header against the schema, but cannot do so if a name is blank.
    return spark.read.csv(
        path, string_schema, header=True, escape='"', enforceSchema=None in first_line
    )


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    value = column(name)
    if source_type == StringType() and isinstance(
        target_type, (IntegralType, DoubleType)
    ):
        non_finite = F.when(
            value.isin(*_NON_FINITE_VALUES), value.try_cast(target_type)
        )
        return F.coalesce(parse_field(value, target_type), non_finite)
    return value.try_cast(target_type)
