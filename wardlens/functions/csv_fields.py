"""Expressions for parsing CSV lines: comma-delimited, optionally quoted, inner quotes doubled.

Spark's CSV reader and ``from_csv`` need the schema up front and do not expose a line's field
count. These expressions support folders in which each file has its own schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

from wardlens.functions.numbers import finite_or_null

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AFTER_COMMA_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"
_VALID_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^,"]*+)'
_VALID_LINE_PATTERN = rf"^{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Column types, ordered from narrowest to widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def has_valid_quoting(line: Column) -> Column:
    """Check that every double quote opens a field, closes it, or is escaped by doubling."""
    return ~line.contains('"') | line.rlike(_VALID_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted, untrimmed strings."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse an integral or double field, returning null if invalid. Other types pass through."""
    if isinstance(data_type, IntegralType):
        return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return F.when(
            field.rlike(_DECIMAL_PATTERN), finite_or_null(field.try_cast(data_type))
        )
    return field


def infer_type_index(field: Column) -> Column:
    """Return the index in ``TYPE_WIDENING_ORDER`` of the narrowest type that fits the field."""
    integer_type_index = (
        F.when(field.try_cast("int").isNotNull(), 0)
        .when(field.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    is_double = field.rlike(_DECIMAL_PATTERN) | (F.trim(field) == "NaN")
    return (
        F.when(field.rlike(_INTEGER_PATTERN), integer_type_index)
        .when(is_double, 2)
        .otherwise(3)
    )


def underscore_header(header: Column) -> Column:
    """Replace each space in the header with an underscore."""
    return F.translate(header, " ", "_")


def title_header(header: Column) -> Column:
    """Replace underscores in the header with spaces and capitalise each run of letters."""
    tokens = F.regexp_extract_all(
        F.translate(header, "_", " "), F.lit(r"\p{L}+|\P{L}"), 0
    )
    return F.array_join(F.transform(tokens, _capitalise), "")


def _capitalise(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2))))
