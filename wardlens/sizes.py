"""Measure a table's size on disk and its decoded size in memory."""

from threading import Lock
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wardlens.functions.columns import quoted

# Tables above this size on disk are always treated as large, and are not scanned to measure them.
MAX_MEASURED_BYTES = 64 * 1024 * 1024

# Overhead of Spark's row format per row and per value, excluding variable-length data.
_ROW_BYTES, _VALUE_BYTES = 16, 8


class TableSize(NamedTuple):
    """A table's row count and decoded size in bytes."""

    rows: int
    bytes: int


_SIZE_CACHE: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_SIZE_LOCKS: WeakKeyDictionary[DataFrame, Lock] = WeakKeyDictionary()


def get_size_on_disk(df: DataFrame) -> int:
    """Return the total size in bytes of the files that ``df`` reads, based on the file listing."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def measure_decoded_size(df: DataFrame) -> TableSize | None:
    """Return the decoded size of a staged or stored table, or None if it is too large on disk.

    A small file size is not reliable, as Parquet can compress gigabytes of repeated values into a
    few kilobytes. The table is therefore scanned once, in one task that keeps only the two totals.
    """
    with _SIZE_LOCKS.setdefault(df, Lock()):
        if df not in _SIZE_CACHE and get_size_on_disk(df) <= MAX_MEASURED_BYTES:
            column_size_exprs = (
                _byte_size_sql(quoted(field.name), field.dataType)
                for field in df.schema
            )
            row_size_expr = " + ".join([f"{_ROW_BYTES}L", *column_size_exprs])
            (totals,) = (
                df.coalesce(1)
                .selectExpr("count(*)", f"ifnull(sum({row_size_expr}), 0)")
                .collect()
            )
            _SIZE_CACHE[df] = TableSize(*totals)
    return _SIZE_CACHE.get(df)


def _byte_size_sql(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        size_expr = f"octet_length({value_expr})"
    elif isinstance(data_type, StructType):
        field_size_exprs = (
            _byte_size_sql(f"{value_expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        size_expr = " + ".join([f"{_ROW_BYTES}L", *field_size_exprs])
    elif isinstance(data_type, ArrayType):
        item_size_expr = _byte_size_sql("item", data_type.elementType)
        size_expr = f"aggregate({value_expr}, {_ROW_BYTES}L, (total, item) -> total + {item_size_expr})"
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        size_expr = _byte_size_sql(f"map_entries({value_expr})", ArrayType(entry_type))
    else:
        return f"{_VALUE_BYTES}L"
    return f"{_VALUE_BYTES}L + ifnull({size_expr}, 0)"
