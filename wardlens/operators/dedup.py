"""Deduplication. Comparisons are null-safe, and strings must match exactly.

Each operation is an aggregation, so any number of duplicates are combined map-side before the
shuffle. With ``keep``, columns needed only to distinguish rows are shuffled as a fingerprint;
without it, all values are compared directly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import fingerprint, nulls_last_sort_key, quoted


def deduplicate_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on all columns, then select the ``keep`` columns."""
    return first_per_key(df, df.columns, keep=keep)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key, projected to the ``keep`` columns.

    Rows are ordered by ``order_by`` and then by the remaining columns, ascending with nulls last,
    so the result is deterministic regardless of input order or partitioning.
    """
    columns = df.columns
    keep = columns if keep is None else keep
    sort_cols = [
        *order_by,
        *(name for name in columns if name not in (*keys, *order_by)),
    ]
    while sort_cols and sort_cols[-1] not in keep:
        sort_cols.pop()
    dedup_keys = _dedup_key_columns(keys, keep)
    if not sort_cols:
        return df.select(*dedup_keys).distinct().select(*map(quoted, keep))
    first_df = df.groupBy(*dedup_keys).agg(
        F.min(nulls_last_sort_key(sort_cols)).alias("_row")
    )
    return _unpack_row_struct(first_df, keys, keep)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``, treating null versions as oldest."""
    columns = df.columns
    value_cols = [name for name in columns if name not in (*keys, *version_cols)]
    row_struct = F.struct(*map(quoted, (*version_cols, *value_cols)))
    latest_df = df.groupBy(*map(quoted, keys)).agg(F.max(row_struct).alias("_row"))
    return _unpack_row_struct(latest_df, keys, columns)


def _dedup_key_columns(keys: Sequence[str], keep: Sequence[str]) -> list[Column | str]:
    dropped_keys = [name for name in keys if name not in keep]
    output_keys = [quoted(name) for name in keys if name in keep]
    return [*fingerprint(dropped_keys), *output_keys] if dropped_keys else output_keys


def _unpack_row_struct(
    grouped_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return grouped_df.selectExpr(
        *(quoted(name) if name in keys else f"_row.{quoted(name)}" for name in columns)
    )
