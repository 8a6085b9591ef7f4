"""Approximate distinct counts and frequent values using fixed-size, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import quoted, row_hash, stack
from wardlens.operators.grouping import with_zero_weight_row

# 2**14 HyperLogLog registers give a standard error of 0.8%, and negligible error for small groups.
REGISTER_BITS = 14

# Frequent-value sketches can reach a megabyte each, too large for a single task to merge one per
# input split. They are first merged into this many intermediate groups.
MERGE_GROUPS = 1000


def approx_distinct(
    df: DataFrame, columns: Sequence[str], group_col: str, output_col: str
) -> DataFrame:
    """Compute ``n_rows`` and the approximate distinct count of ``columns``, per group and overall.

    The overall row has a null ``group_col`` and merges the per-group sketches, so it needs no extra
    scan. Its counts are 0 for empty input.
    """
    sketch = F.hll_sketch_agg(
        F.when(F.col("_weight") > 0, row_hash(columns)), REGISTER_BITS
    )
    agg_exprs = F.sum("_weight").alias("n_rows"), sketch.alias("seen")
    sketches_df = with_zero_weight_row(df, "_weight").groupBy(group_col).agg(*agg_exprs)
    merged_df = sketches_df.rollup(group_col).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_union_agg("seen").alias("seen"),
        F.grouping(group_col).alias("overall"),
    )
    # An unmerged sketch's estimate depends on update order. A self-union forces it to use only the
    # registers, which are unaffected by row order and duplicates.
    estimate = F.hll_sketch_estimate(F.hll_union("seen", "seen"))
    return merged_df.where("n_rows > 0 OR overall = 1").select(
        group_col, "n_rows", estimate.alias(output_col)
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.001
) -> DataFrame:
    """Find each column's values that occur in at least a ``min_support`` fraction of the rows.

    Values below half of ``min_support`` are never returned. A single scan builds one Misra-Gries
    sketch per column without shuffling input rows. The count error is at most 3.5 / capacity of the
    row count, and capacity is chosen to keep that within an eighth of ``min_support``.
    """
    top_k = math.ceil(2 / min_support)
    capacity = math.ceil(28 / min_support)
    grouped = with_zero_weight_row(df, "_weight").groupBy(
        F.spark_partition_id() % MERGE_GROUPS
    )
    partial_sketches_df = grouped.agg(
        F.sum("_weight").alias("n_total"),
        *(
            F.expr(
                f"approx_top_k_accumulate(string({quoted(column)}), {capacity}) AS _{i}"
            )
            for i, column in enumerate(columns)
        ),
    )
    merged_df = partial_sketches_df.selectExpr(
        "sum(n_total) AS n_total",
        *(
            f"approx_top_k_combine(_{i}, {capacity}) AS _{i}"
            for i in range(len(columns))
        ),
    )
    top_k_exprs = {
        column: F.expr(f"approx_top_k_estimate(_{i}, {top_k})")
        for i, column in enumerate(columns)
    }
    return (
        merged_df.select(stack(top_k_exprs, "column_name", "top"), "n_total")
        .selectExpr(
            "column_name", "inline(top) AS (frequent_value, approx_count)", "n_total"
        )
        .where(
            f"frequent_value IS NOT NULL AND approx_count >= {0.75 * min_support} * n_total"
        )
    )
