"""Exact Pearson and Spearman correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from wardlens.functions.numbers import finite_or_null, to_hundredths
from wardlens.operators.grouping import with_zero_weight_row
from wardlens.operators.joins import look_up
from wardlens.operators.sequences import Sequences
from wardlens.scratch import stage_to_parquet

# Maps each correlation method to the mean-centred column it is computed from.
_CENTRED_COLUMN_BY_METHOD = {"pearson": "offset", "spearman": "rank"}


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``pearson`` and ``spearman`` per column pair, over pairwise-complete rows.

    Ties get their average rank, and a correlation with a constant column is null.

    Only distinct values are sorted. Values of ``x``, the column expected to have lower cardinality,
    are ranked and joined back to the rows. The rows are then aggregated by ``y``, which is ranked last.
    """
    pairs = list(combinations(columns, 2))
    points = _explode_pairs(df, pairs)
    weight = F.count("x").alias("weight")
    by_x = stage_to_parquet(
        _with_centred_values(points.groupBy("pair", "x").agg(weight), "x").drop(
            "weight"
        )
    )
    sum_exprs = [
        F.expr(f"sum({term}) AS {name}_{suffix}")
        for name in _CENTRED_COLUMN_BY_METHOD.values()
        for suffix, term in (("sum", name), ("squares", f"{name} * {name}"))
    ]
    by_y = (
        look_up(points, by_x, ["pair", "x"])
        .groupBy("pair", "y")
        .agg(weight, *sum_exprs)
    )
    correlation_exprs = (
        _cosine_similarity(name).alias(method)
        for method, name in _CENTRED_COLUMN_BY_METHOD.items()
    )
    column_a, column_b = (F.get(F.lit(list(names)), "pair") for names in zip(*pairs))
    return (
        _with_centred_values(by_y, "y")
        .groupBy("pair")
        .agg(F.sum("weight").alias("n"), *correlation_exprs)
        .select(
            column_a.alias("column_a"),
            column_b.alias("column_b"),
            "n",
            *_CENTRED_COLUMN_BY_METHOD,
        )
    )


def _explode_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Unpivot each row to ``x`` and ``y`` per ``pair`` index; both are null if either is missing."""
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    is_fractional = {
        name: isinstance(df.schema[name].dataType, FractionalType) for name in columns
    }
    stack_args = []
    for pair_idx, pair in enumerate(pairs):
        x, y = (
            f"v{columns.index(name)}" for name in sorted(pair, key=is_fractional.get)
        )
        stack_args.append(f"{pair_idx}, nvl2({y}, {x}, NULL), nvl2({x}, {y}, NULL)")
    value_exprs = (
        finite_or_null(name).alias(f"v{i}") for i, name in enumerate(columns)
    )
    values_df = stage_to_parquet(
        with_zero_weight_row(df, "_weight").select(*value_exprs)
    )
    return values_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (pair, x, y)"
    )


def _with_centred_values(counts: DataFrame, value_col: str) -> DataFrame:
    """Add each value's ``offset`` from the mean, and its ``rank`` relative to the mean rank."""
    weight = F.col("weight")
    ranked = (
        Sequences.of(stage_to_parquet(counts), ["pair"], [value_col])
        .with_totals(size=weight, total=weight * to_hundredths(value_col))
        .with_running_total("up_to", weight)
    )
    return ranked.rows.selectExpr(
        *counts.columns,
        f"{value_col} - try_divide(total, 100 * size) AS offset",
        f"nvl2({value_col}, up_to - (weight + size) / 2, NULL) AS rank",
    )


def _cosine_similarity(name: str) -> Column:
    norm_product = f"sqrt(sum({name}_squares) * sum(weight * {name} * {name}))"
    return F.expr(f"try_divide(sum({name}_sum * {name}), {norm_product})")
