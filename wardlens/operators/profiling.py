"""Single-pass data profiling, for a whole table or per group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import quoted, stack
from wardlens.functions.measures import exact_mean
from wardlens.functions.numbers import finite_or_null, round_to_scale
from wardlens.schema import MEASURES

QUARTILES = (0.25, 0.5, 0.75)


def summary_stats(
    df: DataFrame, columns: Sequence[str] = MEASURES, scale: int | None = 2
) -> DataFrame:
    """Return one row with ``count``, then each ``mean_<column>`` and sample ``stddev_<column>``."""
    agg_exprs = [
        round_to_scale(agg_func(finite_or_null(column)), scale).alias(
            f"{prefix}_{column.lower()}"
        )
        for prefix, agg_func in (("mean", exact_mean), ("stddev", F.stddev_samp))
        for column in columns
    ]
    return df.agg(F.count("*").alias("count"), *agg_exprs)


def missing_value_predicates(df: DataFrame) -> dict[str, str]:
    """Map each column to a SQL predicate that matches missing values (null or NaN)."""
    predicates = {}
    for column, data_type in df.dtypes:
        nan_clause = (
            f" OR isnan({quoted(column)})" if data_type in ("float", "double") else ""
        )
        predicates[column] = f"{quoted(column)} IS NULL{nan_clause}"
    return predicates


def null_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count missing values (``n_missing``) per ``column_name``, excluding the grouping keys."""
    predicates = missing_value_predicates(df.drop(*keys))
    agg_exprs = {
        column: F.expr(f"count_if({predicate})")
        for column, predicate in predicates.items()
    }
    return _aggregate_per_column(df, keys, agg_exprs, "n_missing")


def approx_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an array of observed values whose ranks are within ``rank_error`` of ``probabilities``.

    The sketch uses four times the requested accuracy to allow for error from merging many sketches.
    """
    return F.percentile_approx(value, list(probabilities), math.ceil(4 / rank_error))


def approx_median(
    df: DataFrame, columns: Sequence[str] = MEASURES, rank_error: float = 0.01
) -> DataFrame:
    """Return the count ``n`` and approximate ``median`` (an observed value) per ``column_name``."""
    agg_exprs = {
        column: F.struct(
            F.count(finite_or_null(column)).alias("n"),
            approx_quantiles(finite_or_null(column), [0.5], rank_error)[0].alias(
                "median"
            ),
        )
        for column in columns
    }
    return _aggregate_per_column(df, (), agg_exprs, "figures").select(
        "column_name", "figures.*"
    )


def approx_describe(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    rank_error: float = 0.01,
) -> DataFrame:
    """Compute exact count, mean, std, min and max, plus approximate quartiles, per ``column_name``."""

    def build_stats_struct(value: Column) -> Column:
        quartiles = approx_quantiles(value, QUARTILES, rank_error)
        return F.struct(
            F.count(value).alias("n"),
            exact_mean(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min"),
            *(
                quartiles[i].alias(label)
                for i, label in enumerate(("p25", "p50", "p75"))
            ),
            F.max(value).alias("max"),
        )

    agg_exprs = {
        column: build_stats_struct(finite_or_null(column)) for column in columns
    }
    return _aggregate_per_column(df, keys, agg_exprs, "figures").select(
        *keys, "column_name", "figures.*"
    )


def _aggregate_per_column(
    df: DataFrame, keys: Sequence[str], agg_exprs: dict[str, Column], output_col: str
) -> DataFrame:
    """Aggregate all columns in wide format, then unpivot the result to one row per column."""
    wide_df = df.groupBy(*keys).agg(
        *(expr.alias(f"_{i}") for i, expr in enumerate(agg_exprs.values()))
    )
    results_by_column = {column: F.expr(f"_{i}") for i, column in enumerate(agg_exprs)}
    return wide_df.select(*keys, stack(results_by_column, "column_name", output_col))
