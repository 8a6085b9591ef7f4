"""Box plot statistics and outlier detection using IQR fences (Tukey, 1977)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.numbers import finite_or_null
from wardlens.operators.distributions import Frequencies
from wardlens.operators.grouping import drop_null_rows
from wardlens.operators.joins import look_up
from wardlens.operators.profiling import QUARTILES, approx_quantiles
from wardlens.schema import STAY
from wardlens.scratch import stage_to_parquet

WHISKER_IQR_MULTIPLIER = 1.5
BOX_STAT_COLUMNS = ("q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = STAY,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute ``n``, exact quartiles, whiskers and ``n_outliers`` per group with non-null keys.

    Intended for low-cardinality measures such as whole days or years, since a task processes one
    row per distinct value. For amounts, use ``approx_box_stats`` or ``compute_iqr_fences``.
    """
    counts = (
        _select_finite_values(df, keys, value_col)
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("weight"))
    )
    return box_stats_from_counts(counts, keys, iqr_multiplier)


def box_stats_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute box plot statistics from one row per group and ``value``, with its ``weight``."""
    return _aggregate_box_stats(_counts_with_fences(counts, keys, iqr_multiplier), keys)


def outlier_points(
    counts: DataFrame,
    keys: Sequence[str],
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Return each ``value`` outside its group's fences, with its ``side`` and count ``n``."""
    outliers = _counts_with_fences(counts, keys, iqr_multiplier).where(
        ~_within_fences(F.col("value"))
    )
    return outliers.selectExpr(
        *keys, "value", "if(value < fence_lo, 'low', 'high') side", "weight n"
    )


def approx_box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
    rank_error: float = 0.01,
) -> DataFrame:
    """Compute box plot statistics from approximate quartiles.

    Whiskers and outlier counts are exact with respect to those quartiles.
    """
    values = stage_to_parquet(_select_finite_values(df, keys, value_col))
    quartiles_expr = approx_quantiles(F.col("value"), QUARTILES, rank_error).alias(
        "quartiles"
    )
    quartiles = stage_to_parquet(
        _with_fences(values.groupBy(*keys).agg(quartiles_expr), iqr_multiplier)
    )
    return _aggregate_box_stats(
        look_up(values, quartiles, keys).withColumn("weight", F.lit(1)), keys
    )


def fences(
    quartiles: DataFrame,
    keys: Sequence[str],
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute ``fence_lo`` and ``fence_hi`` per group from the ``q1`` and ``q3`` columns."""
    return quartiles.select(*keys, *_fence_columns(iqr_multiplier))


def compute_iqr_fences(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute exact fences for a measure of any cardinality."""
    summary_df = Frequencies.of(drop_null_rows(df, *keys), [value_col], keys).describe()
    return fences(
        summary_df.withColumnsRenamed({"p25": "q1", "p75": "q3"}), keys, iqr_multiplier
    )


def filter_outside_fences(
    df: DataFrame, stored_fences: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return rows whose value is strictly outside their group's fences, with the fence columns."""
    return look_up(df, stored_fences, keys).where(
        ~_within_fences(finite_or_null(value_col))
    )


def find_box_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = STAY,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows that ``box_stats`` counts as outliers."""
    fences_df = stage_to_parquet(
        fences(box_stats(df, keys, value_col), keys, iqr_multiplier)
    )
    return filter_outside_fences(df, fences_df, keys, value_col).drop(
        "fence_lo", "fence_hi"
    )


def _select_finite_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    return drop_null_rows(
        df.select(*keys, finite_or_null(value_col).alias("value")), *keys, "value"
    )


def _fence_columns(iqr_multiplier: float) -> list[Column]:
    """Build the fence expressions, rounded so that a value exactly on a fence compares equal to it.

    Fences of whole-cent amounts have few decimals, so rounding removes only floating-point noise.
    """
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    return [
        F.round(q1 - margin, 6).alias("fence_lo"),
        F.round(q3 + margin, 6).alias("fence_hi"),
    ]


def _within_fences(value: Column) -> Column:
    return value.between(F.col("fence_lo"), F.col("fence_hi"))


def _counts_with_fences(
    counts: DataFrame, keys: Sequence[str], iqr_multiplier: float
) -> DataFrame:
    quartiles = F.percentile("value", list(QUARTILES), F.col("weight"))
    counts = counts.withColumn("quartiles", quartiles.over(Window.partitionBy(*keys)))
    return _with_fences(counts, iqr_multiplier)


def _with_fences(df: DataFrame, iqr_multiplier: float) -> DataFrame:
    unpacked_df = df.selectExpr(
        "*", "quartiles[0] q1", "quartiles[1] median", "quartiles[2] q3"
    )
    return unpacked_df.drop("quartiles").select("*", *_fence_columns(iqr_multiplier))


def _aggregate_box_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate weighted values that have fence columns. Whiskers never end inside the box."""
    is_inlier = _within_fences(F.col("value"))
    inlier_value = F.when(is_inlier, F.col("value"))
    stats_df = values.groupBy(*keys, "q1", "median", "q3").agg(
        F.sum("weight").alias("n"),
        F.least(F.min(inlier_value), "q1").alias("whisker_lo"),
        F.greatest(F.max(inlier_value), "q3").alias("whisker_hi"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("weight"))).alias("n_outliers"),
    )
    return stats_df.select(*keys, "n", *BOX_STAT_COLUMNS)
