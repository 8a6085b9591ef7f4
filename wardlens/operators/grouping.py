"""Grouped aggregations.

Report tables keep null keys as a separate group. Charts cannot display a null key, so they pass
``drop_null_keys``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import quoted
from wardlens.functions.measures import Outcome, exact_mean
from wardlens.functions.numbers import finite_or_null, round_to_scale
from wardlens.operators.sequences import Sequences
from wardlens.scratch import stage_to_parquet


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.where(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) or "true"
    )


def with_zero_weight_row(df: DataFrame, weight_col: str) -> DataFrame:
    """Give each row weight 1 and append a null row of weight 0, so empty input yields a 0 count."""
    placeholder_df = df.sparkSession.sql(f"SELECT 0 AS {quoted(weight_col)}")
    return df.withColumn(weight_col, F.lit(1)).unionByName(
        placeholder_df, allowMissingColumns=True
    )


def group_mean(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str = "mean",
    scale: int | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Compute the mean of a column per group, ignoring null and non-finite values."""
    mean = round_to_scale(exact_mean(finite_or_null(column)), scale)
    return _aggregate_by_keys(df, keys, mean.alias(output_col), drop_null_keys)


def group_rate(
    df: DataFrame,
    keys: Sequence[str],
    outcome: Outcome,
    output_col: str = "rate",
    scale: int | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Compute the fraction of rows with the given outcome per group."""
    return _aggregate_by_keys(
        df,
        keys,
        round_to_scale(outcome.rate(), scale).alias(output_col),
        drop_null_keys,
    )


def group_count(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str = "n",
    drop_null_keys: bool = False,
) -> DataFrame:
    """Count the rows in each group."""
    return _aggregate_by_keys(df, keys, F.count("*").alias(output_col), drop_null_keys)


def group_count_if(
    df: DataFrame,
    keys: Sequence[str],
    outcome: Outcome,
    output_col: str = "n",
    drop_null_keys: bool = False,
) -> DataFrame:
    """Count the rows with the given outcome per group, returning 0 for groups with none."""
    return _aggregate_by_keys(
        df, keys, outcome.total().alias(output_col), drop_null_keys
    )


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], agg_expr: Column, drop_null_keys: bool
) -> DataFrame:
    df = drop_null_rows(df, *keys) if drop_null_keys else df
    return df.groupBy(*map(quoted, keys)).agg(agg_expr)


def compute_value_frequencies(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null value's frequency rank ``position``, count ``n`` and percentage."""
    counts_df = group_count(drop_null_rows(df, column), [*keys, column])
    return rank_by_frequency(counts_df, column, keys).select(
        *keys, "position", quoted(column), "n", "pct"
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value's frequency rank ``position`` and count ``n``."""
    return compute_value_frequencies(df, column).drop("pct")


def rank_by_frequency(
    counts_df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the rank ``position`` (by ``n`` descending, then value) and ``pct`` to value counts.

    The counts are staged unless ``sized_by`` is provided (see ``Sequences.of``).
    """
    counts_df = counts_df.withColumn("_rarity", -F.col("n"))
    counts_df = stage_to_parquet(counts_df) if sized_by is None else counts_df
    ranked = Sequences.of(counts_df, keys, ["_rarity", column], sized_by)
    ranked = ranked.with_totals(all_rows=F.col("n"))
    output_exprs = {
        "position": F.col("position").cast("int"),
        "pct": F.round(F.col("n") * 100 / F.col("all_rows"), 1),
    }
    return (
        ranked.with_position("position")
        .rows.withColumns(output_exprs)
        .drop("_rarity", "all_rows")
    )


def head(df: DataFrame, order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows in the given order, with their row number as ``position``.

    Each task keeps only its local top ``n``, which avoids a global sort.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")
