"""Length-of-stay trends. Windows run on daily aggregates, so a group has at most one row per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.grouping import group_mean, drop_null_rows
from wardlens.schema import ADMITTED, STAY


def daily_trend(
    df: DataFrame, keys: Sequence[str], date_col: str = ADMITTED
) -> DataFrame:
    """Compute ``avg_stay`` per day and group. Days without admissions are omitted."""
    return group_mean(df, [date_col, *keys], STAY, "avg_stay", drop_null_keys=True)


def step_intervals(
    trend_df: DataFrame, keys: Sequence[str], date_col: str = ADMITTED
) -> DataFrame:
    """Convert a daily trend to intervals, with each mean valid until the group's next one."""
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return drop_null_rows(trend_df, "avg_stay").select(
        *keys,
        F.col(date_col).alias("valid_from"),
        next_date.alias("valid_to"),
        "avg_stay",
    )


def rolling_trend(
    df: DataFrame, keys: Sequence[str], window_days: int = 30, date_col: str = ADMITTED
) -> DataFrame:
    """Compute the daily stay count and the rolling count and mean length of stay.

    The window covers the trailing ``window_days`` calendar days. Days without stays are omitted.
    """
    daily_df = (
        drop_null_rows(df, *keys, date_col, STAY)
        .groupBy(*keys, date_col)
        .agg(F.count("*").alias("n"), F.sum(STAY).alias("total"))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - window_days, 0)
    )
    count = F.sum("n").over(window)
    total = F.sum("total").over(window)
    return daily_df.select(
        *keys,
        date_col,
        "n",
        count.alias(f"n_{window_days}d"),
        (total / count).alias(f"avg_stay_{window_days}d"),
    )
