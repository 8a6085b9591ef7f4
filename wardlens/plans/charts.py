"""Data for the bar, pie and line charts. Rows with a null grouping key are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import start_of_day
from wardlens.functions.measures import DIED, READMITTED, SUCCEEDED, SURVIVED, Outcome
from wardlens.operators import trends
from wardlens.operators.cleaning import BASIC, SIGNED, clean
from wardlens.operators.grouping import (
    group_count_if,
    group_mean,
    group_rate,
    compute_value_frequencies,
    value_counts,
)
from wardlens.schema import ADMITTED, BILL, CONDITION, INSURER, STAY
from wardlens.sources import dataset


def daily_stay_series(df: DataFrame, keys: Sequence[str] = (CONDITION,)) -> DataFrame:
    """Return a time series of mean length of stay per group and ``admission_day``."""
    trend = trends.daily_trend(df, keys)
    return trend.select(
        start_of_day(F.col(ADMITTED)).alias("admission_day"), *keys, "avg_stay"
    )


def stay_steps(df: DataFrame, keys: Sequence[str] = (CONDITION,)) -> DataFrame:
    """Return mean length of stay per group and day, valid until the group's next day with data."""
    return trends.step_intervals(trends.daily_trend(df, keys), keys)


def _rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean(dataset.admissions(spark, data_dir), BASIC, columns)


def _mean_bar_chart(
    spark: SparkSession, data_dir: str, key: str, measure: str, output_col: str
) -> DataFrame:
    df = _rows(spark, data_dir, key, measure)
    return group_mean(df, [key], measure, output_col, drop_null_keys=True)


def _rate_bar_chart(
    spark: SparkSession, data_dir: str, outcome: Outcome, output_col: str
) -> DataFrame:
    df = _rows(spark, data_dir, CONDITION, outcome.column)
    return group_rate(df, [CONDITION], outcome, output_col, drop_null_keys=True)


def chart_stay_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for mean length of stay per condition."""
    return _mean_bar_chart(spark, data_dir, CONDITION, STAY, "avg_stay")


def chart_stay_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for mean length of stay per gender."""
    return _mean_bar_chart(spark, data_dir, "gender", STAY, "avg_stay")


def chart_billing_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for mean billing amount per insurer."""
    return _mean_bar_chart(spark, data_dir, INSURER, BILL, "avg_billing")


def chart_treatment_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the share of normal test results per condition."""
    return _rate_bar_chart(spark, data_dir, SUCCEEDED, "success_rate")


def chart_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the readmission rate per condition."""
    return _rate_bar_chart(spark, data_dir, READMITTED, "readmission_rate")


def chart_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the mortality rate per condition."""
    return _rate_bar_chart(spark, data_dir, DIED, "mortality_rate")


def chart_survivor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the survivor count per condition."""
    df = _rows(spark, data_dir, CONDITION, "survived")
    return group_count_if(df, [CONDITION], SURVIVED, "survivors", drop_null_keys=True)


def condition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data: conditions ranked by admission count, with percentages."""
    return compute_value_frequencies(_rows(spark, data_dir, CONDITION), CONDITION)


def condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank conditions by admission count."""
    return value_counts(_rows(spark, data_dir, CONDITION), CONDITION)


def stay_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data for mean length of stay per admission day, one series per condition."""
    return daily_stay_series(_rows(spark, data_dir, CONDITION, ADMITTED, STAY))


def stay_trend_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second export's length-of-stay trend as step intervals."""
    return stay_steps(
        clean(dataset.extract(spark, data_dir), SIGNED, [CONDITION, ADMITTED, STAY])
    )


def stay_rolling_trend(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Return the trailing mean length of stay per condition, weighting each admission equally."""
    df = _rows(spark, data_dir, CONDITION, ADMITTED, STAY)
    trend = trends.rolling_trend(df, [CONDITION], days)
    return trend.withColumnRenamed(ADMITTED, "admission_date")
