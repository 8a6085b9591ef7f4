"""Forecasts of daily admissions per condition for the coming weeks."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.cleaning import FULL, clean
from wardlens.operators.grouping import drop_null_rows
from wardlens.schema import ADMITTED, CONDITION
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset

FORECAST_START_DATE = date(2024, 12, 4)

# Lookback window that determines which conditions are forecast and their share of the total.
RECENT_DAYS = 364

# Half-life of the exponentially decaying sample weights used to fit the calendar model.
HALF_LIFE_DAYS = 365


def forecast_admissions(
    df: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return ``predicted`` and ``actual`` admissions per condition and ``forecast_date``.

    Daily counts for a single condition are mostly noise, so the forecast is top-down. The daily
    total is fitted with a Poisson regression on trend, weekday and season, then allocated to
    conditions by their recent share. Data on or after ``start_date`` is excluded from training.
    """
    start = F.lit(start_date.isoformat()).cast("date")
    daily_counts = stage_to_parquet(
        drop_null_rows(df, CONDITION, ADMITTED)
        .groupBy(CONDITION, F.datediff(ADMITTED, start).alias("day"))
        .agg(F.count("*").alias("actual"))
    )
    # Safe to collect: one row per calendar day, regardless of the number of admissions.
    history = dict(daily_counts.where("day < 0").groupBy("day").sum("actual").collect())
    recent_total = sum(count for day, count in history.items() if day >= -RECENT_DAYS)
    scale_factors = (
        _forecast_totals(history, horizon_days) / recent_total
        if recent_total
        else np.zeros(horizon_days)
    )
    return (
        daily_counts.where(F.col("day").between(-RECENT_DAYS, -1))
        .groupBy(CONDITION)
        .agg(F.sum("actual").alias("recent"))
        .select(
            "*", F.posexplode(F.lit(scale_factors.tolist())).alias("day", "per_recent")
        )
        .join(daily_counts, [CONDITION, "day"], "left")
        .select(
            CONDITION,
            F.date_add(start, "day").alias("forecast_date"),
            F.coalesce("actual", F.lit(0)).alias("actual"),
            F.expr("recent * per_recent").alias("predicted"),
        )
    )


def _forecast_totals(history: dict[int, int], horizon_days: int) -> np.ndarray:
    """Forecast daily totals by iteratively reweighted least squares; missing days count as zero."""
    train_days = np.arange(min(history), 0)
    counts = np.array([history.get(day, 0) for day in train_days], float)
    weights = 0.5 ** (-train_days / HALF_LIFE_DAYS)
    use_seasonality = len(train_days) >= RECENT_DAYS
    features = _build_calendar_features(train_days, use_seasonality)
    log_mean = np.log(np.average(counts, weights=weights))
    # A mild ridge penalty shrinks sparse series towards their mean.
    ridge = 10 * np.eye(features.shape[1])
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        expected = np.exp(log_mean + features @ coefficients)
        gradient = features.T @ (weights * (counts - expected)) - ridge @ coefficients
        step = np.linalg.solve(
            (features.T * weights * expected) @ features + ridge, gradient
        )
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return np.exp(
        log_mean
        + _build_calendar_features(np.arange(horizon_days), use_seasonality)
        @ coefficients
    )


def _build_calendar_features(days: np.ndarray, use_seasonality: bool) -> np.ndarray:
    """Build intercept and weekday features, plus a trend and two yearly harmonics if seasonal."""
    features = [np.ones(len(days)), *(days % 7 == weekday for weekday in range(7))]
    if use_seasonality:
        years = days / 365.25
        features.append(np.maximum(years, -10))
        features += [
            trig_fn(2 * np.pi * k * years)
            for k in (1, 2)
            for trig_fn in (np.sin, np.cos)
        ]
    return np.column_stack(features)


def admissions_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START_DATE
) -> DataFrame:
    """Return four weeks of forecast and actual admissions per condition."""
    admissions = clean(dataset.admissions(spark, data_dir), FULL, [CONDITION, ADMITTED])
    return forecast_admissions(admissions, start_date)
