"""Data profiling for the main export: exact statistics, distributions and length-of-stay outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import distributions, profiling
from wardlens.operators.boxes import box_stats, fences, filter_outside_fences
from wardlens.operators.cleaning import BASIC, clean, clean_values, source_columns
from wardlens.operators.correlation import compute_correlations
from wardlens.schema import BILL, CONDITION, MEASURES, NUMERIC_COLUMNS, STAY
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset


def stay_fences(raw: DataFrame) -> DataFrame:
    """Compute the box plot fences for length of stay per condition."""
    stats = box_stats(clean(raw, BASIC, [CONDITION, STAY]), [CONDITION])
    return fences(stats, [CONDITION])


def clean_outliers(
    raw: DataFrame, bounds: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return cleaned, deduplicated rows outside the precomputed fences, with the fence columns.

    Duplicate rows share the same outlier status, so the filter runs before deduplication and only
    outliers are shuffled.
    """
    candidates = raw.select(
        *source_columns([*keys, value_col]), F.struct("*").alias("record")
    )
    outliers = filter_outside_fences(
        clean_values(candidates, BASIC), bounds, keys, value_col
    )
    cleaned = clean(outliers.select("record.*", "fence_lo", "fence_hi"), BASIC)
    return cleaned.selectExpr("* EXCEPT (fence_lo, fence_hi)", "fence_lo", "fence_hi")


def _rows(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None
) -> DataFrame:
    return clean(dataset.admissions(spark, data_dir), BASIC, columns)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admission count and the mean and standard deviation of age, stay and bill."""
    return profiling.summary_stats(
        _rows(spark, data_dir, MEASURES), ["age", STAY, BILL]
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column after cleaning."""
    return profiling.null_counts(_rows(spark, data_dir, None))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return distributions.describe(_rows(spark, data_dir, NUMERIC_COLUMNS))


def histogram(
    spark: SparkSession, data_dir: str, bins: int = distributions.BINS
) -> DataFrame:
    """Return histograms of age, bill and stay."""
    return distributions.histogram(_rows(spark, data_dir, MEASURES), MEASURES, bins)


def kde_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates to overlay on the histograms of age, bill and stay."""
    return distributions.kde(_rows(spark, data_dir, MEASURES), MEASURES)


def stay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for length of stay per condition."""
    return box_stats(_rows(spark, data_dir, [CONDITION, STAY]), [CONDITION])


def stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions whose length of stay is an outlier for their condition."""
    raw = dataset.admissions(spark, data_dir)
    outliers = clean_outliers(
        raw, stage_to_parquet(stay_fences(raw)), [CONDITION], STAY
    )
    return outliers.drop("fence_lo", "fence_hi")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise Pearson and Spearman correlations of age, bill and stay."""
    return compute_correlations(_rows(spark, data_dir, MEASURES), MEASURES)
