"""Approximate statistics with error bounds, for tables where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.names import normalise_name
from wardlens.operators.boxes import approx_box_stats
from wardlens.operators.cleaning import BASIC, clean, clean_values
from wardlens.operators.distributions import approx_kde
from wardlens.operators.grouping import drop_null_rows
from wardlens.operators.profiling import approx_describe, approx_median
from wardlens.operators.sampling import bootstrap_mean, stratified_sample
from wardlens.operators.sketches import approx_distinct, frequent_values
from wardlens.schema import BILL, CONDITION, INSURER, MEASURES, NUMERIC_COLUMNS, STAY
from wardlens.sources import dataset


def patients_per_hospital(raw_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct patients per hospital, plus a grand total (null hospital).

    Patients are keyed by normalised name, gender and blood type, so different people who share
    all three are counted once.
    """
    df = drop_null_rows(raw_df, "name", "hospital").withColumn(
        "name", normalise_name(F.col("name"))
    )
    return approx_distinct(
        df, ["name", "gender", "blood_type"], "hospital", "approx_patients"
    )


def clean_sample(raw_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a cleaned, weighted sample of distinct rows, with equal allocation per condition."""
    sample_df = clean_values(stratified_sample(raw_df, [CONDITION], size, seed), BASIC)
    return sample_df.selectExpr("* EXCEPT (weight)", "weight")


def _rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean(dataset.admissions(spark, data_dir), BASIC, columns)


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median age, billing amount and length of stay, within 1% rank error."""
    return approx_median(_rows(spark, data_dir, *MEASURES))


def approx_describe_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric summary statistics per condition, with quartiles within 1% rank error."""
    df = drop_null_rows(_rows(spark, data_dir, CONDITION, *NUMERIC_COLUMNS), CONDITION)
    return approx_describe(df, NUMERIC_COLUMNS, [CONDITION])


def approx_hospital_billing_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billing box plot statistics per hospital, with quartiles within 1% rank error."""
    return approx_box_stats(
        _rows(spark, data_dir, "hospital", BILL), ["hospital"], BILL
    )


def approx_billing_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the billing amount KDE per insurer, with error within 1% of the peak density."""
    df = drop_null_rows(_rows(spark, data_dir, INSURER, BILL), INSURER)
    return approx_kde(df, BILL, [INSURER])


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients per hospital and overall."""
    return patients_per_hospital(dataset.admissions(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent names, doctors and hospitals (0.1% support): placeholders and heavy hitters."""
    return frequent_values(
        dataset.admissions(spark, data_dir), ["name", "doctor", "hospital"]
    )


def sample_by_condition(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample cleaned rows for a dashboard table, stratified so rare conditions are represented."""
    return clean_sample(dataset.admissions(spark, data_dir), size, seed)


def stay_bootstrap_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the chart of mean stay per condition."""
    df = _rows(spark, data_dir, CONDITION, STAY)
    return bootstrap_mean(df, [CONDITION], STAY, seed).withColumnRenamed(
        "mean", "avg_stay"
    )
