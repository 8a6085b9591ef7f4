"""Billing aggregates by insurer and billing outlier detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.numbers import to_hundredths
from wardlens.operators.boxes import compute_iqr_fences
from wardlens.operators.cleaning import BASIC, SIGNED, clean
from wardlens.operators.grouping import drop_null_rows
from wardlens.operators.joins import with_group_sums
from wardlens.plans.profile import clean_outliers
from wardlens.schema import ADMITTED, BILL, CONDITION, INSURER
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset


def yearly_billing(signed_df: DataFrame) -> DataFrame:
    """Aggregate billing by insurer and year, counting credits as 0 and totalling them separately.

    ``year_share`` is the insurer's share of the year's billing, and ``growth`` is the ratio to its
    own billing in the previous calendar year.
    """
    yearly_totals = (
        drop_null_rows(signed_df, ADMITTED, BILL)
        .select(
            INSURER,
            F.year(ADMITTED).alias("admission_year"),
            to_hundredths(BILL).alias("cents"),
        )
        .groupBy(INSURER, "admission_year")
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(greatest(cents, 0))").alias("billed"),
            F.expr("sum(least(cents, 0))").alias("credited"),
        )
    )
    prior_year_window = (
        Window.partitionBy(INSURER).orderBy("admission_year").rangeBetween(-1, -1)
    )
    return (
        with_group_sums(yearly_totals, ["admission_year"], {"billed_in_year": "billed"})
        .withColumn("billed_before", F.sum("billed").over(prior_year_window))
        .selectExpr(
            INSURER,
            "admission_year",
            "n",
            "billed / 100 AS total_billing",
            "billed / (100 * n) AS avg_billing",
            "credited / 100 AS total_credits",
            "try_divide(billed, billed_in_year) AS year_share",
            "try_divide(billed, billed_before) AS growth",
        )
    )


def find_billing_outliers(raw: DataFrame) -> DataFrame:
    """Return cleaned rows whose bill is outside the exact IQR fences for their condition and treatment."""
    keys = [CONDITION, "treatment"]
    fences = stage_to_parquet(
        compute_iqr_fences(clean(raw, BASIC, [*keys, BILL]), keys, BILL)
    )
    return clean_outliers(raw, fences, keys, BILL)


def insurer_billing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's yearly billing, share and growth, plus the credits excluded from billing."""
    raw = dataset.admissions(spark, data_dir)
    return yearly_billing(clean(raw, SIGNED, [INSURER, ADMITTED, BILL]))


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions whose bill is an outlier for their condition and treatment."""
    return find_billing_outliers(dataset.admissions(spark, data_dir))
