"""The five cleaning pipelines for the exports, plus each cleaning step as a standalone query."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.measures import DIED, READMITTED, SUCCEEDED, SURVIVED
from wardlens.operators import cleaning as steps
from wardlens.operators.cleaning import (
    BASIC,
    DEFAULT_CUTOFF,
    DISPLAY,
    FULL,
    RECENT,
    SIGNED,
    clean,
)
from wardlens.operators.headers import rename_headers
from wardlens.sources import dataset


def display_table(raw: DataFrame) -> DataFrame:
    """The facility dashboard's table under headers for people, such as ``Date Of Admission``."""
    return rename_headers(clean(raw, DISPLAY), "title")


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the main export, normalize names, parse dates, clamp bills and add length of stay."""
    return clean(dataset.admissions(spark, data_dir), BASIC)


def clean_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean the second export, keeping negative bills as credits."""
    return clean(dataset.extract(spark, data_dir), SIGNED)


def clean_recent(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Clean the second export, keeping admissions on or after the cutoff date."""
    return clean(dataset.extract(spark, data_dir), replace(RECENT, since=cutoff))


def clean_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the main export and deduplicate by admission key, leaving names unchanged."""
    return clean(dataset.admissions(spark, data_dir), DISPLAY)


def clean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default cleaning to the second export, deduplicating by admission key."""
    return clean(dataset.extract(spark, data_dir), FULL)


def headers_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of ``clean_display`` with title-case headers."""
    return display_table(dataset.admissions(spark, data_dir))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw rows."""
    return steps.deduplicate_admissions(
        dataset.admissions(spark, data_dir), one_per_key=False
    )


def dedup_admission_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows by admission key."""
    return steps.deduplicate_admissions(
        dataset.admissions(spark, data_dir), one_per_key=True
    )


def name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capitalize names in the raw rows, replacing each run of underscores with one space."""
    return steps.normalize_name(dataset.admissions(spark, data_dir))


def name_normalize_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capitalize names in the raw rows, replacing each underscore with a space."""
    return steps.normalize_name(dataset.admissions(spark, data_dir), collapse=False)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the admission and discharge dates in the raw rows."""
    return steps.parse_dates(dataset.admissions(spark, data_dir))


def billing_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round billing amounts in the raw rows to the nearest cent."""
    return steps.round_amount(dataset.admissions(spark, data_dir))


def billing_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp negative billing amounts in the raw rows to 0."""
    return steps.clamp_min(dataset.admissions(spark, data_dir))


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates in the raw rows and add the length of stay in days."""
    return steps.with_length_of_stay(parse_dates(spark, data_dir))


def admission_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the admission date in the raw rows to a timestamp at midnight."""
    return steps.as_timestamp(dataset.admissions(spark, data_dir))


def outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 0/1 indicator column for each outcome to the raw rows."""
    df = dataset.admissions(spark, data_dir)
    flags = {
        "readmitted": READMITTED,
        "died": DIED,
        "lived": SURVIVED,
        "succeeded": SUCCEEDED,
    }
    for name, outcome in flags.items():
        df = steps.with_flag(df, outcome.column, outcome.value, name)
    return df


def admitted_since(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Filter the raw rows to admissions on or after the cutoff date."""
    return steps.since(dataset.admissions(spark, data_dir), cutoff=cutoff)
