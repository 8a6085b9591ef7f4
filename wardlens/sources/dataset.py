"""Readers for the tables in a dataset folder, each a file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.schema import FILTERS_SCHEMA, LINES_SCHEMA
from wardlens.sources import files
from wardlens.sources.exports import read_admissions
from wardlens.sources.feed import read_feed, read_feed_stream


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw main export, falling back to ``admissions.csv`` if there is no Parquet table."""
    return _read_export(spark, f"{data_dir}/admissions")


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw secondary export, which has no treatments, from Parquet or CSV."""
    return _read_export(spark, f"{data_dir}/admissions_extract")


def feed_path(data_dir: str) -> str:
    """Return the path of the file or folder containing the feed messages."""
    return f"{data_dir}/admission_feed.parquet"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages delivered so far, including redeliveries."""
    return read_feed(spark, feed_path(data_dir))


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed messages as a stream, including redeliveries."""
    return read_feed_stream(spark, feed_path(data_dir))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of CSV exports, with one row per line of text."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/export_lines.parquet")


def saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard filters."""
    return spark.read.schema(FILTERS_SCHEMA).parquet(
        f"{data_dir}/saved_filters.parquet"
    )


def _read_export(spark: SparkSession, stem: str) -> DataFrame:
    use_csv = not files.exists(spark, f"{stem}.parquet") and files.exists(
        spark, f"{stem}.csv"
    )
    return read_admissions(spark, f"{stem}.csv" if use_csv else f"{stem}.parquet")
