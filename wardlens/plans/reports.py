"""Batch reports: build all report tables and chart data from a raw export."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.cleaning import (
    BASIC,
    DEFAULT_CUTOFF,
    RECENT,
    SIGNED,
    CleaningRules,
    clean,
)
from wardlens.plans.chart_data import Charts
from wardlens.plans.grouped_tables import compute_grouped_tables
from wardlens.schema import MEASURES, REQUIRED_COLUMNS, require_columns
from wardlens.session import run_concurrently
from wardlens.sources import dataset
from wardlens.sources.store import Store


@dataclass(frozen=True)
class Report:
    """A report definition: its cleaning rules, grouped tables and charts."""

    rules: CleaningRules
    tables: tuple[str, ...]
    charts: tuple[str, ...]

    def since(self, cutoff: date) -> "Report":
        """Return a copy of this report limited to admissions on or after ``cutoff``."""
        return replace(self, rules=replace(self.rules, since=cutoff))


_TABLES = (
    "stay_by_age_gender",
    "readmission_by_hospital",
    "count_by_blood_type",
    "billing_by_insurer",
)
_CHARTS = (
    "statistics",
    "densities",
    "missing",
    "condition_shares",
    "condition_outcomes",
    "stay_boxes",
    "outlier_points",
    "stay_by_gender",
    "medians",
    "histograms",
)

MAIN_REPORT = Report(
    BASIC,
    (
        *_TABLES,
        "stay_by_condition_days",
        "readmission_by_condition",
        "mortality_by_condition",
    ),
    (*_CHARTS, "stay_trend"),
)
SIGNED_REPORT = Report(SIGNED, MAIN_REPORT.tables, (*_CHARTS, "stay_steps"))
RECENT_REPORT = Report(
    RECENT,
    (*_TABLES, "stay_by_condition", "survival_by_condition"),
    SIGNED_REPORT.charts,
)

REPORTS = {"main": MAIN_REPORT, "signed": SIGNED_REPORT, "recent": RECENT_REPORT}


def write_report(raw_df: DataFrame, report: Report, store: Store) -> DataFrame:
    """Clean the export once, write all report outputs, and return the ``report`` table.

    That table has one partition per grouped table, plus ``summary`` and ``missing``. It is
    committed atomically with the ``clean`` table and one table per chart. The ``clean`` table is
    read twice: once for the grouped tables, and once for everything else.
    """
    require_columns(raw_df, REQUIRED_COLUMNS)
    with store.commit() as commit:
        clean_df = commit.replace("clean", clean(raw_df, report.rules))
        charts = Charts(clean_df, report.charts, commit.replace)

        def write_report_table() -> DataFrame:
            return commit.replace(
                "report",
                build_report_table(clean_df, report.tables, charts),
                ["report"],
            )

        results = run_concurrently(
            store.spark, {"report": write_report_table, **charts.jobs}
        )
    return results["report"].select("report", "key1", "key2", "value")


def build_report_table(
    clean_df: DataFrame, table_names: tuple[str, ...], charts: Charts
) -> DataFrame:
    """Union the grouped tables, summary statistics and missing value counts.

    The result has the columns ``report``, ``key1``, ``key2`` and ``value``.
    """
    grouped_df = compute_grouped_tables(clean_df, table_names)
    missing_df = charts["missing"].selectExpr(
        "'missing'", "column_name", "NULL", "double(n_missing)"
    )
    age_counts_df = charts["missing"].where("column_name = 'age'")
    row_count_df = age_counts_df.selectExpr(
        "'summary'", "'count'", "NULL", "double(n_rows)"
    )
    stats_df = charts["statistics"].where(F.col("column_name").isin(*MEASURES))
    unpivot_expr = "stack(2, 'mean', column_name, round(mean, 2), 'stddev', column_name, round(std, 2))"
    return (
        grouped_df.union(row_count_df)
        .union(missing_df)
        .union(stats_df.selectExpr("'summary'", unpivot_expr))
    )


def admissions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main report on the main export."""
    raw_df = dataset.admissions(spark, data_dir)
    return write_report(raw_df, MAIN_REPORT, Store.scratch(spark, "report"))


def signed_billing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main report's analysis on the extract, without clamping negative bills."""
    raw_df = dataset.extract(spark, data_dir)
    return write_report(raw_df, SIGNED_REPORT, Store.scratch(spark, "report"))


def recent_admissions_report(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Report on the extract's admissions on or after ``cutoff``, including survival rates."""
    raw_df = dataset.extract(spark, data_dir)
    return write_report(
        raw_df, RECENT_REPORT.since(cutoff), Store.scratch(spark, "report")
    )


def report_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three reports and union the length-of-stay box plot outliers that they write."""
    admissions_df = dataset.admissions(spark, data_dir)
    extract_df = dataset.extract(spark, data_dir)

    def compute_outlier_points(
        name: str, raw_df: DataFrame, report: Report
    ) -> DataFrame:
        store = Store.scratch(spark, "report")
        write_report(raw_df, report, store)
        return store.read("outlier_points").select(F.lit(name).alias("report"), "*")

    report_specs = [
        ("admissions_report", admissions_df, MAIN_REPORT),
        ("signed_billing_report", extract_df, SIGNED_REPORT),
        ("recent_admissions_report", extract_df, RECENT_REPORT),
    ]
    results = run_concurrently(
        spark,
        {spec[0]: partial(compute_outlier_points, *spec) for spec in report_specs},
    )
    return reduce(DataFrame.union, results.values())
