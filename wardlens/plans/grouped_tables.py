"""Report tables of rounded stay, billing and outcome metrics. Null keys form their own groups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import stack
from wardlens.functions.measures import DIED, READMITTED, SURVIVED, Outcome, exact_mean
from wardlens.operators.cleaning import BASIC, FULL, clean
from wardlens.operators.grouping import head
from wardlens.schema import BILL, CONDITION, INSURER, STAY
from wardlens.sources import dataset


@dataclass(frozen=True)
class GroupedTable:
    """One metric per group: a column mean, an outcome rate, or a count if ``measure`` is None."""

    keys: tuple[str, ...]
    measure: str | Outcome | None
    heading: str
    scale: int = 2

    @property
    def columns(self) -> list[str]:
        """The cleaned input columns this table requires."""
        source_col = (
            self.measure.column if isinstance(self.measure, Outcome) else self.measure
        )
        return [*self.keys, source_col] if source_col else list(self.keys)

    def figure(self) -> Column:
        """Return the aggregate expression, rounded half-up."""
        if self.measure is None:
            return F.count("*")
        is_rate = isinstance(self.measure, Outcome)
        return F.round(
            self.measure.rate() if is_rate else exact_mean(self.measure), self.scale
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate cleaned rows into this report table."""
        return df.groupBy(*self.keys).agg(self.figure().alias(self.heading))


TABLES = {
    "stay_by_age_gender": GroupedTable(
        ("age", "gender"), STAY, "Average_Length_of_Stay"
    ),
    "stay_by_condition": GroupedTable((CONDITION,), STAY, "Average_Length_of_Stay"),
    "stay_by_condition_days": GroupedTable(
        (CONDITION,), STAY, "Average_Length_of_Stay", scale=0
    ),
    "billing_by_insurer": GroupedTable((INSURER,), BILL, "Average_Billing_Amount"),
    "readmission_by_hospital": GroupedTable(
        ("hospital",), READMITTED, "Readmission_Rate"
    ),
    "readmission_by_condition": GroupedTable(
        (CONDITION,), READMITTED, "Readmission_Rate"
    ),
    "mortality_by_condition": GroupedTable((CONDITION,), DIED, "Mortality_Rate"),
    "survival_by_condition": GroupedTable((CONDITION,), SURVIVED, "Survival_Rate"),
    "count_by_blood_type": GroupedTable(("blood_type",), None, "count"),
}


def compute_grouped_tables(
    df: DataFrame, names: Sequence[str] = tuple(TABLES)
) -> DataFrame:
    """Compute several tables in one scan and one shuffle, as (report, key1, key2, value) rows."""
    tables = {name: TABLES[name] for name in names}
    grouping_sets = list(dict.fromkeys(table.keys for table in tables.values()))
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    metrics_df = df.groupingSets(grouping_sets, *keys).agg(
        F.grouping_id().alias("unused_keys"),
        *(table.figure().cast("double").alias(name) for name, table in tables.items()),
    )

    def build_report_struct(name: str, table: GroupedTable) -> Column:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in table.keys
        )
        key1, key2, *_ = *table.keys, "NULL"
        struct_sql = (
            f"struct(string({key1}) AS key1, string({key2}) AS key2, {name} AS value)"
        )
        return F.expr(f"if(unused_keys = {grouping_id}, {struct_sql}, NULL)")

    report_structs = {
        name: build_report_struct(name, table) for name, table in tables.items()
    }
    stacked_df = metrics_df.select(stack(report_structs, "report", "cells"))
    return stacked_df.where("cells IS NOT NULL").select("report", "cells.*")


def _compute_single_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = TABLES[name]
    return table.of(clean(dataset.admissions(spark, data_dir), BASIC, table.columns))


def grouped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine report tables after deduplicating on the admission key."""
    columns = list(
        dict.fromkeys(name for table in TABLES.values() for name in table.columns)
    )
    return compute_grouped_tables(
        clean(dataset.admissions(spark, data_dir), FULL, columns)
    )


def stay_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of stay per exact age and gender."""
    return _compute_single_table(spark, data_dir, "stay_by_age_gender")


def stay_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of stay per condition."""
    return _compute_single_table(spark, data_dir, "stay_by_condition")


def stay_by_condition_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of stay per condition, rounded to whole days."""
    return _compute_single_table(spark, data_dir, "stay_by_condition_days")


def billing_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean billing amount per insurer."""
    return _compute_single_table(spark, data_dir, "billing_by_insurer")


def readmission_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of admissions that each hospital flags as readmissions."""
    return _compute_single_table(spark, data_dir, "readmission_by_hospital")


def readmission_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate per condition."""
    return _compute_single_table(spark, data_dir, "readmission_by_condition")


def mortality_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mortality rate per condition."""
    return _compute_single_table(spark, data_dir, "mortality_by_condition")


def survival_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate per condition."""
    return _compute_single_table(spark, data_dir, "survival_by_condition")


def count_by_blood_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per blood type."""
    return _compute_single_table(spark, data_dir, "count_by_blood_type")


def result_head(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Preview the largest table: readmission rates for the first ``n`` hospitals by name."""
    rates_df = readmission_by_hospital(spark, data_dir).toDF(
        "hospital", "readmission_rate"
    )
    return head(rates_df, ["hospital"], n)
