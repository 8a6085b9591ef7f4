"""Patient outcomes by condition and by treatment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.measures import (
    DIED,
    OUTCOME_COLUMNS,
    SUCCEEDED,
    SURVIVED,
    outcome_rates,
)
from wardlens.operators.cleaning import FULL, clean
from wardlens.operators.grouping import drop_null_rows
from wardlens.operators.joins import with_group_sums
from wardlens.schema import CONDITION, STAY
from wardlens.sources import dataset


def scorecard(df: DataFrame, keys: Sequence[str] = (CONDITION,)) -> DataFrame:
    """Compute the admission count, mean stay, four outcome rates and survivor count per group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(STAY).alias("avg_stay"),
        *outcome_rates(),
        SURVIVED.total().alias("survivors"),
    )


def compare_treatments(df: DataFrame) -> DataFrame:
    """Compare each treatment's success rate with that of the condition's other treatments.

    ``z_score`` is the pooled two-proportion test statistic, null where it is undefined.
    """
    counts = (
        drop_null_rows(df, CONDITION, "treatment")
        .groupBy(CONDITION, "treatment")
        .agg(F.count("*").alias("n"), SUCCEEDED.total().alias("successes"))
    )
    totals = with_group_sums(
        counts, [CONDITION], {"all_n": "n", "all_successes": "successes"}
    )
    rates = totals.selectExpr(
        CONDITION,
        "treatment",
        "n",
        "successes / n AS success_rate",
        "all_n - n AS n_other",
        "try_divide(all_successes - successes, all_n - n) AS other_success_rate",
        "all_successes / all_n AS pooled",
    )
    std_error = "sqrt(pooled * (1 - pooled) * (1 / n + try_divide(1, n_other)))"
    z_score = F.expr(f"try_divide(success_rate - other_success_rate, {std_error})")
    return rates.withColumn("z_score", z_score).drop("pooled")


def kaplan_meier(df: DataFrame, keys: Sequence[str] = (CONDITION,)) -> DataFrame:
    """Estimate in-hospital ``survival`` and Greenwood's standard error per ``stay_day``.

    Only days on which a stay ends are returned. Patients discharged alive are censored on that day.
    Rows are pre-aggregated, so the windows process one row per group and day of stay.
    """
    daily_counts = (
        drop_null_rows(df, *keys)
        .where(f"{STAY} >= 0 AND survived IN ('Yes', 'No')")
        .groupBy(*keys, F.col(STAY).alias("stay_day"))
        .agg(DIED.total().alias("n_died"), SURVIVED.total().alias("n_left_alive"))
    )
    window = Window.partitionBy(*keys)
    at_risk = F.expr("sum(n_died + n_left_alive)").over(
        window.orderBy(F.desc("stay_day"))
    )
    survival = F.product(F.expr("1 - n_died / n_at_risk")).over(
        window.orderBy("stay_day")
    )
    greenwood_sum = F.expr("sum(try_divide(n_died / n_at_risk, n_at_risk - n_died))")
    std_error = F.when(
        survival > 0, survival * F.sqrt(greenwood_sum.over(window.orderBy("stay_day")))
    )
    risk_table = daily_counts.select(
        *keys, "stay_day", at_risk.alias("n_at_risk"), "n_died", "n_left_alive"
    )
    return risk_table.withColumns({"survival": survival, "std_error": std_error})


def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-hospital Kaplan-Meier survival curve for each condition."""
    raw = dataset.admissions(spark, data_dir)
    return kaplan_meier(clean(raw, FULL, [CONDITION, STAY, "survived"]))


def condition_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean length of stay and outcome metrics for each condition."""
    raw = dataset.admissions(spark, data_dir)
    return scorecard(clean(raw, FULL, [CONDITION, STAY, *OUTCOME_COLUMNS]))


def treatment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each treatment's success rate versus other treatments for the same condition."""
    raw = dataset.admissions(spark, data_dir)
    return compare_treatments(
        clean(raw, FULL, [CONDITION, "treatment", "test_results"])
    )
