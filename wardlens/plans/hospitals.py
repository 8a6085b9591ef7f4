"""Hospital comparisons: scorecards, rankings, case-mix adjustment and bed occupancy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.measures import (
    DIED,
    OUTCOME_COLUMNS,
    RATES,
    READMITTED,
    exact_mean,
)
from wardlens.operators.cleaning import FULL, clean
from wardlens.operators.grouping import drop_null_rows, with_zero_weight_row
from wardlens.operators.joins import with_group_sums
from wardlens.schema import ADMITTED, BILL, CONDITION, DISCHARGED, STAY
from wardlens.sources import dataset


def rollup_hospital_metrics(df: DataFrame) -> DataFrame:
    """Aggregate stay, billing and outcomes at each ``grain``: ``doctor``, ``hospital`` and ``all``.

    The exact median keeps a count per distinct length of stay, partially aggregated before the
    shuffle. The grand total row is returned even for empty input.
    """
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'doctor' WHEN 1 THEN 'hospital' ELSE 'all' END"
    )
    metrics = (
        with_zero_weight_row(df, "weight")
        .rollup("hospital", "doctor")
        .agg(
            grain.alias("grain"),
            F.sum("weight").alias("n"),
            F.avg(STAY).alias("avg_stay"),
            F.median(STAY).alias("median_stay"),
            exact_mean(BILL).alias("avg_billing"),
            *(
                F.try_divide(outcome.total(), F.sum("weight")).alias(rate)
                for rate, outcome in RATES.items()
            ),
        )
    )
    return metrics.where("n > 0 OR grain = 'all'").selectExpr(
        "grain", "* EXCEPT (grain)"
    )


def rank_by_readmission(
    df: DataFrame, top: int = 10, min_admissions: int = 10
) -> DataFrame:
    """Return the ``top`` hospitals with the highest readmission rate for each condition.

    Hospitals with fewer than ``min_admissions`` for a condition are excluded from its ranking.
    """
    counts = (
        drop_null_rows(df, CONDITION, "hospital")
        .groupBy(CONDITION, "hospital")
        .agg(F.count("*").alias("n"), READMITTED.total().alias("readmitted"))
    )
    # Filtering on the row number lets each task shuffle only its local top N per condition.
    rank_window = Window.partitionBy(CONDITION).orderBy(
        F.desc("rate"), F.desc("n"), "hospital"
    )
    return (
        with_group_sums(
            counts, [CONDITION], {"all_n": "n", "all_readmitted": "readmitted"}
        )
        .where(F.col("n") >= min_admissions)
        .withColumn("rate", F.expr("readmitted / n"))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top)
        .selectExpr(
            CONDITION,
            "position",
            "hospital",
            "n",
            "rate AS readmission_rate",
            "all_readmitted / all_n AS condition_rate",
        )
    )


def adjust_for_case_mix(df: DataFrame) -> DataFrame:
    """Compare each hospital's observed deaths and readmissions with those expected for its case mix.

    Uses indirect standardisation: expected counts come from the rates across all patients of the
    same condition, gender and decade of age.
    """
    stratum_keys = [CONDITION, "gender", "decade"]
    counts = (
        df.withColumn("decade", F.floor(F.col("age") / 10))
        .groupBy("hospital", *stratum_keys)
        .agg(
            F.count("*").alias("n"),
            DIED.total().alias("deaths"),
            READMITTED.total().alias("readmissions"),
        )
    )
    sums = {f"all_{name}": name for name in ("n", "deaths", "readmissions")}
    aggs = [F.sum("n").alias("n")]
    for event, ratio in (
        ("deaths", "mortality_ratio"),
        ("readmissions", "readmission_ratio"),
    ):
        observed = F.sum(event)
        expected = F.expr(f"sum(n * (all_{event} / all_n))")
        aggs += [
            observed.alias(event),
            expected.alias(f"expected_{event}"),
            F.try_divide(observed, expected).alias(ratio),
        ]
    return with_group_sums(counts, stratum_keys, sums).groupBy("hospital").agg(*aggs)


def compute_bed_occupancy(df: DataFrame) -> DataFrame:
    """Compute each hospital's bed nights, occupied nights and peak census.

    Each stay emits +1 on admission and -1 on discharge. The census is the running sum of the daily
    deltas, so the computation cost does not grow with length of stay.
    """
    daily_deltas = (
        df.where(f"hospital IS NOT NULL AND {DISCHARGED} > {ADMITTED}")
        .selectExpr(
            "hospital", f"stack(2, {ADMITTED}, 1, {DISCHARGED}, -1) AS (day, change)"
        )
        .groupBy("hospital", "day")
        .agg(
            F.sum("change").alias("net"),
            F.expr("count_if(change > 0)").alias("arrivals"),
        )
    )
    day_window = Window.partitionBy("hospital").orderBy("day")
    occupancy = daily_deltas.select(
        "*",
        F.sum("net").over(day_window).alias("census"),
        F.datediff(F.lead("day").over(day_window), "day").alias("nights"),
    )
    return occupancy.groupBy("hospital").agg(
        F.sum("arrivals").alias("n_stays"),
        F.expr("sum(census * nights)").alias("bed_nights"),
        F.expr("sum(if(census > 0, nights, 0))").alias("occupied_nights"),
        F.max("census").alias("peak_census"),
        F.expr("min_by(day, struct(-census, day))").alias("peak_date"),
    )


def _rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean(dataset.admissions(spark, data_dir), FULL, ["hospital", *columns])


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scorecard per doctor, per hospital and overall, for drilling down into a rate."""
    return rollup_hospital_metrics(
        _rows(spark, data_dir, "doctor", STAY, BILL, *OUTCOME_COLUMNS)
    )


def hospital_readmission_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hospitals with the highest readmission rate for each condition."""
    return rank_by_readmission(_rows(spark, data_dir, CONDITION, "readmission"))


def risk_adjusted_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed versus expected deaths and readmissions per hospital."""
    df = _rows(spark, data_dir, CONDITION, "gender", "age", "readmission", "survived")
    return adjust_for_case_mix(df)


def hospital_peak_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bed nights and peak census per hospital."""
    return compute_bed_occupancy(_rows(spark, data_dir, ADMITTED, DISCHARGED))
