"""Out-of-time calibration check for predicted treatment success probabilities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.models.predictor import (
    AGE,
    LOG_STAY,
    Feature,
    Predictor,
    categorical_feature,
)
from wardlens.operators.cleaning import DISPLAY, clean
from wardlens.operators.sequences import Sequences
from wardlens.schema import ADMITTED, CONDITION
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset

EVALUATION_START_DATE = date(2024, 1, 1)

SUCCESS_PREDICTOR = Predictor(
    label=Feature("test_results <=> 'Normal'", ("test_results",)),
    features={
        "age": AGE,
        "stay": LOG_STAY,
        "condition": categorical_feature(CONDITION),
        "admission_type": categorical_feature("admission_type"),
        "treatment": categorical_feature("treatment"),
        "treatment_for_condition": categorical_feature(CONDITION, "treatment"),
    },
    is_probability=True,
    ridge=5,
)


def evaluate_success_calibration(
    raw: DataFrame, cutoff: date = EVALUATION_START_DATE
) -> DataFrame:
    """Train on admissions before the cutoff and compute calibration bins for those from it on."""
    labelled = stage_to_parquet(
        SUCCESS_PREDICTOR.labelled(
            clean(raw, DISPLAY, [ADMITTED, *SUCCESS_PREDICTOR.inputs])
        )
    )
    is_train = F.expr(f"{ADMITTED} < DATE '{cutoff}'")
    model = SUCCESS_PREDICTOR.fit(labelled.where(is_train))
    return compute_calibration_bins(
        SUCCESS_PREDICTOR.predict(model, labelled.where(~is_train))
    )


def compute_calibration_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Split rows into equal-frequency bins by ascending ``predicted`` and count positive labels.

    Rows are aggregated per distinct prediction to avoid sorting them individually. When tied rows
    span a bin boundary, their successes are allocated proportionally.
    """
    prediction_counts = stage_to_parquet(
        scored.groupBy("predicted").agg(
            F.count("*").alias("size"), F.expr("count_if(label = 1)").alias("successes")
        )
    )
    size = F.col("size")
    ordered = Sequences.of(prediction_counts, [], ["predicted"]).with_totals(total=size)
    first_bin = f"(up_to - size) * {n_bins} DIV total"
    last_bin = f"(up_to - 1) * {n_bins} DIV total"

    def count_ties_before(bin_index: str) -> str:
        bin_start = f"({bin_index} * total + {n_bins - 1}) DIV {n_bins}"
        return f"least(greatest({bin_start} - (up_to - size), 0), size)"

    def prorate_successes(row_count: str) -> str:
        return f"(cast({row_count} AS decimal(18)) * cast(successes AS decimal(18)) DIV size)"

    return (
        ordered.with_running_total("up_to", size)
        .rows.selectExpr("*", f"explode(sequence({first_bin}, {last_bin})) AS i")
        .selectExpr(
            "*",
            f"{count_ties_before('i')} AS lo",
            f"{count_ties_before('(i + 1)')} AS hi",
        )
        .where("hi > lo")
        .groupBy(F.expr("int(i + 1)").alias("band"))
        .agg(
            F.expr("sum(hi - lo)").alias("n"),
            F.expr(f"sum({prorate_successes('hi')} - {prorate_successes('lo')})").alias(
                "n_success"
            ),
            F.expr(
                "least(greatest(sum((hi - lo) * predicted) / sum(hi - lo), min(predicted)),"
                " max(predicted))"
            ).alias("mean_predicted"),
        )
    )


def treatment_success_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed treatment success by decile, from 2024 onwards."""
    return evaluate_success_calibration(dataset.admissions(spark, data_dir))
