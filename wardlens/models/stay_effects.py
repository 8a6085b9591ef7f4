"""Hospital effects on length of stay, adjusted for case mix."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.cleaning import BASIC, clean
from wardlens.operators.grouping import drop_null_rows
from wardlens.operators.joins import look_up
from wardlens.schema import CONDITION, STAY
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset

# Maximum error in any condition effect at convergence, in days.
TOLERANCE = 1e-7
MAX_ITERATIONS = 2000


def compute_adjusted_stays(df: DataFrame, penalty: float = 10) -> DataFrame:
    """Return each hospital's mean stay and its adjusted stay (overall mean plus hospital effect).

    Fits stay = mean + hospital effect + condition effect by least squares with a ridge ``penalty``
    on all effects. Hospital effects have a closed form given the condition effects, so only the
    condition effects are solved for. Both are kept in DataFrames, regardless of cardinality.
    """
    cells = stage_to_parquet(
        drop_null_rows(df, "hospital", CONDITION, STAY)
        .groupBy("hospital", CONDITION)
        .agg(F.count("*").alias("n"), F.sum(STAY).alias("days"))
    )
    (overall_mean,) = cells.selectExpr("ifnull(sum(days) / sum(n), 0)").first()
    n = F.col("n")
    penalised_count = F.sum("n") + penalty
    excess_days = F.col("days") - n * overall_mean

    def remove_hospital_effects(
        cell_df: DataFrame, amount: Column, *passthrough_cols: str
    ) -> DataFrame:
        """Return each condition's ``net`` amount after subtracting the hospital effects."""
        effects = cell_df.groupBy("hospital").agg(
            (F.sum(amount) / penalised_count).alias("effect")
        )
        return (
            look_up(cell_df, stage_to_parquet(effects), ["hospital"])
            .groupBy(CONDITION, *passthrough_cols)
            .agg(
                F.sum(amount - n * F.col("effect")).alias("net"),
                penalised_count.alias("scale"),
            )
        )

    def apply_operator(state: DataFrame) -> DataFrame:
        passthrough_cols = "solution", "residual", "direction"
        net_df = remove_hospital_effects(
            look_up(cells, state, [CONDITION]),
            n * F.col("direction"),
            *passthrough_cols,
        )
        return net_df.withColumn("product", F.col("net") + penalty * F.col("direction"))

    rhs_df = stage_to_parquet(remove_hospital_effects(cells, excess_days))
    condition_effects = _solve_conjugate_gradient(
        rhs_df, apply_operator, TOLERANCE * penalty
    )
    return (
        look_up(cells, condition_effects, [CONDITION])
        .groupBy("hospital")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(days) / sum(n)").alias("avg_stay"),
            (
                overall_mean
                + F.sum(excess_days - n * F.col("solution")) / penalised_count
            ).alias("adjusted_stay"),
        )
    )


def _solve_conjugate_gradient(
    rhs_df: DataFrame,
    apply_operator: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve Ax = b by conjugate gradient until the residual norm is within ``tolerance``.

    ``rhs_df`` holds b as ``net``, and ``apply_operator`` adds A times ``direction`` as ``product``.
    The vectors are columns of one DataFrame, with ``scale`` as the preconditioner. Each iteration
    collects only five sums to the driver.
    """
    state = rhs_df.selectExpr(
        CONDITION, "0D solution", "net residual", "net / scale direction"
    )
    for _ in range(MAX_ITERATIONS):
        state = stage_to_parquet(apply_operator(state))
        residual_sq, curvature, scaled_residual_sq, cross_term, scaled_product_sq = (
            state.selectExpr(
                "ifnull(sum(residual * residual), 0)",
                "sum(direction * product)",
                "sum(residual * residual / scale)",
                "sum(residual * product / scale)",
                "sum(product * product / scale)",
            ).first()
        )
        if residual_sq <= tolerance**2:
            return state.select(CONDITION, "solution")
        alpha = scaled_residual_sq / curvature
        beta = (
            max(
                scaled_residual_sq
                - 2 * alpha * cross_term
                + alpha**2 * scaled_product_sq,
                0,
            )
            / scaled_residual_sq
        )
        residual = F.col("residual") - alpha * F.col("product")
        state = state.select(
            CONDITION,
            (F.col("solution") + alpha * F.col("direction")).alias("solution"),
            residual.alias("residual"),
            (residual / F.col("scale") + beta * F.col("direction")).alias("direction"),
        )
    raise ArithmeticError(f"the effects did not settle in {MAX_ITERATIONS} steps")


def hospital_stay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length of stay per hospital, adjusted for the conditions it treats."""
    raw_df = dataset.admissions(spark, data_dir)
    return compute_adjusted_stays(clean(raw_df, BASIC, ["hospital", CONDITION, STAY]))
