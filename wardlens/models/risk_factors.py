"""Adjusted mortality odds ratios for the attributes of an admission.

Categories are free text, so their cardinality grows with the data. A fixed number of the most
frequent values get slots in a coefficient vector and are fitted jointly with Newton's method. The
coefficients of the remaining rare values are stored in the DataFrame and updated with separate
Newton steps, alternating with the vector until convergence. This converges quickly because the
penalty dominates the little data available for a rare value.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import stack
from wardlens.functions.measures import DIED
from wardlens.operators.cleaning import BASIC, clean
from wardlens.operators.joins import look_up
from wardlens.schema import CONDITION
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset

FACTORS = (CONDITION, "admission_type", "gender")

# Coefficient vector layout: intercept, age, then this many slots for each factor.
SLOTS_PER_FACTOR = 500

# Newton's method converges quadratically, so a final step this small is sufficient.
STEP_TOLERANCE = 1e-4
RARE_STEP_TOLERANCE = 1e-7
MAX_ITERATIONS = 200


def fit_mortality_odds_ratios(
    df: DataFrame, penalty: float = 0.0005, slots_per_factor: int = SLOTS_PER_FACTOR
) -> DataFrame:
    """Return odds ratios from a logistic regression of death on age in decades and ``FACTORS``.

    Minimises the mean log loss plus ``penalty`` times the squared coefficients, excluding the
    intercept. Identical rows are aggregated first, so the cost of an iteration does not depend on
    the number of admissions. ``slots_per_factor`` only affects performance. The result is empty
    unless the data contains both deaths and survivors.
    """
    groups = stage_to_parquet(
        df.where("age IS NOT NULL AND survived IN ('Yes', 'No')")
        .groupBy(F.expr("age / 10 AS decades"), *FACTORS)
        .agg(F.count("*").alias("n"), DIED.total().alias("deaths"))
    )
    groups = stage_to_parquet(_with_slots(groups, slots_per_factor))
    rare_checks = (f"bool_or({_is_rare(factor)})" for factor in FACTORS)
    n, deaths, *rare_flags = groups.selectExpr(
        "sum(n)", "ifnull(sum(deaths), 0)", *rare_checks
    ).first()
    coefficients = np.zeros(2 + len(FACTORS) * slots_per_factor)
    if has_both_classes := 0 < deaths < n:
        coefficients[0] = math.log(deaths / (n - deaths))
        rare_factors = [
            factor for factor, has_rare in zip(FACTORS, rare_flags) if has_rare
        ]
        groups, coefficients = _fit(groups, coefficients, 2 * penalty * n, rare_factors)
    return _compute_odds_ratios(groups, coefficients).where(F.lit(has_both_classes))


def _is_rare(factor: str) -> str:
    return f"({factor} IS NOT NULL AND slot_{factor} IS NULL)"


def _with_slots(groups: DataFrame, slots_per_factor: int) -> DataFrame:
    """For each factor, add a slot index for frequent values and a zero effect for rare ones."""
    values = groups.select(
        stack({factor: F.col(factor) for factor in FACTORS}, "factor", "value"), "n"
    )
    counts = (
        values.where("value IS NOT NULL")
        .groupBy("factor", "value")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(
        Window.partitionBy("factor").orderBy(F.desc("n"), "value")
    )
    top_values = stage_to_parquet(
        counts.withColumn("place", rank).where(F.col("place") <= slots_per_factor)
    )
    for i, factor in enumerate(FACTORS):
        factor_values = top_values.where(F.col("factor") == factor)
        slots = factor_values.selectExpr(
            f"value AS {factor}", f"{1 + i * slots_per_factor} + place AS slot_{factor}"
        )
        groups = look_up(groups, slots, [factor], "left").withColumn(
            f"rare_{factor}", F.lit(0.0)
        )
    return groups


def _fit(
    groups: DataFrame, coefficients: np.ndarray, ridge: float, rare_factors: list[str]
) -> tuple[DataFrame, np.ndarray]:
    for _ in range(MAX_ITERATIONS):
        coefficients = _minimise_with_newton(groups, coefficients, ridge)
        max_step = 0.0
        for factor in rare_factors:
            gradient = F.sum("excess") + ridge * F.max(f"rare_{factor}")
            step = F.tanh(-gradient / (F.sum("variance") + ridge)).alias("step")
            steps = stage_to_parquet(
                _with_loss_terms(groups, coefficients)
                .where(_is_rare(factor))
                .groupBy(factor)
                .agg(step)
            )
            max_step = max(max_step, steps.selectExpr("max(abs(step))").first()[0])
            effect = F.expr(f"rare_{factor} + ifnull(step, 0)")
            updated = look_up(groups, steps, [factor], "left").withColumn(
                f"rare_{factor}", effect
            )
            groups = stage_to_parquet(updated.drop("step"))
        if max_step < RARE_STEP_TOLERANCE:
            return groups, coefficients
    raise ArithmeticError(
        f"the rare values' coefficients did not settle in {MAX_ITERATIONS} passes"
    )


def _minimise_with_newton(
    groups: DataFrame, initial: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimise the penalised loss over the coefficient vector, halving any step that overshoots.

    Rare values make the problem too ill-conditioned for MLlib's L-BFGS, which needs hundreds of
    iterations to match the precision this reaches in about six.
    """
    penalties = np.r_[0, np.full(len(initial) - 1, ridge)]
    coefficients = initial
    step = np.zeros_like(initial)
    best_objective = math.inf
    for _ in range(MAX_ITERATIONS):
        candidate = coefficients + step
        i, j, hessian_entries, gradient, loss = _aggregate_derivatives(
            groups, candidate
        )
        is_diagonal = i == j
        objective = loss[is_diagonal][0] + penalties @ candidate**2 / 2
        if objective > best_objective * (1 + 1e-12):
            step = step / 2
            continue
        coefficients = candidate
        best_objective = objective
        active = i[is_diagonal]
        hessian = np.diag(penalties[active])
        hessian[
            np.searchsorted(active, i), np.searchsorted(active, j)
        ] += hessian_entries
        step[active] = -np.linalg.solve(
            hessian, gradient[is_diagonal] + (penalties * candidate)[active]
        )
        if np.abs(step).max() < STEP_TOLERANCE:
            return coefficients + step
    raise ArithmeticError(f"the coefficients did not settle in {MAX_ITERATIONS} passes")


def _to_array_literal(vector: np.ndarray) -> Column:
    """Convert the vector to an array literal, passing it to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(vector.tolist())), "array<double>")


def _with_loss_terms(groups: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Add each group's ``slots``, its ``loss`` and the loss's first two derivatives."""
    slots = f"array_compact(array(0, 1, {', '.join(f'slot_{factor}' for factor in FACTORS)}))"
    rare_effects = " + ".join(f"rare_{factor}" for factor in FACTORS)
    logit = f"aggregate(slots, {rare_effects}, (z, slot) -> z + vector[slot] * if(slot = 1, decades, 1))"
    return (
        groups.withColumns(
            {"vector": _to_array_literal(coefficients), "slots": F.expr(slots)}
        )
        .withColumn("z", F.expr(logit))
        .selectExpr(
            "* EXCEPT (vector)",
            "n / (2 + 2 * cosh(z)) AS variance",
            "n / (1 + exp(-z)) - deaths AS excess",
            "n * (greatest(z, 0) + log1p(exp(-abs(z)))) - deaths * z AS loss",
        )
    )


def _aggregate_derivatives(
    groups: DataFrame, coefficients: np.ndarray
) -> list[np.ndarray]:
    """Sum the Hessian entry, slot i's gradient and the loss per co-occurring slot pair (i, j)."""
    sums = (
        _with_loss_terms(groups, coefficients)
        .selectExpr("*", "explode(slots) AS i")
        .selectExpr("*", "if(i = 1, decades, 1) AS x", "explode(slots) AS j")
        .groupBy("i", "j")
        .agg(
            F.expr("sum(variance * x * if(j = 1, decades, 1)) AS curvature"),
            F.expr("sum(excess * x) AS slope"),
            F.expr("sum(loss) AS loss"),
        )
    )
    return [column.to_numpy() for column in sums.toArrow().sort_by("i").columns]


def _compute_odds_ratios(groups: DataFrame, coefficients: np.ndarray) -> DataFrame:
    terms = ["'intercept', NULL, vector[0]", "'age', NULL, vector[1]"]
    terms += [
        f"'{factor}', {factor}, ifnull(vector[slot_{factor}], rare_{factor})"
        for factor in FACTORS
    ]
    unpivot_expr = (
        f"stack({len(terms)}, {', '.join(terms)}) AS (factor, factor_value, effect)"
    )
    return (
        groups.withColumn("vector", _to_array_literal(coefficients))
        .selectExpr(unpivot_expr, "n")
        .where("factor_value IS NOT NULL OR factor IN ('intercept', 'age')")
        .groupBy("factor", "factor_value")
        .agg(F.sum("n").alias("n"), F.exp(F.max("effect")).alias("odds_ratio"))
    )


def mortality_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mortality odds ratios for age, condition, admission type and gender."""
    raw = dataset.admissions(spark, data_dir)
    return fit_mortality_odds_ratios(clean(raw, BASIC, ["age", *FACTORS, "survived"]))
