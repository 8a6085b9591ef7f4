"""Empirical Bayes readmission rates that shrink small hospitals towards a shared prior."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.measures import READMITTED
from wardlens.operators.cleaning import BASIC, clean
from wardlens.operators.grouping import drop_null_rows
from wardlens.scratch import stage_to_parquet
from wardlens.sources import dataset

PRIOR_RANGE = (0.01, 10_000.0)

_GOLDEN_SECTION = (3 - math.sqrt(5)) / 2

# At or above this value, three terms of Stirling's series are accurate to double precision.
_STIRLING_THRESHOLD = 64


def compute_smoothed_rates(df: DataFrame) -> DataFrame:
    """Return each hospital's readmission rate, shrunk towards a beta prior fitted to all hospitals."""
    counts = stage_to_parquet(
        drop_null_rows(df, "hospital")
        .groupBy("hospital")
        .agg(F.count("*").alias("n"), READMITTED.total().alias("n_readmitted"))
    )
    a, b = fit_beta_prior(counts)
    smoothed_rate = (F.col("n_readmitted") + a) / (F.col("n") + a + b)
    return counts.withColumns(
        {"prior_a": F.lit(a), "prior_b": F.lit(b), "smoothed_rate": smoothed_rate}
    )


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Return the (a, b) in ``PRIOR_RANGE`` that maximises the beta-binomial likelihood.

    The likelihood depends only on the histograms of readmitted, non-readmitted and total counts per
    hospital. At most sqrt(2N) distinct counts can sum to N, so the three histograms are small enough
    to collect to the driver: under 1.5 million entries each for a trillion admissions.
    """
    unpivot_expr = "stack(3, 'yes', n_readmitted, 'no', n - n_readmitted, 'all', n) AS (kind, size)"
    histograms = (
        counts.selectExpr(unpivot_expr)
        .groupBy("kind", "size")
        .count()
        .toArrow()
        .to_pandas()
    )

    def make_log_rising_factorial_sum(kind: str) -> Callable[[float], float]:
        histogram = histograms[histograms["kind"] == kind].sort_values("size")
        sizes = histogram["size"].to_numpy()
        hospital_counts = histogram["count"].to_numpy()
        return lambda x: hospital_counts @ (_log_gamma(x + sizes) - math.lgamma(x))

    readmitted_term, not_readmitted_term, total_term = map(
        make_log_rising_factorial_sum, ("yes", "no", "all")
    )

    def fit_b(a: float) -> float:
        return _maximise(lambda b: not_readmitted_term(b) - total_term(a + b))

    def profile_log_likelihood(a: float) -> float:
        b = fit_b(a)
        return readmitted_term(a) + not_readmitted_term(b) - total_term(a + b)

    best_a = _maximise(profile_log_likelihood)
    return best_a, fit_b(best_a)


def _log_gamma(sorted_values: np.ndarray) -> np.ndarray:
    small_values, x = np.split(
        sorted_values, [np.searchsorted(sorted_values, _STIRLING_THRESHOLD)]
    )
    series = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    stirling_approx = (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + series
    return np.append(list(map(math.lgamma, small_values)), stirling_approx)


def _maximise(objective: Callable[[float], float]) -> float:
    """Find the argmax in ``PRIOR_RANGE`` by log-spaced grid search, then golden-section search."""
    grid = np.geomspace(*PRIOR_RANGE, 13).tolist()
    best_score, best_idx = max((objective(point), i) for i, point in enumerate(grid))
    low = grid[max(best_idx - 1, 0)]
    best = grid[best_idx]
    high = grid[min(best_idx + 1, len(grid) - 1)]
    while high / low > 1 + 1e-6:
        far_bound = high if high / best > best / low else low
        probe = best * (far_bound / best) ** _GOLDEN_SECTION
        if (probe_score := objective(probe)) > best_score:
            best, best_score, probe = probe, probe_score, best
        low, high = (low, probe) if probe > best else (probe, high)
    return best


def smoothed_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission rates per hospital, smoothed to reduce small-sample noise."""
    raw_df = dataset.admissions(spark, data_dir)
    return compute_smoothed_rates(clean(raw_df, BASIC, ["hospital", "readmission"]))
