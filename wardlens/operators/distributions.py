"""Exact quartiles, histograms and density curves, all computed from one table of value counts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import stack
from wardlens.functions.numbers import finite_or_null, to_hundredths
from wardlens.operators.grouping import with_zero_weight_row
from wardlens.operators.joins import look_up
from wardlens.operators.sequences import Sequences
from wardlens.schema import numeric_columns
from wardlens.scratch import stage_to_parquet

BINS = 30
CURVE_POINTS = 200

# Densities below MIN_DENSITY are reported as 0. Beyond KERNEL_RADIUS bandwidths a kernel is below
# 1e-55, too small to change a double at or above MIN_DENSITY.
MIN_DENSITY = 1e-30
KERNEL_RADIUS = 16


@dataclass(frozen=True)
class Frequencies:
    """Frequency table with the count (``weight``) of each ``value`` per group and ``column_name``.

    Pre-aggregating reduces the input to one row per distinct value and lets all statistics share a
    single scan. See ``Sequences.of`` for ``sized_by``.
    """

    table: DataFrame
    keys: tuple[str, ...]
    sized_by: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
    ) -> "Frequencies":
        """Count the values in the given columns, treating non-finite values as null."""
        unpivoted = stack(
            {column: finite_or_null(column) for column in columns},
            "column_name",
            "value",
        )
        df = (
            df.withColumn("_weight", F.lit(1))
            if keys
            else with_zero_weight_row(df, "_weight")
        )
        grouped = df.select(*keys, unpivoted, "_weight").groupBy(
            *keys, "column_name", "value"
        )
        return cls(
            stage_to_parquet(grouped.agg(F.sum("_weight").alias("weight"))),
            (*keys, "column_name"),
        )

    def only(self, columns: Sequence[str]) -> "Frequencies":
        """Filter the frequency table to the given columns."""
        return replace(
            self, table=self.table.where(F.col("column_name").isin(*columns))
        )

    def describe(self, with_median: bool = False) -> DataFrame:
        """Compute ``n``, ``mean``, sample ``std``, ``min``, interpolated quartiles and ``max``.

        ``with_median`` adds the ``median`` defined by ``observed_medians``, reusing the same sort.
        """
        ranked_df = self._ranked().withColumn(
            "centre", F.expr("try_divide(total, 100 * size)")
        )
        sum_of_squares = "sum(weight * (value - centre) * (value - centre))"
        return ranked_df.groupBy(*self.keys).agg(
            F.max("size").alias("n"),
            F.max("centre").alias("mean"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, max(size) - 1))").alias("std"),
            F.min("value").alias("min"),
            *(
                _interpolated_quantile(percentile / 100).alias(f"p{percentile}")
                for percentile in (25, 50, 75)
            ),
            F.max("value").alias("max"),
            *([_discrete_quantile(1, 2).alias("median")] if with_median else []),
        )

    def cut_points(self, num_buckets: int) -> DataFrame:
        """Return ``cuts``, the observed upper bound of each equal-frequency bucket but the last."""
        cuts = F.array(
            *(_discrete_quantile(k, num_buckets) for k in range(1, num_buckets))
        )
        return (
            self._ranked().groupBy(*self.keys).agg(F.array_compact(cuts).alias("cuts"))
        )

    def observed_medians(self, summary: DataFrame | None = None) -> DataFrame:
        """Return ``n`` and ``median``, using the lower middle value when ``n`` is even.

        Pass ``summary`` to reuse a materialized result of ``describe(with_median=True)``.
        """
        summary = self.describe(with_median=True) if summary is None else summary
        return summary.select(*self.keys, "n", "median")

    def _ranked(self) -> DataFrame:
        """Add each value's cumulative count ``up_to`` and its group's ``size`` and ``total``."""
        weight = F.expr("if(value IS NULL, 0, weight)")
        return (
            Sequences.of(self.table, self.keys, ["value"], self.sized_by)
            .with_totals(size=weight, total=weight * to_hundredths("value"))
            .with_running_total("up_to", weight)
            .rows
        )

    def histogram(
        self, bins: int = BINS, summary: DataFrame | None = None
    ) -> DataFrame:
        """Compute counts ``n`` in equal-width bins ``[lo, hi)`` from minimum to maximum.

        The last bin includes its upper bound. A constant column's range is padded by 0.5 on each
        side. Pass ``summary`` to reuse a materialized result of ``describe``.
        """
        if summary is None:
            min_max_exprs = F.min("value").alias("min"), F.max("value").alias("max")
            summary = stage_to_parquet(
                self.table.groupBy(*self.keys).agg(*min_max_exprs)
            )
        padding = F.expr("if(min = max, 50, 0)")
        start = to_hundredths("min") - padding
        end = to_hundredths("max") + padding
        range_cols = [*self.keys, start.alias("start"), (end - start).alias("span")]
        bin_index = F.floor((to_hundredths("value") - start) * bins / (end - start))
        binned_df = look_up(
            self.table.where("value IS NOT NULL"), summary, self.keys
        ).select(
            *range_cols,
            F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin"),
            "weight",
        )
        all_bins_df = summary.where("min IS NOT NULL").select(
            *range_cols, _explode_range(bins).alias("bin")
        )
        return (
            binned_df.unionByName(all_bins_df.withColumn("weight", F.lit(0)))
            .groupBy(*self.keys, "start", "span", "bin")
            .agg(F.sum("weight").alias("n"))
            .selectExpr(
                *self.keys,
                "bin",
                f"(start * {bins} + span * bin) / {100 * bins} AS lo",
                f"(start * {bins} + span * (bin + 1)) / {100 * bins} AS hi",
                "n",
            )
        )

    def density(
        self,
        num_points: int = CURVE_POINTS,
        bins: int = BINS,
        summary: DataFrame | None = None,
    ) -> DataFrame:
        """Compute the Gaussian KDE ``density`` on a uniform grid ``x``, also ``scaled`` to bin counts."""
        summary = stage_to_parquet(self.describe()) if summary is None else summary
        density_df = sum_gaussian_kernels(
            self.table.where("value IS NOT NULL"), summary, self.keys, num_points
        )
        scaled_expr = f"density * n * (max - min) / {bins} AS scaled"
        return density_df.selectExpr(*self.keys, "i", "x", "density", scaled_expr)


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute exact summary statistics for the given columns (default: all numeric columns)."""
    return Frequencies.of(df, columns or numeric_columns(df)).describe()


def histogram(df: DataFrame, columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """Compute a histogram for each of the given columns."""
    return Frequencies.of(df, columns).histogram(bins)


def kde(
    df: DataFrame,
    columns: Sequence[str],
    num_points: int = CURVE_POINTS,
    bins: int = BINS,
) -> DataFrame:
    """Compute an exact kernel density estimate for each column with at least two distinct values."""
    return Frequencies.of(df, columns).density(num_points, bins)


def approx_kde(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    num_points: int = CURVE_POINTS,
    bins_per_bandwidth: int = 64,
) -> DataFrame:
    """Compute a binned KDE per group, at a cost independent of the number of distinct values.

    Values are binned and each bin is represented by its mean. With 64 bins per bandwidth, a
    kernel's error is under 0.4% even eight bandwidths out, and far smaller near its centre.
    """
    values_df = stage_to_parquet(
        df.select(*keys, finite_or_null(column).alias("value"))
    ).where("value IS NOT NULL")
    agg_funcs = {"n": F.count, "std": F.stddev_samp, "min": F.min, "max": F.max}
    summary = values_df.groupBy(*keys).agg(
        *(func("value").alias(name) for name, func in agg_funcs.items())
    )
    summary = stage_to_parquet(summary.where("min < max"))
    bin_index = F.floor(
        (F.col("value") - F.col("min")) * bins_per_bandwidth / _bandwidth()
    )
    binned_df = (
        look_up(values_df, summary, keys)
        .groupBy(*keys, bin_index.alias("cell"))
        .agg(F.avg("value").alias("value"), F.count("*").alias("weight"))
    )
    return sum_gaussian_kernels(binned_df, summary, keys, num_points).select(
        *keys, "i", "x", "n", "density"
    )


def sum_gaussian_kernels(
    weighted_df: DataFrame, summary: DataFrame, keys: Sequence[str], num_points: int
) -> DataFrame:
    """Sum one Gaussian kernel per weighted value, at grid points within the kernel radius.

    ``summary`` is a materialized table of ``n``, ``std``, ``min`` and ``max`` per group.
    """
    last_index = num_points - 1
    curve_cols = [*keys, "n", "min", "max", _bandwidth().alias("h")]
    x = f"if(i = {last_index}, max, min + i * (max - min) / {last_index})"
    start_index = f"greatest(0, floor((value - {KERNEL_RADIUS} * h - min) * {last_index} / (max - min)))"
    end_index = f"least({last_index}, ceil((value + {KERNEL_RADIUS} * h - min) * {last_index} / (max - min)))"
    kernels_df = (
        look_up(weighted_df, summary, keys)
        .where("min < max")
        .select(*curve_cols, "value", "weight")
        .selectExpr(
            "*", f"explode(sequence(int({start_index}), int({end_index}))) AS i"
        )
        .withColumn("z", F.expr(f"({x} - value) / h"))
        .withColumn("mass", F.expr("weight * exp(-z * z / 2)"))
    )
    grid_df = summary.where("min < max").select(
        *curve_cols, _explode_range(num_points).alias("i")
    )
    density = F.sum("mass") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return (
        kernels_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*keys, "n", "min", "max", "h", "i")
        .agg(F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"))
        .withColumn("x", F.expr(x))
    )


def _bandwidth() -> Column:
    """Return the bandwidth given by Scott's rule (Multivariate Density Estimation, 1992)."""
    return F.col("std") * F.pow("n", -0.2)


def _explode_range(count: int) -> Column:
    return F.expr(f"explode(sequence(0, {count - 1}))")


def _discrete_quantile(k: int, num_buckets: int) -> Column:
    return F.expr(f"min(if(up_to * {num_buckets} >= size * {k}, value, NULL))")


def _interpolated_quantile(probability: float) -> Column:
    """Interpolate linearly at zero-based position ``probability * (n - 1)`` of the sorted values."""
    position = (F.col("size") - 1) * probability
    lower, upper = (
        to_hundredths(
            F.min(F.when(F.col("up_to") > round_func(position), F.col("value")))
        )
        for round_func in (F.floor, F.ceil)
    )
    return (lower + (upper - lower) * F.max(position % 1)) / 100
