"""Reproducible random sampling and bootstrap confidence intervals."""

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.columns import quoted, row_hash
from wardlens.operators.dedup import deduplicate_rows
from wardlens.operators.grouping import group_count, drop_null_rows
from wardlens.operators.joins import look_up
from wardlens.scratch import stage_to_parquet


def stratified_sample(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` distinct rows per group, or all of them if the group has fewer.

    The added ``weight`` column sums to the group's distinct row count.

    Rows with the smallest seeded hashes are selected. Following Meng, "Scalable Simple Random
    Sampling and Stratified Sampling" (2013), rows whose hash exceeds a threshold are rejected
    during the scan, so only a small multiple of ``sample_size`` rows per group is sorted. The
    probability that the threshold undersamples a group is below 1e-21.
    """
    if sample_size < 1:
        raise ValueError("the sample size must be at least 1")
    group_sizes_df = stage_to_parquet(
        group_count(deduplicate_rows(df, keys), keys, "_size")
    )
    oversample_size = sample_size + 50 + math.sqrt(2500 + 100 * sample_size)
    uniform_hash = row_hash(df.columns, seed) / 2.0**64 + 0.5
    window = Window.partitionBy(*keys).orderBy("_draw", *map(quoted, df.columns))
    return (
        look_up(df.withColumn("_draw", uniform_hash), group_sizes_df, keys)
        .where(F.col("_draw") * F.col("_size") <= oversample_size)
        .distinct()
        .withColumn("_place", F.row_number().over(window))
        .where(F.col("_place") <= sample_size)
        .withColumn("weight", F.col("_size") / F.least("_size", F.lit(sample_size)))
        .drop("_draw", "_size", "_place")
    )


def bootstrap_mean(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    seed: int,
    confidence: float = 0.95,
    num_resamples: int = 4000,
) -> DataFrame:
    """Compute ``n``, ``mean`` and its percentile bootstrap interval (``ci_lo``, ``ci_hi``) per group.

    Resampling rows is equivalent to drawing value counts from a multinomial distribution, so Spark
    counts the values and each task resamples only those counts. Intended for low-cardinality
    measures, such as whole days or years.
    """
    ci_quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_group(key: tuple, counts_pdf: pd.DataFrame) -> pd.DataFrame:
        counts_pdf = counts_pdf.sort_values(column)
        values = counts_pdf[column].to_numpy(float)
        weights = counts_pdf["n"].to_numpy()
        n = weights.sum()
        rng = np.random.default_rng([seed % 2**64, zlib.crc32(repr(key).encode())])
        batches = np.array_split(
            np.arange(num_resamples), math.ceil(num_resamples * len(values) / 1e6)
        )
        resampled_sums = [
            rng.multinomial(n, weights / n, len(batch)) @ values for batch in batches
        ]
        bounds = np.quantile(
            np.concatenate(resampled_sums) / n, ci_quantiles, method="inverted_cdf"
        )
        return pd.DataFrame([(*key, n, weights @ values / n, *bounds)])

    counts_df = group_count(drop_null_rows(df, *keys, column), [*keys, column])
    output_schema = StructType(counts_df.schema.fields[: len(keys)]).add("n", "long")
    for field_name in ("mean", "ci_lo", "ci_hi"):
        output_schema = output_schema.add(field_name, "double")
    return counts_df.groupBy(*keys).applyInPandas(bootstrap_group, output_schema)
