"""Size-limited sampling of classifier training data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import look_up
from wardlens.scratch import stage_to_parquet


def sample_by_label(
    examples: DataFrame, label_col: str, chars_per_label: int
) -> DataFrame:
    """Hash-sample distinct whole texts until each non-null label reaches ``chars_per_label``.

    The sample exceeds the limit by less than one text per label and is independent of partitioning.
    Null and empty texts are dropped. Adds ``lot``, the hash that determines the sampling order.

    Text lengths are first summed over about a thousand hash buckets, each 4% wider than the last.
    This gives a cutoff bucket per label, so little more than the sample itself has to be sorted.
    """
    valid = examples.where(F.col(label_col).isNotNull() & (F.col("text") != ""))
    hashed = valid.withColumn("lot", F.shiftrightunsigned(F.xxhash64("text"), 1))
    bucket = F.floor(16 * F.log2(F.col("lot") + 1.0))

    text_sizes = hashed.select(
        label_col, "lot", F.length("text").alias("size")
    ).distinct()
    bucket_sizes = text_sizes.groupBy(label_col, bucket.alias("range")).agg(
        F.sum("size").alias("size")
    )
    selected_buckets = _limit_by_cumulative_size(
        bucket_sizes, label_col, "range", F.col("size"), chars_per_label
    )
    cutoffs = stage_to_parquet(
        selected_buckets.groupBy(label_col).agg(F.max("range").alias("last_range"))
    )

    candidates = look_up(hashed, cutoffs, [label_col]).where(
        bucket <= F.col("last_range")
    )
    deduplicated = candidates.drop("last_range").distinct()
    return _limit_by_cumulative_size(
        deduplicated, label_col, "lot", F.length("text"), chars_per_label
    )


def _limit_by_cumulative_size(
    df: DataFrame, label_col: str, order_col: str, size: Column, limit: int
) -> DataFrame:
    window = (
        Window.partitionBy(label_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_preceding_size = df.withColumn("before", F.sum(size).over(window) - size)
    return with_preceding_size.where(F.col("before") < limit).drop("before")
