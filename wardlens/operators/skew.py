"""Detect skewed groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import row_hash
from wardlens.scratch import stage_to_parquet
from wardlens.sizes import measure_decoded_size

ROWS_PER_TASK_SETTING = "spark.wardlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of tasks needed to use every core and fit each task's rows in memory."""
    return max(
        spark.sparkContext.defaultParallelism, -(-num_rows // rows_per_task(spark))
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether a staged or stored table fits in one task, so no group can be oversized."""
    size = measure_decoded_size(df)
    return size is not None and size.rows <= rows_per_task(df.sparkSession)


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return a staged table of each oversized group's ``group_hash`` and required ``tasks`` count.

    Returns None if no group is oversized.
    """
    skewed_groups_df = stage_to_parquet(
        df.groupBy(row_hash(keys).alias("group_hash"))
        .agg(F.expr(f"ceil(count(*) / {rows_per_task(df.sparkSession)}) AS tasks"))
        .where("tasks > 1")
    )
    return (
        None if measure_decoded_size(skewed_groups_df) == (0, 0) else skewed_groups_df
    )
