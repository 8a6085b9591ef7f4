"""Stage intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate data, which may expire once the job finishes."""
    return f"{get_shared_dir(spark)}/wardlens/staging/{prefix}-{uuid.uuid4().hex}"


def new_result_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for the results of a job that was given no output directory."""
    return f"{get_shared_dir(spark)}/wardlens/results/{prefix}-{uuid.uuid4().hex}"


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a cache or an RDD checkpoint, it
    also gives downstream steps column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
