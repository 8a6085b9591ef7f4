"""Corpus table readers and helpers shared by the operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import column, get_unused_column_name
from wardlens.sizes import get_size_on_disk

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_REPARTITION_BYTES_RANGE = range(512 * 1024, 64 * 1024 * 1024)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 ``quality`` and ``toxic`` labels of the labelled documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) to exclude from the training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_key() -> Column:
    """Return a 16-byte hash of the text, used to process duplicate texts only once."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the ID string's CRC-32 modulo ``num_folds`` is ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per key, then drop the key column.

    Each task shuffles only its top-ranked row per key. Ties on ``doc_id`` are broken by a content
    hash, so the result does not depend on partitioning.
    """
    rank_col = get_unused_column_name(df, "place")
    content_hash = F.xxhash64(*_hashable_columns(df))
    window = Window.partitionBy(key_col).orderBy(
        F.col("doc_id").asc_nulls_last(), content_hash
    )
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(f"{rank_col} = 1")
        .drop(rank_col, key_col)
    )


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a small table if it has so few input files that most cores would be idle."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        get_size_on_disk(docs) in _REPARTITION_BYTES_RANGE
        and 2 * len(docs.inputFiles()) < num_cores
    )
    return docs.repartition(num_cores) if needs_repartition else docs


def _hashable_columns(df: DataFrame) -> Iterable[Column]:
    for name, dtype in df.dtypes:
        yield (
            column(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else column(name)
        )
