"""Read the message feed as a table, a stream or a series of batches."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.schema import FEED_SCHEMA
from wardlens.sources import files
from wardlens.sources.store import Store

FILES_PER_MICRO_BATCH = 1000

_APPLIED_FILES_TABLE = "applied_files"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from a Parquet file or folder, including redeliveries."""
    return spark.read.schema(FEED_SCHEMA).parquet(str(path))


def read_feed_stream(
    spark: SparkSession, path: str, max_files: int = FILES_PER_MICRO_BATCH
) -> DataFrame:
    """Stream messages from a single Parquet file or from files arriving in a folder."""
    path = str(path).rstrip("/")
    if files.is_file(spark, path):
        # The streaming source rejects a file path, but accepts a glob that matches only that file.
        folder, _, name = path.rpartition("/")
        path = f"{files.literal_path(folder or '.')}/{{{files.literal_path(name)}}}"
    return files.arrivals(spark, max_files).schema(FEED_SCHEMA).parquet(path)


def split_by_arrival_time(
    messages_df: DataFrame, num_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split messages into ``num_batches`` named batches covering equal arrival-time intervals.

    Batch names include a checksum of the deliveries, so they are stable across reruns of the same
    feed and change when the feed grows.
    """
    min_time, max_time, checksum = messages_df.selectExpr(
        "min(received_at)",
        "max(received_at)",
        "sum(cast(xxhash64(message_id, sent_at) AS decimal(38)))",
    ).first()
    if min_time is None:
        return
    received_at = F.col("received_at")
    start_times = [
        min_time + (max_time - min_time) * i / num_batches for i in range(num_batches)
    ]
    start_times = [
        F.lit(start.isoformat()).cast("timestamp_ntz") for start in start_times
    ]
    for i, start in enumerate(start_times):
        batch_df = messages_df.where(received_at >= start)
        if i + 1 < num_batches:
            batch_df = batch_df.where(received_at < start_times[i + 1])
        yield f"{checksum}:{i + 1}/{num_batches}", batch_df


def apply_new_files(
    path: str,
    store: Store,
    process_batch: Callable[[DataFrame, Store, str], None],
    num_batches: int = 1,
    max_files: int = FILES_PER_MICRO_BATCH,
) -> None:
    """Call ``process_batch`` on messages from feed files not yet logged in ``applied_files``.

    Files are read ``max_files`` at a time and split into ``num_batches`` arrival-time intervals.
    They are logged only after processing, so a restart may replay messages and ``process_batch``
    must be idempotent. A file whose size has changed is treated as new.
    """
    spark = store.spark
    log_schema = StructType.fromDDL("path string, length long")
    store.create_if_absent(_APPLIED_FILES_TABLE, log_schema)
    files_df = files.list_data_files(spark, path)
    num_files = max_files
    while num_files == max_files:
        pending_df = files_df.join(
            store.read(_APPLIED_FILES_TABLE), log_schema.names, "left_anti"
        )
        new_files = pending_df.orderBy("path").limit(max_files).toArrow()
        if not (num_files := new_files.num_rows):
            return
        locations = map(files.literal_path, new_files["location"].to_pylist())
        messages_df = spark.read.schema(FEED_SCHEMA).parquet(*locations)
        for batch_name, batch_df in split_by_arrival_time(messages_df, num_batches):
            process_batch(batch_df, store, batch_name)
        with store.commit() as commit:
            commit.extend(
                _APPLIED_FILES_TABLE,
                spark.createDataFrame(new_files.select(log_schema.names)).coalesce(1),
            )
            commit.forget_batches()
