"""Write streams to stored tables without data loss or duplicates across restarts.

Late messages are never dropped, so these streams have no watermark and their state is unbounded.
State is therefore kept off-heap in RocksDB, unless the session configures another state store.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyarrow import RecordBatch
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.session import is_local
from wardlens.sources.keyed_table import KeyedTable
from wardlens.sources.store import Store

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its current output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drained(self) -> DataFrame:
        """Wait for a query with no trigger interval to process its input, then read the table."""
        self.query.awaitTermination()
        return self.read()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Keep the first row to arrive for each key. Only the keys are stored as state.

    Spark's streaming deduplication has no map-side step, so a burst of redeliveries would all go to
    one task. Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def start_append_stream(
    store: Store, table: str, stream_df: DataFrame, every: str | None
) -> LiveTable:
    """Append each row exactly once to a Parquet folder, using Spark's built-in file sink."""
    store.create_if_absent(table, stream_df.schema, folders=[table])
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{store.folder}/{table}"
    )
    return LiveTable(
        _start_query(writer, store, table, every), lambda: store.read(table)
    )


def start_upsert_stream(
    store: Store,
    table: str,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    every: str | None,
) -> LiveTable:
    """Upsert a streaming aggregate into a stored table, writing only the groups that changed."""
    keyed_table = KeyedTable(table, tuple(keys), ("batch_id",))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.commit() as commit:
            keyed_table.upsert(
                commit, batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            )

    store.create_if_absent(
        table, aggregated_df.withColumn("batch_id", F.lit(0).cast("long")).schema
    )
    query = start_foreach_batch(
        store, table, aggregated_df, upsert_batch, every, "update"
    )
    return LiveTable(query, lambda: store.read(table).drop("batch_id"))


def start_foreach_batch(
    store: Store,
    table: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. The last one may be replayed after a restart."""
    return _start_query(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        store,
        table,
        every,
    )


def _start_query(
    writer: DataStreamWriter, store: Store, table: str, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{store.folder}/_checkpoints/{table}"
    with _START_LOCK, _use_state_store_defaults(store.spark):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Set state store defaults temporarily, since a query copies the session config at startup."""
    # State partitions are never coalesced. Use one per core in local mode; a cluster may not have
    # all its executors yet, so use at least Spark's shuffle partition count there.
    min_partitions = (
        1 if is_local(spark) else int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    defaults = _STATE_STORE_DEFAULTS | {
        _SHUFFLE_PARTITIONS_KEY: max(
            min_partitions, spark.sparkContext.defaultParallelism
        )
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
