"""Update readmission rates incrementally as CSV exports arrive in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.measures import READMITTED
from wardlens.plans.csv_exports import FILES_PER_RUN, append_new_records, unpack_archive
from wardlens.sources import csv_folder
from wardlens.sources.store import Store
from wardlens.streaming.live_table import LiveTable, start_foreach_batch

_RATES_TABLE = "readmission_rates"
_RATES_SCHEMA = (
    "hospital string, n bigint, n_readmitted bigint, readmission_rate double"
)


def start_csv_readmissions(
    folder: str, store: Store, every: str | None = None, max_files: int = FILES_PER_RUN
) -> LiveTable:
    """Stream new files into deduplicated ``records`` and per-hospital ``readmission_rates``.

    Only new records are added to the rates, and both tables are updated in one commit. Processing
    is therefore idempotent for redelivered files and for micro-batches replayed after a restart.
    """

    def process_batch(files_df: DataFrame, _batch_id: int) -> None:
        if not (locations := [location for (location,) in files_df.collect()]):
            return
        with store.commit() as commit:
            new_records_df = append_new_records(
                commit, csv_folder.read_files(store.spark, locations)
            )
            rates_df = (
                commit.read(_RATES_TABLE)
                .drop("readmission_rate")
                .union(new_records_df.select("hospital", F.lit(1), READMITTED.flag()))
                .groupBy("hospital")
                .agg(F.sum("n").alias("n"), F.sum("n_readmitted").alias("n_readmitted"))
                .withColumn("readmission_rate", F.expr("round(n_readmitted / n, 2)"))
            )
            commit.replace(_RATES_TABLE, rates_df)

    store.create_if_absent(_RATES_TABLE, StructType.fromDDL(_RATES_SCHEMA))
    stream_df = csv_folder.watch_files(store.spark, folder, max_files)
    return LiveTable(
        start_foreach_batch(store, _RATES_TABLE, stream_df, process_batch, every),
        lambda: store.read(_RATES_TABLE),
    )


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archived exports as CSV files and return the readmission rate per hospital."""
    folder = unpack_archive(spark, data_dir)
    return start_csv_readmissions(folder, Store.scratch(spark, "rates")).drained()
