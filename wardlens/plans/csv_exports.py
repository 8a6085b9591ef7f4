"""Read, validate and load incoming CSV exports."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.columns import FINGERPRINT_COLUMNS, fingerprint
from wardlens.operators.cleaning import BASIC, clean
from wardlens.operators.csv_records import CsvFiles
from wardlens.operators.dedup import first_per_key
from wardlens.operators.distributions import describe
from wardlens.operators.joins import KeySet, join_on
from wardlens.schema import RECORD_COLUMNS, STAY, numeric_columns
from wardlens.scratch import new_scratch_path, stage_to_parquet
from wardlens.sizes import get_size_on_disk
from wardlens.sources import csv_folder, dataset
from wardlens.sources.store import Commit, Store

FILES_PER_RUN = 10_000

# A delivery counts as small if its size on disk is below this fraction of the stored records' size.
SMALL_DELIVERY_RATIO = 0.25

_FILE_COLUMNS = ["file_id", "path"]
_LOG_SCHEMA = "file_id bigint, path string, n_records bigint, n_added bigint"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files in a folder as typed raw records, each with its ``file_id``."""
    return csv_folder.read_files(spark, [folder]).records().drop("path")


def validate(lines: DataFrame, store: Store) -> DataFrame:
    """Validate files before loading and return one validation result per file.

    Valid lines from accepted files are written to the ``records`` table. All other lines go to
    ``quarantine`` with a ``reason``; a rejected file's header line carries the header error.
    The validation results are written to ``verdicts``.
    """
    files = CsvFiles(lines)
    checked = files.checked_records()
    is_valid = F.expr("accepted AND fault IS NULL")
    records = checked.where(is_valid).select(*files.file, "line_no", *RECORD_COLUMNS)
    invalid_lines = checked.where(~is_valid).selectExpr(
        *files.file,
        "line_no",
        "line_text",
        "coalesce(fault, 'rejected_file') AS reason",
    )
    invalid_headers = files.layouts.where("NOT accepted").selectExpr(
        *files.file,
        "header_no",
        "header_text",
        "if(header_clash, 'header_clash', 'missing_columns')",
    )
    quarantined = invalid_lines.union(invalid_headers)
    with store.commit() as commit:
        written = commit.replace_all(
            {"records": lambda: records, "quarantine": lambda: quarantined}
        )
        counts = (
            written["quarantine"]
            .where("reason NOT IN ('header_clash', 'missing_columns')")
            .unionByName(written["records"], allowMissingColumns=True)
            .groupBy(*files.file)
            .agg(
                F.count("*").alias("n_records"),
                F.expr("count_if(reason = 'malformed')").alias("n_malformed"),
                F.expr("count_if(reason = 'bad_number')").alias("n_bad_number"),
            )
        )
        headers = files.layouts.select(
            *files.file, "missing_columns", "header_clash", "accepted"
        )
        validation_results = (
            join_on(headers, counts, files.file, "left")
            .fillna(0, ["n_records", "n_malformed", "n_bad_number"])
            .withColumn("n_good", F.expr("n_records - n_malformed - n_bad_number"))
        )
        return commit.replace("verdicts", validation_results)


def append_new_records(commit: Commit, files: CsvFiles) -> DataFrame:
    """Append records that are not already in the ``records`` table and return them.

    Each is attributed to the first file that contains it. Records are stored with their fingerprint,
    so deduplication reads only 16 bytes per existing record. A delivery much smaller than the table
    is staged, so that only the existing records that may match it are shuffled.
    """
    records = files.records().select(*fingerprint(RECORD_COLUMNS), "*")
    new_records = first_per_key(records, FINGERPRINT_COLUMNS, order_by=_FILE_COLUMNS)
    if commit.folders("records"):
        existing_keys = commit.read("records").select(*FINGERPRINT_COLUMNS)
        if SMALL_DELIVERY_RATIO * get_size_on_disk(existing_keys) > get_size_on_disk(
            records
        ):
            new_records = stage_to_parquet(new_records)
            existing_keys = KeySet(new_records, FINGERPRINT_COLUMNS).members(
                existing_keys
            )
        new_records = new_records.join(
            existing_keys, list(FINGERPRINT_COLUMNS), "left_anti"
        )
    return commit.extend("records", new_records)


def load_new_files(folder: str, store: Store, max_files: int = FILES_PER_RUN) -> int:
    """Load the next batch of files not listed in ``loaded_files`` and return the file count.

    The records and load log are committed atomically, so an interrupted run has no effect and
    the next run retries the same files.
    """
    spark = store.spark
    store.create_if_absent("loaded_files", StructType.fromDDL(_LOG_SCHEMA))
    source_files = csv_folder.list_files(spark, str(folder))
    pending_files = source_files.join(store.read("loaded_files"), "path", "left_anti")
    batch_files = (
        pending_files.orderBy(F.asc_nulls_last("file_id"), "path")
        .limit(max_files)
        .toArrow()
    )
    if not batch_files.num_rows:
        return 0
    files = csv_folder.read_files(spark, batch_files["location"].to_pylist())
    with store.commit() as commit:
        new_records = append_new_records(commit, files)
        counts = (
            spark.createDataFrame(batch_files)
            .selectExpr(*_FILE_COLUMNS, "0L AS n_records", "0 AS n_added")
            .union(files.layouts.selectExpr(*_FILE_COLUMNS, "n_records", "0"))
            .union(new_records.selectExpr(*_FILE_COLUMNS, "0", "1"))
        )
        sums = (F.sum(name).alias(name) for name in ("n_records", "n_added"))
        commit.extend("loaded_files", counts.groupBy(*_FILE_COLUMNS).agg(*sums))
    return batch_files.num_rows


def load_all_new_files(
    folder: str, store: Store, max_files: int = FILES_PER_RUN
) -> None:
    """Load all pending files in batches of at most ``max_files``."""
    max_files = min(max(max_files, 1), FILES_PER_RUN)
    while load_new_files(folder, store, max_files) == max_files:
        pass


def folder_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact statistics for all numeric columns of a folder's distinct records, including extras."""
    records, extra_columns = csv_folder.read_files(
        spark, [folder]
    ).records_with_extras()
    numeric_names = [
        name for name in numeric_columns(records) if extra_columns.get(name) != STAY
    ]
    statistics = describe(clean(records, BASIC, [*numeric_names, STAY]))
    return (
        statistics.replace(extra_columns, subset="column_name")
        if extra_columns
        else statistics
    )


def summarize_loads(store: Store) -> DataFrame:
    """Return the total, new and duplicate record counts per ``file_id``."""
    return (
        store.read("loaded_files")
        .groupBy("file_id")
        .agg(F.sum("n_records").alias("n_records"), F.sum("n_added").alias("n_added"))
        .withColumn("n_repeated", F.expr("n_records - n_added"))
    )


def unpack_archive(spark: SparkSession, data_dir: str) -> str:
    """Unpack the dataset's archived exports as CSV files in a new scratch folder and return its path."""
    folder = new_scratch_path(spark, "exports")
    csv_folder.unpack(dataset.export_lines(spark, data_dir), folder)
    return folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all archived exports to CSV files and read them into one typed DataFrame."""
    return read_folder(spark, unpack_archive(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's headers in their three formats, with column types inferred from all rows."""
    return CsvFiles(dataset.export_lines(spark, data_dir)).column_types()


def csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export can be loaded and how many of its lines are valid."""
    return validate(
        dataset.export_lines(spark, data_dir), Store.scratch(spark, "validation")
    )


def csv_incremental_load(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Load the exports in order over several runs and report the records added by each export."""
    folder = unpack_archive(spark, data_dir)
    store = Store.scratch(spark, "records")
    n_files = csv_folder.list_files(spark, folder).count()
    load_all_new_files(folder, store, math.ceil(n_files / runs))
    return summarize_loads(store)


def csv_folder_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return statistics for all numeric columns of the archived exports, including extras."""
    statistics = folder_statistics(spark, unpack_archive(spark, data_dir))
    return Store.scratch(spark, "statistics").replace("statistics", statistics)
