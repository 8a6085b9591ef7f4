"""Read folders of CSV exports whose headers differ from file to file.

A file's ``file_id`` is parsed from a ``file_id=<number>`` folder in its path, falling back to the
last number in its file name, as in ``export-0042.csv``.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.operators.csv_records import CsvFiles, drop_blank_lines, get_header_lines
from wardlens.operators.joins import look_up
from wardlens.scratch import stage_to_parquet
from wardlens.sources import files

LINES_PER_PART = 500_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def unpack(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore an archive of (``file_id``, ``line_no``, ``line_text``) to CSV files in a new folder.

    Large exports are split into part files, each with a header, so no task writes a whole export.
    """
    part = F.floor(F.col("line_no") / lines_per_part)
    partitioned_df = lines_df.withColumn("part", part)
    parts_df = partitioned_df.select("file_id", "part").distinct()
    headers_df = parts_df.join(get_header_lines(lines_df), "file_id").where(
        F.col("part") > part
    )
    (
        partitioned_df.unionByName(headers_df)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_id", "part")
        .text(folder)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_id``, ``path`` and readable ``location`` of non-empty files (metadata only)."""
    return files.list_data_files(spark, folder).select(_file_id(), "path", "location")


def watch_files(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """Stream the ``location`` of each new file without reading its content."""
    reader = files.arrivals(spark, max_files).schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(str(folder), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr("path AS location")


def read_files(spark: SparkSession, locations: Sequence[str]) -> CsvFiles:
    """Read CSV files keyed by ``file_id`` and ``path``. Their layouts include ``n_records``.

    One scan finds the headers. Data lines are not staged: they are parsed in the scan that reads
    them, which uses Spark's CSV source configured to skip the header and leave lines unsplit.
    """
    skipped_df = stage_to_parquet(
        _find_skipped_lines(_read_text_with_positions(spark, locations))
    )
    headers_df = skipped_df.where("is_header").select(
        "file_id", "path", "line_text", "n_records"
    )
    recovered_df = skipped_df.selectExpr(
        "path",
        "explode(array_repeat(line_text, int(copies) - int(is_header))) AS line_text",
    )
    no_split_options = {
        "sep": f"\x1f{uuid.uuid4().hex}",
        "quote": "",
        "recursiveFileLookup": True,
    }
    body_df = spark.read.csv(
        _escape_paths(locations), "line_text string", header=True, **no_split_options
    )
    lines_df = body_df.selectExpr("_metadata.file_path AS path", "line_text").union(
        recovered_df
    )
    return CsvFiles(lines_df, headers_df)


def read_lines(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read files or folders as rows of ``file_id``, ``path``, ``line_no`` and ``line_text``.

    Lines are numbered within each input split, then offset by the line count of preceding splits.
    The text is staged first because a second scan might split the files differently.
    Prefer ``read_files`` unless line numbers are needed.
    """
    staged_df = stage_to_parquet(_read_text_with_positions(spark, locations))
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("path").orderBy("split")
    )
    offsets_df = staged_df.groupBy("path", "split").agg(
        (running_count - F.max("serial")).alias("shift")
    )
    joined_df = look_up(
        staged_df,
        stage_to_parquet(offsets_df.select("*", _file_id())),
        ["path", "split"],
    )
    return joined_df.selectExpr(
        "file_id", "path", "serial + shift AS line_no", "line_text"
    )


def _escape_paths(locations: Sequence[str]) -> list[str]:
    return [files.literal_path(str(location)) for location in locations]


def _read_text_with_positions(
    spark: SparkSession, locations: Sequence[str]
) -> DataFrame:
    return spark.read.text(
        _escape_paths(locations), recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )


def _find_skipped_lines(text_df: DataFrame) -> DataFrame:
    """Return the non-blank lines that the CSV source skips, with ``copies`` and ``is_header``.

    It skips lines with only whitespace or control characters, and each file's first remaining line.
    """
    whitespace_line = F.when(
        F.col("line_text").rlike(r"\A[\x00-\x20]*+\z"), F.col("line_text")
    )
    # Including collect_set forces hash aggregation. Otherwise Spark would sort all the text.
    grouped_df = (
        drop_blank_lines(text_df)
        .groupBy("path", F.xxhash64(whitespace_line))
        .agg(
            F.collect_set(whitespace_line).alias("faint"),
            F.min(F.struct("split", "serial", "line_text")).alias("first"),
            F.count("*").alias("n"),
        )
    )
    file_window = Window.partitionBy("path")
    return grouped_df.select(
        _file_id(),
        "path",
        "first.line_text",
        F.expr("if(size(faint) > 0, n, 1) AS copies"),
        (F.col("first") == F.min("first").over(file_window)).alias("is_header"),
        (F.sum("n").over(file_window) - 1).alias("n_records"),
    )


def _file_id() -> Column:
    path = F.url_decode("path")
    patterns = (r".*/file_id=(-?\d+)/", r"(\d+)[^/\d]*\.[^/.]+$")
    candidate_ids = (
        F.regexp_extract(path, pattern, 1).try_cast("long") for pattern in patterns
    )
    return F.coalesce(*candidate_ids).alias("file_id")
