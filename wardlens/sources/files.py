"""Helpers for file metadata and small marker files on any file system that Spark supports."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to, for use by other readers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def first_file_name(spark: SparkSession, path: str) -> str:
    """Return the name of an arbitrary data file at or below the path, or an empty string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        name = statuses.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return ""


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path``, readable ``location`` and ``length`` of non-empty files (metadata only)."""
    files_df = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "_metadata.file_path AS path", "path AS location", "length"
    )


def arrivals(spark: SparkSession, max_files: int) -> DataStreamReader:
    """Return a file stream reader, overriding Spark's default of ignoring files a week late."""
    return spark.readStream.option("maxFilesPerTrigger", max_files).option(
        "maxFileAge", "36500d"
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write a new text file atomically. An existing file is never overwritten."""
    fs, temp_path = _get_fs_and_path(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    _, target_path = _get_fs_and_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another writer has published {folder}/{name}")
