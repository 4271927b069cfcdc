"""File and folder utilities for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession

# Metadata entries that Hadoop and Spark writers create alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file via a temporary file and rename, so partial writes are not visible."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} has been written by another job")


def list_hidden_entries(spark: SparkSession, path: str) -> list[str]:
    """Return the absolute paths of hidden files and folders at or under `path`.

    Spark's readers skip names that start with an underscore or a dot. Known metadata entries, such
    as `_SUCCESS`, are not returned.
    """
    fs, _ = _get_filesystem_and_path(spark, path)

    def glob_entries(pattern: str):
        return fs.globStatus(_get_filesystem_and_path(spark, pattern)[1]) or []

    entries = [entry for entry in glob_entries(path) if entry.isFile()]
    while len(glob_entries(f"{path}/*")):
        entries += glob_entries(f"{path}/{{_,.}}*")
        path += "/*"
    names_and_paths = (
        (entry.getPath().getName(), entry.getPath()) for entry in entries
    )
    return [
        hadoop_path.toUri().getPath()
        for name, hadoop_path in names_and_paths
        if name.startswith(("_", ".")) and not _METADATA_FILE_PATTERN.fullmatch(name)
    ]


def resolve_folder_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path of a folder, or of a file's parent, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    folder = hadoop_path if fs.isDirectory(hadoop_path) else hadoop_path.getParent()
    return folder.toUri().getPath()
