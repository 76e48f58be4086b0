"""File system helpers that use whichever Hadoop FileSystem Spark resolves for a path."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or directory, with its modification time in milliseconds since the epoch."""

    name: str
    modified_ms: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, path) == qualify_path(spark, other_path)


def glob_entries(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return [
        FileEntry(status.getPath().getName(), status.getModificationTime())
        for status in statuses
    ]


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file, decompressing it if its extension indicates a codec."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = stream if codec is None else codec.createInputStream(stream)
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def requires_ascii_paths(spark: SparkSession, path: str) -> bool:
    """Return whether names under ``path`` must be ASCII, as on a local file system when the JVM locale is not UTF-8."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return (
        fs.getUri().getScheme() == "file"
        and spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
    )


def change_extension(
    spark: SparkSession, stem_pattern: str, old_ext: str, new_ext: str
) -> None:
    """Rename the files matching the glob ``stem_pattern + old_ext`` to end in ``new_ext``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, stem_pattern + old_ext)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for status in fs.globStatus(hadoop_path) or []:
        path = status.getPath()
        if not fs.rename(
            path, path_class(path.toString().removesuffix(old_ext) + new_ext)
        ):
            raise OSError(f"Could not rename {path.toString()}.")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def marked_until_done(spark: SparkSession, path: str) -> Iterator[None]:
    """Create an in-progress marker file and delete it on success. It remains if the block raises or the job crashes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()
    yield
    fs.delete(hadoop_path, False)
