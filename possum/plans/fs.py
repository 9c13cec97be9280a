"""Small file-system helpers over Hadoop's FileSystem API.

They work on any storage Spark itself can write (local, HDFS, object stores)
and only ever touch paths the caller made.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    fs, p = _fs_path(spark, pattern)
    return [str(s.getPath()) for s in fs.globStatus(p) or []]


# The last line of a file that was written whole.
_END = "end of file"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, which only one of several writers can create.

    Raises FileExistsError if ``path`` is there already.
    """
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p.getParent())
    try:
        out = fs.create(p, False)
    except Py4JJavaError as error:
        if fs.exists(p):
            raise FileExistsError(path) from error
        raise
    try:
        out.write(bytearray(f"{text}\n{_END}\n".encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """What :func:`write_text` wrote; None if its run stopped before the file was whole."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines[:-1]) if lines and lines[-1] == _END else None
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (recursive)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
