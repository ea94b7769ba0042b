"""Small files and folder names in shared storage, through the file system that Spark itself uses."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _place(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def create_file(spark: SparkSession, location: str, text: str = "") -> bool:
    """Create a file with ``text``; false, and nothing changes, if there is one already."""
    fs, path = _place(spark, location)
    try:
        out = fs.create(path, False)
    except Py4JJavaError as err:
        if fs.exists(path):
            return False
        raise err
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def names_in(spark: SparkSession, location: str) -> list[str]:
    """The names in a folder, in order; none if it does not exist."""
    fs, path = _place(spark, location)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path)) if fs.exists(path) else []


def read_file(spark: SparkSession, location: str) -> str:
    fs, path = _place(spark, location)
    source = fs.open(path)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Give a finished folder its final name in one step; false if that name is taken."""
    fs, path = _place(spark, target)
    if fs.exists(path):
        return False
    fs.mkdirs(path.getParent())
    return fs.rename(spark._jvm.org.apache.hadoop.fs.Path(source), path)
