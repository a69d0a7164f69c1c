"""Folder operations that use Spark's Hadoop configuration, so they work wherever Spark can write."""

from collections.abc import Iterable

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_file_system(spark: SparkSession, location: str) -> tuple[JavaObject, JavaClass]:
    """Return the Hadoop ``FileSystem`` for ``location`` and the Hadoop ``Path`` class."""
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return path_cls(location).getFileSystem(spark._jsc.hadoopConfiguration()), path_cls


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, so it resolves the same way in later sessions."""
    fs, path_cls = get_file_system(spark, location)
    return fs.makeQualified(path_cls(location)).toString()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder``, or an empty list if it does not exist."""
    fs, path_cls = get_file_system(spark, folder)
    if not fs.exists(path_cls(folder)):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(path_cls(folder))
        if status.isDirectory()
    )


def move_into(spark: SparkSession, folder: str, sources: Iterable[str]) -> None:
    """Create ``folder`` if it is missing, and move ``sources`` into it."""
    fs, path_cls = get_file_system(spark, folder)
    fs.mkdirs(path_cls(folder))
    for source in map(path_cls, sources):
        if not fs.rename(source, path_cls(folder, source.getName())):
            raise OSError(f"Could not move {source.toString()} into {folder}")
