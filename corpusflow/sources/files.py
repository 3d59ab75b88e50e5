"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob, or an empty list if its folder does not exist."""
    file_system, path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    file_system, path = _resolve_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def create_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. It must not already exist."""
    file_system, path = _resolve_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def rename_folder(spark: SparkSession, folder: str, destination: str) -> None:
    """Move a folder that this application has just written to its final path."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.rename(path, _resolve_path(spark, destination)[1]):
        raise OSError(f"Could not rename {folder} to {destination}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder created by this application."""
    file_system, path = _resolve_path(spark, folder)
    file_system.delete(path, True)


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
