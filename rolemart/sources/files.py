"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI. A catalog would resolve a relative location against its own directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of a folder and its subfolders, or 0 if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only use this on folders the caller created during the current run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
