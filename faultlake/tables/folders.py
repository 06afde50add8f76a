"""Directory helpers for table storage on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def create_directory(spark: SparkSession, location: str) -> str:
    """Create a directory and its parents if they are missing, and return its fully qualified URI."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def get_file_sizes(spark: SparkSession, location: str) -> dict[str, int]:
    """Map each entry name in a directory to its size in bytes."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(path)
    }


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
