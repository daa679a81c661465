"""File utilities built on the Hadoop FileSystem API, so they work on any cluster file system."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Spark's catalog resolves relative paths against the warehouse directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def input_files(rows: DataFrame) -> Sequence[str]:
    """Return a DataFrame's input file URIs. They stay in the JVM until accessed, as there may be millions."""
    return rows._jdf.inputFiles()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fails if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory; fails if the target already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _make_new_folder(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path


def make_session_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits; fails if the path already exists."""
    file_system, hadoop_path = _make_new_folder(spark, path)
    file_system.deleteOnExit(hadoop_path)


def make_removable_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory and return a callback that deletes it; fails if the path already exists."""
    file_system, hadoop_path = _make_new_folder(spark, path)
    return lambda: file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a directory that is deleted when the context exits; fails if the path already exists."""
    cleanup = make_removable_folder(spark, path)
    try:
        yield
    finally:
        cleanup()
