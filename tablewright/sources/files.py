"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    # Use getattr because dotted access makes Py4J search the whole classpath for each package name as a class.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether the path is the folder or a descendant of it, comparing fully qualified paths."""
    return f"{qualified(spark, path)}/".startswith(f"{qualified(spark, folder)}/")


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_visible_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List subfolder names, excluding those that Spark treats as hidden."""
    file_system, hadoop_path = _resolve(spark, folder)
    names = (
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return [name for name in names if not name.startswith(("_", "."))]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder. Raise `FileExistsError` if the destination exists."""
    file_system, destination_path = _resolve(spark, destination)
    if file_system.exists(destination_path):
        raise FileExistsError(destination)
    if not file_system.rename(_resolve(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically. Raise `FileExistsError` if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
