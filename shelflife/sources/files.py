"""File and folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Return a class from the session's JVM, for APIs that PySpark does not wrap."""
    return JavaClass(name, spark._jvm._gateway_client)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI. The catalog would resolve a relative path against its own location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def glob_escape(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``, relative to ``folder``."""
    file_system, glob = _resolve_hadoop_path(spark, f"{glob_escape(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def _iter_data_files(spark: SparkSession, folder: str) -> Iterator[JavaObject]:
    """Recursively yield the ``FileStatus`` of each file under ``folder`` that Spark would read."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(hadoop_path):
        if not status.getPath().getName().startswith(("_", ".")):
            yield from (
                _iter_data_files(spark, status.getPath().toString())
                if status.isDirectory()
                else [status]
            )


def data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each data file under ``folder``."""
    return [status.getLen() for status in _iter_data_files(spark, folder)]


def read_parquet_schema(spark: SparkSession, folder: str) -> str | None:
    """Read the physical schema, as text, from one Parquet footer under ``folder`` without running a Spark job."""
    for status in _iter_data_files(spark, folder):
        reader = java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader.open(spark._jsc.hadoopConfiguration(), status.getPath())
        ) as file:
            return file.getFileMetaData().getSchema().toString()
    return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file, which must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(content)
    move_file(spark, temp_path, path)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a file written by :func:`write_new_file`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes())


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, which must not already exist, creating parent folders as needed."""
    (file_system, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(dst_path.getParent())
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {target}")


class ManagedFolders:
    """Tracks the folders created by this instance and restricts deletion to them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def create(self, path: str) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if file_system.exists(hadoop_path):
            raise FileExistsError(path)
        file_system.mkdirs(hadoop_path)
        self._created.add(path)

    def remove_own(self, paths: Iterable[str]) -> None:
        """Delete each of ``paths`` that is a folder made by :meth:`create` or a direct child of one."""
        for path in paths:
            if {path, path.rsplit("/", 1)[0]} & self._created:
                file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
                file_system.delete(hadoop_path, True)
                self._created.discard(path)
