"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _hadoop_class(spark.sparkContext, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify `path` so the catalog does not resolve it against the warehouse directory."""
    fs, hadoop_path = file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    fs, hadoop_path = file_system(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = file_system(spark, path)
    fs.mkdirs(hadoop_path)


def move_to_new_path(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Rename a fully written staging directory to `path`, which must not already exist."""
    fs, hadoop_path = file_system(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        file_system(spark, staging_dir)[1], hadoop_path
    ):
        raise FileExistsError(f"{staging_dir} could not be moved to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = file_system(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    with _atomic_replace(spark, path) as (fs, temp_path), closing(
        fs.create(temp_path)
    ) as stream:
        stream.write(text.encode())


def move_part_file(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Move the single part file that Spark wrote in `staging_dir` to `path`.

    Within one file system this is a rename, so no data passes through the driver.
    """
    source_fs, pattern = file_system(spark, f"{staging_dir}/part-*")
    (part_file,) = source_fs.globStatus(pattern)
    copy = _hadoop_class(spark.sparkContext, "FileUtil").copy
    with _atomic_replace(spark, path) as (target_fs, temp_path):
        target_fs.mkdirs(temp_path.getParent())
        if not (
            source_fs.getUri().equals(target_fs.getUri())
            and target_fs.rename(part_file.getPath(), temp_path)
        ):
            copy(
                source_fs,
                part_file.getPath(),
                target_fs,
                temp_path,
                False,
                target_fs.getConf(),
            )


@contextmanager
def _atomic_replace(
    spark: SparkSession, path: str
) -> Iterator[tuple[JavaObject, JavaObject]]:
    """Stage a write in a hidden sibling file, then rename it to `path` to prevent partial reads."""
    fs, hadoop_path = file_system(spark, path)
    _, temp_path = file_system(
        spark, f"{hadoop_path.getParent().toString() or '.'}/.{uuid.uuid4().hex}"
    )
    yield fs, temp_path
    # FileSystem.rename overwrites only on some file systems, and not all support FileContext.
    if not fs.rename(temp_path, hadoop_path):
        context = spark.sparkContext
        rename_enum = _hadoop_class(context, "Options$Rename")
        options = context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = _hadoop_class(context, "FileContext")
        file_context_cls.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )


@cache
def _hadoop_class(context: SparkContext, name: str) -> JavaClass:
    return getattr(context._jvm.org.apache.hadoop.fs, name)
