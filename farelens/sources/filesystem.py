"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the session's Hadoop configuration."""
    return spark.sparkContext._jsc.hadoopConfiguration()


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_data_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Recursively list the files at or under a glob's matches, as a mapping of path to size in bytes.

    Like Spark, this skips directory entries whose names start with ``_`` or ``.``.
    """
    fs, hadoop_path = resolve_path(spark, pattern)
    sizes = {}
    stack = list(fs.globStatus(hadoop_path) or [])
    while stack:
        status = stack.pop()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            stack.extend(
                child
                for child in children
                if not child.getPath().getName().startswith(("_", "."))
            )
        else:
            sizes[status.getPath().toString()] = status.getLen()
    return dict(sorted(sizes.items()))


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename the fully written file ``draft`` to ``target``, whose parent folder must exist.

    An existing target keeps its content until the rename replaces it.
    """
    (fs, source), (_, destination) = resolve_path(spark, draft), resolve_path(
        spark, target
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    if fs.getUri().getScheme() == "file":
        # Spark's local file system won't overwrite on rename, whereas Hadoop's LocalFileSystem does so atomically.
        fs = hadoop.LocalFileSystem(fs.getRawFileSystem())
    elif fs.exists(destination):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), get_hadoop_conf(spark)).rename(
            source, destination, options
        )
        return
    if not fs.rename(source, destination):
        raise OSError(f"{draft} could not be renamed to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically."""
    folder, _, filename = path.rpartition("/")
    temp_path = f"{folder}/_{filename}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    publish(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
