"""Checkpointing and staging for intermediate results that must survive executor loss.

Data is written to the shared folder configured in ``spark.checkpoint.dir``. DataFrames are evaluated lazily, so
the files they read are not deleted; clean up that folder with an age-based retention policy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelens.config import InputError
from farelens.sources import filesystem

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="farelens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/farelens-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_path(
    spark: SparkSession, label: str, inside: str | None = None
) -> Iterator[str]:
    """Yield a unique temporary path and delete it on exit. No lazy result may depend on its contents.

    If ``inside`` is set, the path is in that folder, hidden from Spark's readers, so files can be renamed into place.
    """
    path = (
        scratch_path(spark, label)
        if inside is None
        else f"{inside}/_{label}-{uuid.uuid4().hex}"
    )
    try:
        yield path
    finally:
        fs, hadoop_path = filesystem.resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(
    df: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Stage ``df`` as Parquet and read it back.

    Prefer this to :func:`materialize` for large results when downstream steps read only a subset of the data.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
