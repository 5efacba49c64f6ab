"""Read and write an archive of many small text files, one per ``run_id=<run>/side=<side>`` partition.

Spark commits these partitions serially on the driver, and also lists them there when reading. To avoid that, tasks
write, rename and read the files directly through Arrow. File systems that Arrow cannot access fall back to Spark.
"""

import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from farelens.schema import to_ddl
from farelens.sources import filesystem
from farelens.sources.report_files import REPORT_LINES_SCHEMA, number_lines
from farelens.sources.tables import create_empty_table

FILE_KEYS = ("run_id", "side")

# Folder names follow Hive-style partitioning so that Spark's own reader can parse them.
_CHARS_TO_ESCAPE = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PUBLISHED_FILE_PATTERN = re.compile(r"/run_id=([^/]+)/side=([^/]+)/part-[^/]+$")

_LINES_PER_BATCH = 10_000


def write_files(lines: DataFrame, folder: str, order: str) -> None:
    """Write each file's ``line_text`` sorted by ``order``. An existing file is kept until its replacement is complete."""
    spark = lines.sparkSession
    uri = _get_arrow_uri(lines.sparkSession, folder)
    sorted_lines = (
        lines.repartition(_get_task_count(spark), *FILE_KEYS)
        .sortWithinPartitions(*FILE_KEYS, order)
        .select(*FILE_KEYS, "line_text")
    )
    if uri is None:
        writer = (
            sorted_lines.write.partitionBy(*FILE_KEYS)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.text(folder, compression="none")
        return

    def escape_partition_value(value: int | str | None) -> str:
        return (
            _HIVE_DEFAULT_PARTITION
            if value in (None, "")
            else _CHARS_TO_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (run_id, side), file_rows in groupby(rows, lambda row: row[:2]):
            partition_dir = f"{root}/run_id={escape_partition_value(run_id)}/side={escape_partition_value(side)}"
            fs.create_dir(partition_dir)
            existing_files = [
                entry.base_name
                for entry in fs.get_file_info(FileSelector(partition_dir))
            ]
            filename = next(
                (
                    filename
                    for filename in existing_files
                    if filename.startswith("part-")
                ),
                "part-00000.txt",
            )
            temp_path = f"{partition_dir}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                for *_, text in file_rows:
                    stream.write(f"{text}\n".encode())
            if f".{filename}.crc" in existing_files:
                # Truncate the stale checksum file: Hadoop would verify the new file against it, but ignores an empty one.
                fs.open_output_stream(f"{partition_dir}/.{filename}.crc").close()
            fs.move(temp_path, f"{partition_dir}/{filename}")
        yield from ()

    sorted_lines.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in the archive as lines with 1-based line numbers."""
    if not filesystem.exists(spark, folder):
        return create_empty_table(spark, REPORT_LINES_SCHEMA)
    uri = _get_arrow_uri(spark, folder)
    if uri is None:
        return number_lines(
            spark.read.schema("value string, run_id bigint, side string").text(
                folder, lineSep="\n"
            )
        )
    schema = pa.schema(
        zip(REPORT_LINES_SCHEMA, (pa.int64(), pa.string(), pa.int32(), pa.string()))
    )

    def list_runs(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        names = (entry.base_name for entry in fs.get_file_info(FileSelector(root)))
        yield pa.record_batch(
            {
                "run": pa.array(
                    (name for name in names if name.startswith("run_id=")), pa.string()
                )
            }
        )

    def iter_lines(run_dirs: Iterator[str]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(uri)
        listings = (
            fs.get_file_info(FileSelector(f"{root}/{run_dir}", recursive=True))
            for run_dir in run_dirs
        )
        for entry in chain.from_iterable(listings):
            if match := _PUBLISHED_FILE_PATTERN.search(entry.path):
                run_id, side = (
                    None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
                    for value in match.groups()
                )
                with io.BufferedReader(fs.open_input_stream(entry.path)) as stream:
                    for line_no, line in enumerate(stream, start=1):
                        yield run_id and int(run_id), side, line_no, line.removesuffix(
                            b"\n"
                        ).decode()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = iter_lines(
            run_dir for batch in batches for run_dir in batch["run"].to_pylist()
        )
        while rows := list(islice(lines, _LINES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    runs = spark.range(1, numPartitions=1).mapInArrow(list_runs, "run string")
    return runs.repartition(_get_task_count(spark), "run").mapInArrow(
        read_partition, to_ddl(REPORT_LINES_SCHEMA)
    )


def _get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for small-file I/O.

    The cost scales with the file count, so Spark's size-based partitioning would create too few tasks.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _get_arrow_uri(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's URI for use with Arrow, or None if Arrow cannot access it."""
    hadoop_fs, hadoop_path = filesystem.resolve_path(spark, folder)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    try:
        arrow_fs, path = FileSystem.from_uri(uri)
        arrow_fs.get_file_info(path)
    except (pa.ArrowException, OSError):
        return None
    return uri
