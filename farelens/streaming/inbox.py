"""The landing directory source for streaming jobs, and a helper that replays a stored table through it."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from farelens.schema import Columns
from farelens.session import tuned
from farelens.sources import filesystem, mixed_files
from farelens.sources.tables import conform_to_schema, collect_file_labels
from farelens.sources.workspace import temporary_path

# Keyword arguments for DataStreamWriter.trigger().
Trigger = Mapping[str, bool | str]
AVAILABLE_NOW: Trigger = {"availableNow": True}

FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BATCHES_PER_RUN = 2
# Without concurrent writers, each task would buffer all of its input to sort it by output partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 64}
# Keep row groups small: each open writer buffers one in memory, and a row group cannot be split across read tasks.
_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class Inbox:
    """A streaming source of Parquet files anywhere under ``folder``. Files must be moved there atomically.

    The stream contains only file paths, and each micro-batch reads its own files. Streaming rows directly would
    require a fixed schema: a file with different types would block the stream, and a missing column would be
    silently read as nulls.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = FILES_PER_BATCH

    def watch_files(
        self,
        handler: Callable[[list[str], int], None],
        folder: str,
        job_name: str,
        trigger: Trigger,
    ) -> StreamingQuery:
        """Call ``handler`` with each batch's file paths and ID, checkpointing in ``folder`` under ``job_name``."""
        # Raise maxFileAge: by default Spark ignores files modified more than a week before the newest file.
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": "36500d",
        }
        paths = self.spark.readStream.load(
            self.folder, "binaryFile", _BINARY_FILE_SCHEMA, **options
        ).select("path")
        writer = paths.writeStream.foreachBatch(
            lambda df, batch_id: handler(collect_file_labels(df, "path"), batch_id)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/progress/{job_name}"
        )

    def watch_rows(
        self,
        columns: Columns,
        handler: Callable[[DataFrame, int], None],
        folder: str,
        job_name: str,
        trigger: Trigger,
    ) -> StreamingQuery:
        """Like :meth:`watch_files`, but pass ``handler`` the files' rows, conformed to ``columns``.

        Files that are unreadable or missing a column are recorded in the ``quarantine`` list in ``folder``.
        """

        def process_batch(paths: list[str], batch_id: int) -> None:
            batch_df, rejected_files = mixed_files.read_files(
                self.spark, paths, columns, required=columns
            )
            mixed_files.write_rejected_files(
                self.spark, rejected_files, folder, f"{job_name}-{batch_id:06d}"
            )
            handler(batch_df, batch_id)

        return self.watch_files(process_batch, folder, job_name, trigger)


def replay_as_stream(
    df: DataFrame,
    file_col: str,
    columns: Columns,
    job: Callable[[Inbox], StreamingQuery],
) -> None:
    """Replay a stored table through a streaming job, split into its source files by ``file_col``.

    The newer half of the files arrives first. The job processes it and stops, then restarts from its checkpoint
    for the older half, so a replay also exercises late-arriving files and checkpoint recovery.
    """
    spark = df.sparkSession
    labels = collect_file_labels(df, file_col)
    midpoint = len(labels) // 2
    with temporary_path(spark, "inbox") as inbox_dir:
        for phase, phase_labels in (
            ("newer", labels[midpoint:]),
            ("older", labels[:midpoint]),
        ):
            phase_df = conform_to_schema(
                df.filter(col(file_col).isin(phase_labels)),
                {**columns, file_col: "string"},
            )
            writer = phase_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            with tuned(spark, _CONCURRENT_WRITER_SETTINGS):
                writer.parquet(f"{inbox_dir}/{phase}", partitionBy=file_col)
            file_count = len(filesystem.glob(spark, f"{inbox_dir}/{phase}/*/part-*"))
            job(
                Inbox(spark, inbox_dir, max(1, ceil(file_count / _BATCHES_PER_RUN)))
            ).awaitTermination()
