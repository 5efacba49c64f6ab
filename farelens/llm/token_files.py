"""Store a tokenized corpus as bit-packed files that give a training loader random access.

A corpus folder contains:

- ``ids/``: token files in the :mod:`farelens.llm.bit_packing` format, range-partitioned by document id;
- ``documents/``: a Parquet table of each document's ``file``, ``position`` in that file and ``n_tokens``;
- ``files/``: a Parquet table of each ``file`` and its global token offset, ``tokens_before``. It is written last.

Every task attempt writes to a unique file name, and the tables only reference attempts that Spark commits. A lost
executor can therefore leave an orphaned file, but that file is never read.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64, zeroifnull

from farelens.config import InputError
from farelens.llm.bit_packing import (
    BLOCK_IDS,
    PackedReader,
    PackedWriter,
    required_bit_width,
)
from farelens.llm.text import iter_blocks, lengths_to_offsets, sanitize_utf8
from farelens.llm.tokenizer import ENCODER_BLOCK_BYTES, load_encoder, broadcast_encoder
from farelens.operators.joins import broadcast_if_small
from farelens.sources import filesystem

_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new ``folder``, sorted by document id.

    Writes one file per shuffle partition. A null or empty text is stored as just ``end_id``. Null ids sort
    first, ties are broken by a hash of the text, and duplicate rows are preserved. The folder must be on a
    file system that Arrow can open from every executor: a shared mount, HDFS, S3 or GCS.
    """
    if not 0 <= end_id < 2**31:
        raise InputError(f"{end_id} is not a token id")
    spark = docs.sparkSession
    bit_width = required_bit_width(
        max(end_id, *load_encoder(tokenizer_path).tokenizer.get_vocab().values())
    )
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    ids_uri = _arrow_uri(spark, f"{folder}/ids")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bits"
        fs, path = pyarrow.fs.FileSystem.from_uri(ids_uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            writer = PackedWriter(stream, bit_width, block_ids)
            for batch in chain([first_batch], batches):
                position, lengths = writer.count, []
                for block in iter_blocks(batch["text"], ENCODER_BLOCK_BYTES):
                    ids = get_encoder().encode(block)
                    token_counts = ids.value_lengths().to_numpy()
                    writer.append(
                        np.insert(
                            ids.flatten().to_numpy(), np.cumsum(token_counts), end_id
                        )
                    )
                    lengths.append(token_counts + 1)
                offsets = position + lengths_to_offsets(np.concatenate(lengths))
                columns = [
                    batch["doc_id"],
                    pa.repeat(file_name, len(batch)),
                    offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "file", "position", "n_tokens"]
                )
            writer.finish()

    sort_keys = ("doc_id", xxhash64("text"))
    (
        docs.select(
            col(id_column).cast("long").alias("doc_id"),
            sanitize_utf8(text_column).alias("text"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition, "doc_id long, file string, position long, n_tokens long"
        )
        .write.parquet(f"{folder}/documents")
    )
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    (
        spark.read.parquet(f"{folder}/documents")
        .groupBy("file")
        .agg(expr("sum(n_tokens) AS file_tokens"))
        .withColumn(
            "tokens_before", zeroifnull(F.sum("file_tokens").over(preceding_files))
        )
        .write.parquet(f"{folder}/files")
    )


def read_token_files(
    spark: SparkSession, folder: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its global token offset) and ``ids``.

    ``predicate`` filters on ``doc_id`` or ``start``. Blocks with no matching document are skipped.
    """
    return map_token_files(
        spark,
        folder,
        lambda batch: batch,
        "doc_id long, start long, ids array<int>",
        predicate,
    )


def map_token_files(
    spark: SparkSession,
    folder: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    predicate: Column | str = "true",
) -> DataFrame:
    """Apply ``func`` to small batches of :func:`read_token_files` as they are unpacked, keeping ids out of the JVM."""
    ids_uri = _arrow_uri(spark, f"{folder}/ids")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = pyarrow.fs.FileSystem.from_uri(ids_uri)
        runs = chain.from_iterable(map(_iter_contiguous_runs, batches))
        for file_name, file_runs in groupby(
            runs, key=lambda run: run["file"][0].as_py()
        ):
            with fs.open_input_file(f"{path}/{file_name}") as source:
                reader = PackedReader(source)
                for run in file_runs:
                    position, offsets = run["position"][0].as_py(), lengths_to_offsets(
                        run["n_tokens"].to_numpy()
                    )
                    ids = pa.ListArray.from_arrays(
                        offsets,
                        reader.read(position, position + offsets[-1]).view("i4"),
                    )
                    yield func(
                        run.select(["doc_id", "start"]).append_column("ids", ids)
                    )

    return (
        spark.read.parquet(f"{folder}/documents")
        .join(broadcast_if_small(spark.read.parquet(f"{folder}/files")), "file")
        .selectExpr(
            "doc_id",
            "tokens_before + position AS start",
            "file",
            "position",
            "n_tokens",
        )
        .filter(predicate)
        .mapInArrow(read_partition, schema)
    )


def _iter_contiguous_runs(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``entries`` into runs of documents that are contiguous in one file and fit in a single bounded read."""
    positions = entries["position"].to_numpy()
    file_ids = entries["file"].dictionary_encode().indices.to_numpy()
    has_gap = np.diff(positions) != entries["n_tokens"].to_numpy()[:-1]
    boundaries = (
        np.flatnonzero(
            has_gap
            | (np.diff(file_ids) != 0)
            | (np.diff(positions // _IDS_PER_READ) != 0)
        )
        + 1
    )
    return (
        entries[start:stop] for start, stop in pairwise([0, *boundaries, len(entries)])
    )


def _arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path as Spark resolves it, rewriting s3a and s3n to s3 for Arrow."""
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )
