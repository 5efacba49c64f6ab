"""Queries that run each corpus operator on a directory of tables with production parameters.

The input tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``) and
``embeddings`` (``vec_id``, ``embedding``, ``label``). Large outputs, such as token ids and texts, are returned
as digests.
"""

import hashlib
import os
from collections.abc import Callable
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    concat,
    expr,
    format_string,
    inline,
    lit,
    size,
    sort_array,
)

from farelens.config import InputError
from farelens.llm import (
    embedding_dedup,
    language,
    licenses,
    packing,
    quality_rules,
    quality_vote,
    sharding,
    simhash,
    token_files,
    word_table,
)
from farelens.llm.text import lengths_to_offsets
from farelens.llm.text_measures import measure_texts
from farelens.llm.tokenizer import bytes_per_id, unpack_token_ids, tokenize_to_bytes
from farelens.sources.tables import read_table
from farelens.sources.workspace import scratch_path

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
PAD_ID = 0
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SIMHASH_SETTINGS = simhash.SimHash(shingle_words=4, max_distance=4, seed=42)

# Licence notices whose word positions are included in the output.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def default_tokenizer() -> str:
    """Return the default tokenizer path, resolved from the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"pass a tokenizer, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents whose labels aren't used for training."""
    return expr("crc32(string(doc_id)) % 3 <=> 1").alias("held_out")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    Null texts are treated as empty strings.
    """
    texts_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "nvl(text, '') AS text"
    )
    docs = texts_df.selectExpr(
        "doc_id",
        f"octet_length(text) + {RECORD_OVERHEAD_BYTES}L AS size",
        "crc32(text) AS text_crc32",
        "'bytes' AS law",
        "unhex(sha2(text, 256)) AS digest",
    )
    sharded_df = sharding.assign_shards(docs, SHARDS, size="size", group="digest")
    return sharded_df.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def store_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write token ids to bit-packed files, then read back each document's start offset, length and checksum."""
    output_dir = scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer_path or default_tokenizer(), END_ID
    )

    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        stats = {
            "n_tokens": batch["ids"].value_lengths().cast("int64"),
            "ids_crc32": _digests(batch["ids"], crc32),
        }
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "start": batch["start"], **stats}
        )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return token_files.map_token_files(spark, output_dir, summarize_batch, schema)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return language.identify_language(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def batch_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each training sequence's length bucket, batch and slot, with a checksum of its padded token ids."""

    @arrow_udf("long")
    def crc32_udf(ids: pa.Array) -> pa.Array:
        return _digests(ids, crc32)

    batches_df = fill_batches(read_table(spark, data_dir, "documents"), tokenizer_path)
    return batches_df.withColumn("ids_crc32", crc32_udf("ids")).drop("ids")


def fill_batches(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each text, append ``END_ID`` and pack the sequences into batches.

    Returns one row of padded ``ids`` per batch slot. A null text produces only ``END_ID``.
    """
    tokenizer_path = tokenizer_path or default_tokenizer()
    id_bytes = bytes_per_id(tokenizer_path)
    tokens = concat(
        tokenize_to_bytes(docs.sparkSession, tokenizer_path, id_bytes),
        lit(END_ID.to_bytes(id_bytes, "little")),
    )
    batches_df = packing.pack_batches(
        docs.select("doc_id", tokens.alias("ids")), PAD_ID, id_bytes=id_bytes
    )
    part = expr(f"int(first_token DIV {packing.MAX_LENGTH}) AS part")
    ids = unpack_token_ids("ids", id_bytes).alias("ids")
    return batches_df.select("*", inline("sequences")).select(
        "doc_id",
        part,
        "first_token",
        "n_tokens",
        "bucket",
        "padded_length",
        "batch_id",
        "slot",
        ids,
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model trained on two thirds of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_vote.fit_neighbours(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return quality_vote.predict_quality(docs, model).select(
        "doc_id", is_held_out(), "score", "predicted"
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = tokenizer_path or default_tokenizer()

    @arrow_udf("string")
    def sha256_udf(ids: pa.Array) -> pa.Array:
        return _digests(ids, lambda data: hashlib.sha256(data).hexdigest())

    encoded_df = word_table.encode(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha256_udf("ids")}
    )
    decoded_df = word_table.decode(encoded_df, tokenizer_path)
    return decoded_df.selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(text, 256) AS decoded_sha256"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rule cascade."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = quality_rules.evaluate_rules(docs, quality_rules.plan_cascade(docs))
    is_too_short = col("n_words") < quality_rules.MIN_WORDS
    is_repetitive = 100 * col(
        "n_repeat_words"
    ) > quality_rules.MAX_REPEATED_PERCENT * col("n_words")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return measure_texts(evaluated_df).select(
        "doc_id",
        *count_columns,
        (is_too_short | is_repetitive).alias("base_failed"),
        "kept",
    )


def group_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SIMHASH_SETTINGS
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label near duplicates by cosine similarity, its group and its keep flag."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(
        embeddings_df, min_cosine=0.93, label_column="label"
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, base notice positions and reuse restriction score."""

    def concat_labels(findings_column: str) -> Column:
        return array_join(sort_array(array_distinct(f"{findings_column}.label")), ",")

    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.withColumn(
        "base",
        F.filter("findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)),
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("findings").alias("labels"),
        col("restriction").alias("score"),
    )


def _digests(ids: pa.ListArray, hash_fn: Callable[[memoryview], int | str]) -> pa.Array:
    """Hash each list of token ids, serialized as little-endian unsigned 32-bit integers."""
    values = memoryview(ids.flatten().to_numpy().astype("<i4", copy=False))
    return pa.array(
        [
            hash_fn(values[start:stop])
            for start, stop in pairwise(
                lengths_to_offsets(ids.value_lengths().to_numpy())
            )
        ]
    )


READY_MADE = (
    apply_quality_rules,
    score_quality,
    identify_languages,
    find_licenses,
    group_similar_texts,
    group_similar_embeddings,
    encode_and_decode,
    store_token_ids,
    batch_documents,
    shard_documents,
)
