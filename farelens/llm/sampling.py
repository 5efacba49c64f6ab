"""Size-limited sampling for model fitting and cost estimation."""

from collections import Counter
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from farelens.llm.text import sanitize_utf8
from farelens.operators.joins import broadcast_if_small
from farelens.sources.workspace import stage_as_parquet

# A text is considered long if it exceeds the sample's byte budget divided by this value.
_LONG_TEXTS_PER_SAMPLE = 100


def sample_texts(docs: DataFrame, text_column: str, num_rows: int) -> DataFrame:
    """Sample the ``text`` of about ``num_rows`` rows, or all rows if there are fewer, without collecting them."""
    fraction = min(1.0, num_rows / max(1, docs.count()))
    return docs.sample(fraction=fraction, seed=0).select(
        sanitize_utf8(text_column).alias("text")
    )


def text_keys(docs: DataFrame, text_column: str, **columns: str) -> DataFrame:
    """Select ``text_hash`` and ``text_bytes`` in place of the text, plus ``columns`` given as ``alias=source``."""
    text = coalesce(text_column, lit(""))
    aliased_columns = (col(source).alias(alias) for alias, source in columns.items())
    return docs.select(
        xxhash64(text).alias("text_hash"),
        octet_length(text).alias("text_bytes"),
        *aliased_columns
    )


def collect_labelled_sample(
    docs: DataFrame,
    text_column: str,
    labelled_keys: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool,
) -> pa.Table:
    """Collect up to ``max_rows`` distinct (``text``, ``label``) pairs, with at most ``max_bytes`` of text in total.

    ``labelled_keys`` is the output of :func:`text_keys` with a ``label`` column; null labels are ignored. Sampling
    is based on the text hash, so it is independent of partitioning and duplicates don't make a text more likely to
    be selected. Texts are never truncated, and long ones only use the budget left by the others. With ``balanced``,
    the row and byte budgets are split equally across labels, and any unused quota is redistributed.
    """
    candidates_df = stage_as_parquet(
        labelled_keys.filter("label IS NOT NULL")
        .select("text_hash", "text_bytes", "label")
        .distinct(),
        "candidates",
    )
    hash_fraction = expr("text_hash / pow(2, 64) + 0.5")
    if balanced:
        counted_df = candidates_df.join(
            broadcast_if_small(candidates_df.groupBy("label").count()), "label"
        )
    else:
        counted_df = candidates_df.withColumn("count", lit(candidates_df.count()))
    top_rows = (
        counted_df.withColumn("expected_rank", hash_fraction * col("count"))
        .filter(col("expected_rank") <= 2 * max_rows + 100)
        .orderBy("expected_rank", "text_hash", "label")
        .select("text_hash", "text_bytes", "label")
        .take(max_rows)
    )
    selected = _limit_to_byte_budget(top_rows, max_bytes, balanced)
    texts = _collect_texts_by_hash(
        docs, text_column, [row.text_hash for row in selected]
    )
    return pa.table(
        {
            "text": pa.array([texts[row.text_hash] for row in selected], pa.string()),
            "label": [r.label for r in selected],
        }
    )


def _limit_to_byte_budget(
    candidates: list[Row], max_bytes: int, balanced: bool
) -> list[Row]:
    """Greedily select rows within ``max_bytes``. With ``balanced``, prefer the label with the fewest bytes so far."""
    bytes_by_label, prioritized_rows = Counter(), []
    for row in sorted(
        candidates,
        key=lambda row: max(row.text_bytes, max_bytes // _LONG_TEXTS_PER_SAMPLE),
    ):
        label = row.label if balanced else None
        prioritized_rows.append((bytes_by_label[label], row))
        bytes_by_label[label] += row.text_bytes
    selected, remaining_bytes = [], max_bytes
    for _, row in sorted(prioritized_rows, key=itemgetter(0)):
        if row.text_bytes <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.text_bytes
    return selected


def _collect_texts_by_hash(
    docs: DataFrame, text_column: str, hashes: list[int]
) -> dict[int, str]:
    hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"text_hash": pa.array(hashes, pa.int64())})
    )
    texts_df = docs.select(coalesce(text_column, lit("")).alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    matched_df = texts_df.join(broadcast(hashes_df), "text_hash", "semi").select(
        "text_hash", sanitize_utf8("text")
    )
    return dict(matched_df.distinct().collect())
