"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Names that collide with the operators' output and intermediate columns, plus two that need quoting.
CLASHING_NAMES = (
    *(
        "at",
        "bucket",
        "cell",
        "component_id",
        "count",
        "digest",
        "findings",
        "fingerprint",
        "group",
        "id",
        "ids",
    ),
    *(
        "kept",
        "key",
        "lang_pred",
        "n_tokens",
        "n_words",
        "node",
        "one",
        "part",
        "piece",
        "rank",
        "row",
        "Score",
    ),
    *("shard", "size", "slot", "text_hash", "weight", "word", "_salt", "a.b", "c`d"),
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "sa", "ko"],
    "bb": ["sch", "ber", "ung", "ach", "ein", "pf", "ü", "tz"],
    "cc": ["да", "ло", "ни", "ру", "ще", "вы", "ск", "ой"],
}


def make_prose(num_words: int, seed: int = 0, language: str = "aa") -> str:
    """Generate sentences of synthetic words, one sentence per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "Two words",
    "12345 !!! ...",
    "It's A TEST,isn't it? We'LL see:1,5!",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>, Text.<|endoftext|>",
    "ΟΔΟΣ İstanbul J̌ ǰ é, ́ ǅ ẞ ;",
    "no break line　wide\u0085next\x1c\x1f\x00 end",
    "漢字かな交じり文。😀👍🏽",
    "same line\nsame line\n \n \nsame line\r\nother\n\n",
    "one two three four five six " * 4,
    "x" * 70_000,
    make_prose(120_000, seed=1),
    make_prose(60, seed=2),
    make_prose(60, seed=2),
]


def make_edge_case_documents(first_id: int = 0) -> list[dict]:
    """Build one document for each edge-case text."""
    return [
        {"doc_id": first_id + i, "text": text, "lang": None}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_table(folder: Path, name: str, rows: list[dict | tuple]) -> None:
    """Write rows round-robin to three Parquet files so that IDs are not stored in order."""
    (folder / f"{name}.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            make_arrow_table(name, rows[part::3]),
            folder / f"{name}.parquet" / f"{part}.parquet",
        )


def table(
    spark: SparkSession, rows: Iterable[dict | tuple], name: str = "documents"
) -> DataFrame:
    """Create a two-partition DataFrame with an extra column for each name in CLASHING_NAMES."""
    extra_columns = dict.fromkeys(CLASHING_NAMES, lit("extra"))
    return (
        spark.createDataFrame(make_arrow_table(name, rows))
        .coalesce(2)
        .withColumns(extra_columns)
    )


def min_component_ids(ids: list[int], edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [min(ids[row] for row in component) for component in components]
