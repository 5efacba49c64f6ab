"""Build training batches from raw documents: quality filtering, language ID, near-deduplication and packing.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages except the
last preserve the input schema, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from farelens.llm import language, quality_rules, queries, simhash
from farelens.sources.tables import read_table
from farelens.sources.workspace import stage_as_parquet


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Duplicates get the same outcome."""
    return quality_rules.filter_by_rules(docs, quality_rules.plan_cascade(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters, or for which no labelled language scores clearly above chance.

    The model is trained as in ``queries.identify_languages``, so the same held-out accuracy applies. Every
    document is classified by its text, even if its ``lang`` is null. With no training labels, all rows are kept.
    """
    return language.filter_identified_languages(
        docs, language.fit_language_model(docs.filter(~queries.is_held_out()))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. All texts without words share one cluster."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_SETTINGS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's padded token sequences to batch slots. A null text is encoded as just the end token."""
    return queries.fill_batches(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
